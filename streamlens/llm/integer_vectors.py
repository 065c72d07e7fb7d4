"""Vectors of whole numbers, and comparing queries with all rows in blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.scratch import Scratch

# Rows, and queries, that one task compares at a time.
BLOCK_ROWS, BLOCK_QUERIES = 4096, 4096


def scaled(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, or null for a vector that takes no part.

    Those are null vectors and vectors with a component that is null, NaN,
    infinite, or so large that a squared distance might not fit into 64 bits
    (for 64 components: 2**27 and more after scaling).
    """
    limit = F.floor(F.sqrt(F.lit(2.0**61) / F.greatest(F.size(vector), F.lit(1))))
    fits = F.coalesce(F.forall(vector, lambda x: F.abs(x.cast("double") * scale) < limit), F.lit(False))
    return F.when(fits, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of 64-bit integers."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(rows, -1) if values.size else np.zeros((rows, 0), np.int64)


def for_products(rows: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices as doubles where every inner product is exact in them, else unchanged."""
    largest = [int(np.abs(x).max(initial=0)) for x in (rows, others)]
    if rows.shape[1] * largest[0] * largest[1] < 2**53:
        return rows.astype(np.float64), others.astype(np.float64)
    return rows, others


def against_all_rows(scratch: Scratch, queries: DataFrame, rows: DataFrame, keys: list[str],
                     compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str, name: str) -> DataFrame:
    """Run ``compare`` on blocks of queries and rows, so that every query meets all rows with its keys.

    Both tables have ``id`` and the columns in ``keys``. The rows of a key are
    dealt into blocks by their ids, and so are its queries; a task gets one
    block of each, whatever share of the table the key holds. ``name`` names the
    table of block numbers in ``scratch``.
    """
    counts = [df.groupBy(*keys).agg(F.count("*").alias("n")) for df in (queries, rows)]
    sizes = counts[0].withColumnRenamed("n", "m").join(counts[1], keys).select(
        *keys, F.ceil(F.col("m") / BLOCK_QUERIES).cast("int").alias("_query_blocks"),
        F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("_row_blocks"))
    sizes = scratch.keep(sizes, name)

    def dealt(df: DataFrame, is_query: bool) -> DataFrame:
        own, other = ("_query_blocks", "_row_blocks") if is_query else ("_row_blocks", "_query_blocks")
        df = df.join(sizes, keys).withColumn("_own", F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
        df = df.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        i, j = ("_own", "_other") if is_query else ("_other", "_own")
        return df.withColumns({"_i": F.col(i), "_j": F.col(j), "_query": F.lit(is_query)}).drop(
            "_own", "_other", "_query_blocks", "_row_blocks")

    def run(block: pa.Table) -> pa.Table:
        is_query = block.column("_query")
        rows_of = block.filter(pa.compute.invert(is_query))
        return compare(block.filter(is_query), rows_of)

    blocks = dealt(queries, True).unionByName(dealt(rows, False), allowMissingColumns=True)
    return blocks.groupBy(*keys, "_i", "_j").applyInArrow(run, schema)
