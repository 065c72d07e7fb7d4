"""Ordered scans that stay parallel when one key holds much of the data.

Running aggregates in arrival order (a running sum per sensor, the minimum
of the last three readings, the greatest event time seen so far) are
naturally a window ``partitionBy(key).orderBy(arrival)``. That puts every
row of a key into one task, and one sensor may carry a third of a feed.

Here the order is cut into *chunks*: contiguous stretches that hold about
``rows_per_chunk`` rows each, whatever the key distribution. Work is then done
in two levels:

1. a window per ``(key, chunk)``, bounded by the chunk size;
2. a small table with one row per ``(key, chunk)``, where a window per key
   carries totals from earlier chunks. A key has at most as many rows there
   as there are chunks.

The carry is joined back on ``(key, chunk)``; the big side is already
hash-partitioned on those columns by the first window, so only the small
side moves. The plan is the same for every size of input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.session import checkpointed

CHUNK = "_chunk"

# Rows per chunk: a chunk of one key is sorted and windowed by one task.
DEFAULT_ROWS_PER_CHUNK = 4_000_000
# Tasks that deal the rows of one chunk.
RANGES_PER_CHUNK = 8


def dealt(records: DataFrame, order: list[str], rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
          then: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Add ``_chunk``: the index of the stretch of ``order`` each row falls in.

    Spark samples the order columns and picks bounds for ranges of similar
    size; several neighbouring ranges make a chunk. Only rows that agree in all
    order columns, copies of a record, are sure to share one. ``then`` is work
    on the rows, such as parsing them, that need not run for the count and the
    sample; it keeps ``_chunk``. Sampled bounds can differ each time the shuffle
    runs, so it runs once and the result is checkpointed.
    """
    chunks = max(1, -(-records.count() // rows_per_chunk))
    ranged = records.repartitionByRange(chunks * RANGES_PER_CHUNK, *order)
    return checkpointed(then(ranged.withColumn(CHUNK, F.floor(F.spark_partition_id() / RANGES_PER_CHUNK).cast("int"))))


def with_chunks(df: DataFrame, order: list[str], rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``df`` with ``_chunk``, which :func:`dealt` adds where the rows do not have it yet."""
    return df if CHUNK in df.columns else dealt(df, order, rows_per_chunk)


def stretch_of(at: Column, span: int) -> Column:
    """The stretch of ``span`` in which a time lies, named by the multiples of ``span`` before it.

    Where the order is one of time, stretches can serve as chunks, and need no pass
    over the data to find them.
    """
    return F.floor(at.cast("decimal(20,0)") / F.lit(span)).cast("bigint")


def carry_from_earlier_chunks(windowed: DataFrame, keys: list[str], chunk_totals: dict[str, Column],
                              carries: dict[str, Column]) -> DataFrame:
    """Join per-row carries computed from the chunks before each row's chunk.

    ``chunk_totals`` are aggregate expressions per ``(keys, chunk)`` (for
    example ``F.count("*")``). ``carries`` maps a name to an expression over
    those totals and the carries named before it, usually over the window
    :func:`earlier`.
    """
    group = [*keys, CHUNK]
    carried = windowed.groupBy(*group).agg(*[e.alias(n) for n, e in chunk_totals.items()])
    for name, expression in carries.items():
        carried = carried.withColumn(name, expression)
    return windowed.join(carried.select(*group, *carries), on=group, how="left")


def earlier(keys: list[str]):
    """Window over chunk totals: all earlier chunks of the same key."""
    spec = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    return spec.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)


def chunk_window(keys: list[str], order: list[str]):
    """Window over rows of one key within one chunk, in scan order."""
    return Window.partitionBy(*keys, CHUNK).orderBy(*order)
