"""Mix sources to target weights by Poisson replication.

A source whose share should grow repeats its documents, one whose share
should shrink leaves some out: each document occurs a Poisson-distributed
number of times whose mean is its source's repetition rate. The number comes
from a hash of the document, so a repeated run or task gives the same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.scratch import checkpointed

# exp(-rate) must stay a normal double; larger rates are sums of several draws.
LARGEST_DRAW = 500.0
# Rates of so many sources are sent to every task; beyond, documents and rates are joined by a shuffle.
FEW_SOURCES = 100_000


def uniform(*parts: Column | str) -> Column:
    """A number in [0, 1) that only depends on ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _inverse_poisson(mean: Column, u: Column) -> Column:
    """The smallest k with P(Poisson(mean) <= k) > u."""
    steps = F.sequence(F.lit(1), F.ceil(mean + 12 * F.sqrt(mean) + 30).cast("int"))
    first = F.exp(-mean)
    start = F.struct(F.lit(0).alias("k"), first.alias("p"), first.alias("below"))
    return F.aggregate(steps, start, lambda s, k: F.struct(
        F.when(s["below"] <= u, k).otherwise(s["k"]).alias("k"), (s["p"] * mean / k).alias("p"),
        (s["below"] + s["p"] * mean / k).alias("below")), lambda s: s["k"])


def repetitions(rate: Column, *key: Column | str) -> Column:
    """A Poisson-distributed count with mean ``rate``, fixed by ``key``."""
    draws = F.greatest(F.ceil(rate / LARGEST_DRAW), F.lit(1)).cast("int")
    counts = F.transform(F.sequence(F.lit(1), draws), lambda i: _inverse_poisson(rate / draws, uniform(*key, i)))
    return F.aggregate(counts, F.lit(0), lambda a, b: a + b)


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, exponent: float = 0.5,
                 epochs: float = 1.0, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The mean repetition rate of each source: ``(source, size, rate)``.

    ``weights`` gives target shares; sources that it leaves out get none of
    the mixture. Without it, a source's share is its size to the power of
    ``exponent``. Sizes are UTF-8 bytes over all documents, and the mixture is
    expected to be ``epochs`` times as large as the input.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)).cast("double")).alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        target = docs.sparkSession.createDataFrame(list(weights.items()), "name string, weight double")
        weighted = sizes.join(target, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    total = weighted.where("size > 0").agg(F.sum("weight").alias("weights"))
    whole = sizes.agg(F.sum("size").alias("whole"))
    share = F.col("weight") / F.col("weights") * F.col("whole") * epochs
    return weighted.join(F.broadcast(total.join(F.broadcast(whole))), how="left").select(
        "source", "size", F.when(F.col("size") > 0, share / F.col("size")).otherwise(F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, exponent: float = 0.5,
                epochs: float = 1.0, seed: int = 1, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", copy_col: str = "copy") -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares.

    Returns the columns of ``docs`` and ``copy_col``, the number of the copy
    from 1, in random order over all partitions. A column of that name in
    ``docs`` is replaced. Null is a source like any other. Rows that repeat an
    id draw the same count, each for itself. A source without any text has no
    size to scale and is left out; an empty table gives an empty table.
    """
    own = [c for c in docs.columns if c.lower() != copy_col.lower()]
    rates = checkpointed(source_rates(docs, weights, exponent, epochs, source_col, text_col))
    few = rates.count() <= FEW_SOURCES
    rates = rates.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("null")).alias("_of"), F.col("rate").alias("_rate"))
    rates = F.broadcast(rates) if few else rates
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("_row"))
    rows = rows.withColumn("_of", F.coalesce(F.concat(F.lit("="), F.col("_row")[source_col]), F.lit("null"))).join(rates, "_of")
    count = repetitions(F.col("_rate"), F.lit(seed), F.col("_row")[id_col])
    copies = rows.select("_row", F.posexplode(F.array_repeat(F.lit(0), count)).alias("_copy", "_zero"))
    key = F.xxhash64(F.lit(seed), F.lit("order"), F.col("_row")[id_col], F.col("_copy"))
    shuffled = copies.withColumn("_key", key).repartition("_key").sortWithinPartitions("_key")
    return shuffled.select("_row.*", (F.col("_copy") + 1).alias(copy_col))
