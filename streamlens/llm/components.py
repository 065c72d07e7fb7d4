"""Connected components of a table of links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.session import checkpointed


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Give every id that ``links`` names its component: ``(id, component)``.

    A component is named by its smallest id. Links have no direction; rows
    with a null end and links of an id to itself are allowed, and an id that
    has only such a link to itself is a component of its own.

    Every pass first hangs each id's larger neighbours on its smallest one,
    then each id's smaller neighbours; the table shrinks to one star for each
    component within a few passes. Both steps are a minimum for each id and a
    join, so an id with very many links is spread over tasks like any other.
    """
    ends = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    edges = checkpointed(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    alone = edges.where("u = v").select(F.col("u").alias("id"), F.col("v").alias("component"))
    edges = edges.where("u > v")
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = checkpointed(small.select("e.u", "e.v").where("u > v").distinct())
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component"))
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
            .unionByName(roots).unionByName(alone)
            .groupBy("id").agg(F.min("component").alias("component")))
