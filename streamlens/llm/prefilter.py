"""Leave out rows before a join that would shuffle them for nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter is a bitmap of this many bits, 4 MB whatever the tables' sizes.
BITS = 1 << 25


def _with_hit(rows: DataFrame, wanted: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` as a struct ``_row`` beside ``_hit``: whether its key may occur in ``wanted``.

    Keys of ``wanted`` set one bit each, by hash. Every row with a partner is a
    hit; few others are while the keys are far fewer than the bits.
    """
    spot = F.pmod(F.xxhash64(*columns), F.lit(BITS))
    marks = wanted.select(spot.alias("_spot")).groupBy(F.bitmap_bucket_number("_spot").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_spot")).alias("_bits"))
    position = F.bitmap_bit_position(F.col("_spot"))
    octet = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    rows = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_row"), spot.alias("_spot"))
    near = rows.withColumn("_bucket", F.bitmap_bucket_number("_spot")).join(F.broadcast(marks), "_bucket", "left")
    return near.select("_row", F.coalesce(F.getbit(octet, (position % 8).cast("int")) == 1, F.lit(False)).alias("_hit"))


def likely_in(rows: DataFrame, wanted: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``rows`` whose ``columns`` may occur in ``wanted``.

    A join afterwards decides. Meant for rows with long texts of which few are
    wanted.
    """
    return _with_hit(rows, wanted, columns).where("_hit").select("_row.*")


def without(rows: DataFrame, unwanted: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` less those whose ``columns`` occur in ``unwanted``, as an anti-join.

    Only rows that may have to go are shuffled; the others stay where they are.
    """
    marked = _with_hit(rows, unwanted, columns)
    stay = marked.where("NOT _hit").select("_row.*")
    return stay.unionByName(marked.where("_hit").select("_row.*").join(unwanted, columns, "left_anti").select(rows.columns))
