"""What the fields of raw log lines hold, as a basis for typing more of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions import strict_int
from streamlens.operators import logs

# Lines of these (logType, source) codes name their fields; in others the position tells.
NAMED_FIELDS = (2, 3)


def field_profile(records: DataFrame) -> DataFrame:
    """Counts of values, empty ones, different ones and integers for each field of each kind of line.

    Equal values of a field are counted first, so that a field with few values, or an
    often repeated one, needs few rows in the second step.
    """
    codes = ("log_type_code", "source_code")
    named = (F.col(codes[0]) == NAMED_FIELDS[0]) & (F.col(codes[1]) == NAMED_FIELDS[1])
    pieces = logs.log_envelope(records).where(" AND ".join(f"{name} IS NOT NULL" for name in (*codes, "line"))).select(
        *codes, F.posexplode(F.split("line", r"\|", -1)).alias("_at", "_piece"))
    fields = pieces.select(
        *codes, F.when(named, F.substring_index("_piece", "=", 1)).otherwise(F.col("_at").cast("string")).alias("field"),
        F.when(named, F.expr("substring(_piece, length(substring_index(_piece, '=', 1)) + 2)")).otherwise(F.col("_piece")).alias("value"))
    counted = fields.groupBy(*codes, "field", "value").agg(F.count(F.lit(1)).alias("_n"))
    filled = F.col("value") != ""

    def times(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_n")).otherwise(0))

    return counted.groupBy(*codes, "field").agg(
        times(filled).alias("filled"), times(~filled).alias("empty"), F.count_if(filled).alias("distinct_values"),
        times(strict_int(F.col("value")).isNotNull()).alias("integers"), F.max(F.length("value")).alias("max_length"))
