"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def rows_of(df):
    """Collect rows as dicts; timestamps become epoch microseconds."""
    cols = [
        F.unix_micros(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, TimestampType)
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return [r.asDict(recursive=True) for r in df.select(*cols).collect()]


def same_double(a, b, rel=0.0) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if rel:
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def pandas_rows(spark, folder: str, table: str):
    """A table's rows as dicts, timestamps as epoch microseconds."""
    return rows_of(spark.read.parquet(f"{folder}/{table}.parquet"))
