"""Keeping costly column expressions from being evaluated more than once.

Catalyst inlines a column's defining expression wherever the column is
used: into pushed-down filters and into every later projection that reads
it. For cheap expressions that is what we want. For a JSON parse, a split
line or a map built with higher-order functions it multiplies the work by
the number of uses. Passing the row through a generator stops the
inlining; it adds no shuffle and no stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, with every column computed exactly once."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
