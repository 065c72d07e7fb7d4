"""Scalar functions against plain-Python readings of the same rules."""

from __future__ import annotations

import math

import brute
from hypothesis import given, settings
from hypothesis import strategies as st

from streamlens.functions import double_text, java_trim, strict_decimal, strict_int, strict_long

TEXTS = [
    "0", "-0", "+7", "007", " 1", "1 ", "1\n", "12a", "2147483647", "2147483648", "-2147483648",
    "-2147483649", "9223372036854775807", "9223372036854775808", "١٢", "", "+", "-", "1.0", "true",
    "NaN", "Infinity", "-Infinity", "+Infinity", "nan", "inf", ".5", "5.", "1e5", "1E+5", "1e", "0x10",
    "1.0d", "--1", "1_000", "\t x \t", "\x00a\x1f", "  \r\n",
]


def test_strict_parsers(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string").select(
        "t", strict_int("t").alias("i"), strict_long("t").alias("l"), strict_decimal("t").alias("d"),
        java_trim("t").alias("trimmed"),
    )
    for row in df.collect():
        t = row["t"]
        assert row["i"] == brute.strict_int(t), t
        assert row["l"] == brute.strict_int(t, bits=64), t
        want = float(t) if brute.DECIMAL_TEXT.fullmatch(t) else None
        assert (row["d"] is None) == (want is None), t
        if want is not None:
            assert math.isnan(want) if math.isnan(row["d"]) else row["d"] == want, t
        assert row["trimmed"] == brute.jvm_trim(t), repr(t)


finite = st.floats(allow_nan=False, allow_infinity=False)
edges = st.sampled_from([0.0, -0.0, 1e-3, 9.999999999999999e-4, 1e7, 9999999.999999998, 5e-324,
                         1.7976931348623157e308, 2.0 ** -44, 1e23, 123456789.5, 0.1 + 0.2, float("nan"),
                         float("inf"), float("-inf"), 30.0, 36.720945201174529])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(finite, edges), min_size=50, max_size=200))
def test_double_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double").select("x", double_text("x").alias("s"))
    for row in df.collect():
        assert row["s"] == brute.double_text(row["x"]), row["x"]
        if not math.isnan(row["x"]):
            assert float(row["s"].replace("Infinity", "inf")) == row["x"]
