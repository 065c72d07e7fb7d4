"""Strict parsing and rendering of numbers held in text.

Every function returns a Column built from Spark's own expressions, so it
runs inside whole-stage code generation. None of them raises on bad input:
a value that does not parse becomes null, and callers turn nulls into
reject reasons. ``try_cast`` is used even behind a guarding pattern because
Catalyst may evaluate the cast before the guard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.stages import evaluate_once

# Characters U+0000 to U+0020: what a JVM-style trim() removes at both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# Optional sign and ASCII digits only. \A and \z anchor at the very ends,
# so a trailing line break does not slip through as it would with $.
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# Decimal literal: optional sign, digits with an optional point (or a point
# and digits), optional exponent; or one of the three special spellings.
_DECIMAL_TEXT = r"\A(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 from both ends, and nothing else.

    Spark's one-argument ``trim`` only removes spaces, so tabs, carriage
    returns and other control characters would survive it.
    """
    return F.trim(_col(c), F.lit(CONTROL_AND_SPACE))


def strict_int(c: Column | str) -> Column:
    """Text to a 32-bit int: optional sign and ASCII digits, within range.

    Anything else, including padding, decimals, non-ASCII digits and
    overflow, gives null.
    """
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int"))


def strict_long(c: Column | str) -> Column:
    """Text to a 64-bit integer under the same rules as :func:`strict_int`."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint"))


def strict_decimal(c: Column | str) -> Column:
    """Text to a double: a plain decimal literal or NaN, Infinity, -Infinity.

    Spark's own cast is more lenient (it accepts padding, ``inf``, ``1.0d``
    and hexadecimal forms), so the text is checked first.
    """
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_TEXT), c.try_cast("double"))


def _jvm_layout(candidate: Column, magnitude: Column) -> Column:
    """The JVM's layout of a ``%e`` text: plain for 0.001 <= |x| < 10^7, else ``d.dddE<n>``.

    The candidate has at most 17 significant digits, so the decimal cast of
    the plain form is exact.
    """
    mantissa = F.regexp_replace(F.substring_index(candidate, "e", 1), r"(\.[0-9]*?)0+$", "$1")
    mantissa = F.when(F.instr(mantissa, ".") == 0, F.concat(mantissa, F.lit(".0"))).otherwise(
        F.regexp_replace(mantissa, r"\.$", ".0")
    )
    exponent = F.substring_index(candidate, "e", -1).try_cast("int")
    scientific = F.concat(mantissa, F.lit("E"), exponent.cast("string"))
    plain = F.regexp_replace(candidate.try_cast("decimal(38,20)").cast("string"), "0+$", "")
    plain = F.regexp_replace(plain, r"\.$", ".0")
    return F.when((magnitude >= 1e-3) & (magnitude < 1e7), plain).otherwise(scientific)


# Smallest positive normal double; below it the JVM's digits are least reliable.
_MIN_NORMAL = 2.2250738585072014e-308


def _worth_shortening(x: Column, digits: Column) -> Column:
    """Finite non-zero values whose JVM text may carry more digits than needed."""
    # Spark orders NaN above infinity, so the first test keeps finite values only.
    finite = (F.abs(x) < F.lit(float("inf"))) & (x != 0)
    return finite & ((digits >= 16) | (F.abs(x) < F.lit(_MIN_NORMAL)))


def _scientific(x: Column, significant: Column) -> Column:
    """``x`` rounded to ``significant`` digits (1 to 17) in the JVM's ``%e`` form."""
    pattern = F.concat(F.lit("%."), (significant - 1).cast("string"), F.lit("e"))
    return F.call_function("format_string", pattern, x)


def double_text(c: Column | str) -> Column:
    """Render a double as the shortest text that reads back as the same value.

    ``30.0``, ``1.0E7``, ``1.0E-4``, ``NaN``, ``Infinity``: plain notation with
    at least one fractional digit for magnitudes in [0.001, 10^7), scientific
    notation otherwise. The JVM's own text is used when no shorter digit
    string reads back; older JVMs sometimes emit one or two digits more than
    needed when the text has 16 or more significant digits or the value is
    subnormal, so for those one and two fewer digits are tried as well. A
    value exactly halfway between two such shorter texts takes the upper one.
    """
    x = _col(c)
    jvm = x.cast("string")
    mantissa = F.regexp_replace(F.substring_index(jvm, "E", 1), r"[-.]", "")
    count = F.length(F.regexp_replace(F.regexp_replace(mantissa, "^0+", ""), "0+$", ""))
    best = jvm
    for fewer in (1, 2):
        precision = count - fewer
        candidate = _scientific(x, precision)
        reads_back = _worth_shortening(x, count) & (precision >= 1) & (candidate.try_cast("double") == x)
        best = F.when(reads_back, _jvm_layout(candidate, F.abs(x))).otherwise(best)
    return best


def with_double_text(df: DataFrame, source: str, name: str) -> DataFrame:
    """Add ``name``: :func:`double_text` of column ``source``, for many rows.

    The same text as :func:`double_text`, computed in stages so that the
    JVM text, the shorter candidates and the choice between them are each
    evaluated once per row, and candidates only for texts of 16 or more
    significant digits.
    """
    x = F.col(source)
    jvm = x.cast("string")
    mantissa = F.regexp_replace(F.substring_index(jvm, "E", 1), r"[-.]", "")
    count = F.length(F.regexp_replace(F.regexp_replace(mantissa, "^0+", ""), "0+$", ""))
    first = evaluate_once(df.select("*", jvm.alias("_jvm_text"), count.alias("_jvm_digits")))
    long_text = _worth_shortening(x, F.col("_jvm_digits"))
    second = evaluate_once(first.select(
        "*", F.when(long_text, _scientific(x, F.col("_jvm_digits") - 1)).alias("_fewer_1"),
    ))
    # Two fewer digits can only read back when one fewer does.
    one_fewer_ok = F.col("_fewer_1").try_cast("double") == x
    third_input = evaluate_once(second.select(
        "*", F.when(one_fewer_ok, _scientific(x, F.col("_jvm_digits") - 2)).alias("_fewer_2"),
    ))
    chosen = (
        F.when(F.col("_fewer_2").try_cast("double") == x, F.col("_fewer_2"))
        .when(one_fewer_ok, F.col("_fewer_1"))
    )
    third = evaluate_once(third_input.select("*", chosen.alias("_shorter")))
    shorter = F.col("_shorter")
    text = F.when(shorter.isNull(), F.col("_jvm_text")).otherwise(_jvm_layout(shorter, F.abs(x)))
    return third.select(*[F.col(f"`{c}`") for c in df.columns], text.alias(name))


def nan_aware_min(c: Column | str) -> Column:
    """Aggregate minimum that is NaN as soon as any input is NaN.

    Spark orders NaN above every number, so its ``min`` would skip a NaN
    whenever a number is present.
    """
    c = _col(c)
    return F.when(F.bool_or(F.isnan(c)), F.lit(float("nan"))).otherwise(F.min(c))
