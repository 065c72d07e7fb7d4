"""Column expressions shared by the operators."""

from streamlens.functions.text import (
    CONTROL_AND_SPACE,
    double_text,
    java_trim,
    nan_aware_min,
    strict_decimal,
    strict_int,
    strict_long,
    with_double_text,
)

__all__ = [
    "with_double_text",
    "CONTROL_AND_SPACE",
    "double_text",
    "java_trim",
    "nan_aware_min",
    "strict_decimal",
    "strict_int",
    "strict_long",
]
