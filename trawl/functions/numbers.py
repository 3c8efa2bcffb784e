"""Lenient number parsing for text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.
DECIMAL_PATTERN = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"

# A plain integer: optional sign and digits only.
INTEGER_PATTERN = "^[+-]?[0-9]+\\z"


def parse_decimal(s: Column, trim_spaces: bool = True) -> Column:
    """The double value of a decimal text, or null when it does not parse."""
    t = F.trim(s) if trim_spaces else s
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_int32(s: Column) -> Column:
    """The value of a plain integer text that fits 32 bits, or null."""
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))
