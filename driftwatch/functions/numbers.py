"""Parsing numbers out of text the way the monitor accepts them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Whole numbers that surely fit a bigint.
SHORT_WHOLE_PATTERN = r"^[+-]?[0-9]{1,18}$"


def finite_decimal(text: Column) -> Column:
    """The text as a double when it is a finite decimal number, else null."""
    x = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(x) < F.lit(float("inf"))), x)


def whole_number(text: Column) -> Column:
    """The text as a bigint when it is a finite decimal with no fractional part (1, 1.0, 1e0), to the last digit."""
    x, exact = finite_decimal(text), text.try_cast("decimal(38,18)")
    other = F.when((x == F.floor(x)) & (exact == F.floor(exact)), exact.try_cast("long"))
    return F.when(text.rlike(SHORT_WHOLE_PATTERN), text.try_cast("long")).otherwise(other)
