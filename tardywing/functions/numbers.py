"""Numeric parsing and missing-value handling for string and double columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that represent a missing value in input CSV files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL")

# Stricter than a cast, which would also accept "12d", "0x1p3" and "Infinity".
_DECIMAL = r"^\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*$"


def has_value(number: Column) -> Column:
    """Check whether a double is neither null nor NaN."""
    return number.isNotNull() & ~F.isnan(number)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(number), number)


def missing_to_null(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null for invalid input."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def whole(number: Column) -> Column:
    """Cast a double to int if the cast is lossless (e.g. 517.0 to 517), otherwise return null."""
    integer = number.try_cast("int")
    return F.when(integer == number, integer)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
