"""Numeric parsing, percentage and rounding expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, try_divide, when

# A cast alone would also accept NaN, Infinity, 1f and hexadecimal forms.
_DECIMAL_TEXT = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def to_double(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid."""
    return when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def to_count(text: Column) -> Column:
    """Parse a 32-bit integer, rounding half away from zero; null if invalid or out of range."""
    return F.round(to_double(text)).try_cast("int")


def fail_on_invalid_cast(text: Column, parsed: Column, field_name: str) -> Column:
    """Return `parsed`, failing the job if a non-null `text` could not be converted."""
    message = concat(lit(f"{field_name} is not a valid number: "), text)
    return when(text.isNotNull(), coalesce(parsed, raise_error(message)))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as an unrounded percentage, or null if `denominator` is zero."""
    return try_divide(numerator * 100.0, denominator.cast("double"))


def round_places(value: Column, decimal_places: int) -> Column:
    """Round a double by scaling it, rounding half away from zero and scaling back.

    `F.round(value, decimal_places)` rounds the decimal representation, which differs near ties:
    23 out of 4,000 is 0.57 percent here but 0.58 with `F.round`.
    """
    scale = 10.0**decimal_places
    return F.round(value * scale) / scale
