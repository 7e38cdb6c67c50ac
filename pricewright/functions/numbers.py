"""Numeric parsing and handling of missing and non-finite values.

Results do not depend on ``spark.sql.ansi.enabled``. A failed cast incurs a JVM exception, so strings
are validated first with a cheap check that nearly all numbers pass, falling back to a regex.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

from pricewright.functions.text import MISSING_VALUE_TEXT, matches

# Accepted numeric formats. Leading and trailing ASCII whitespace is allowed.
DOUBLE_PATTERN = (
    r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:nan|[+-]?inf|[+-]?infinity)"
)
INTEGER_PATTERN = r"[+-]?\d++"
INTEGER_WITH_FRACTION_PATTERN = r"[+-]?\d++(?:\.\d*+)?"


def parse_double(text: Column) -> Column:
    """Parse a decimal number, NaN or infinity as a double. Return null for any other text."""
    is_candidate = _starts_and_ends_with_digit(text) | matches(text, DOUBLE_PATTERN)
    return F.when(text == MISSING_VALUE_TEXT, math.nan).when(
        is_candidate, text.try_cast("double")
    )


def parse_integer(
    text: Column, data_type: DataType | str = "int", strict: bool = False
) -> Column:
    """Parse an integer of the given type. Return null for malformed or out-of-range values.

    Exports often write integers as ``8.0``, so the fractional part is truncated unless ``strict`` is set.
    """
    pattern = INTEGER_PATTERN if strict else INTEGER_WITH_FRACTION_PATTERN
    is_candidate = (~text.contains(".") & _starts_and_ends_with_digit(text)) | matches(
        text, pattern
    )
    return F.when(is_candidate, F.substring_index(text, ".", 1).try_cast(data_type))


def parse_as(text: Column, data_type: DataType, strict: bool = False) -> Column:
    """Parse text as the given type. Malformed values become null instead of failing the job."""
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type, strict)
    if isinstance(data_type, (DoubleType, FloatType)):
        return parse_double(text).cast(data_type)
    return text.try_cast(data_type)


def is_missing(value: Column) -> Column:
    """Return whether the value is null or NaN. Infinities are not considered missing."""
    return value.isNull() | F.isnan(value)


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null.

    Uses plain comparisons to allow Parquet predicate pushdown. NaN is excluded because Spark orders it
    above infinity.
    """
    return (value > -math.inf) & (value < math.inf)


def is_infinite(value: Column) -> Column:
    """Return whether the value is positive or negative infinity. The result is never null."""
    return F.abs(value.cast("double")).eqNullSafe(math.inf)


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing non-finite values with null so that aggregates ignore them."""
    return F.when(is_finite(value), value.cast("double"))


def nan_to_null(value: Column) -> Column:
    """Cast to double, replacing NaN with null."""
    return F.nanvl(value.cast("double"), F.lit(None))


def fill_missing(value: Column, fill_value: Column | float) -> Column:
    """Replace null and NaN with ``fill_value``."""
    return F.when(is_missing(value), fill_value).otherwise(value)


def _starts_and_ends_with_digit(text: Column) -> Column:
    digit_upper_bound = chr(ord("9") + 1)
    return (
        (text >= "0")
        & (text < digit_upper_bound)
        & F.lit(string.digits).contains(F.substring(text, -1, 1))
    )
