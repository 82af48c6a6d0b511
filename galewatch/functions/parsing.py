"""Strict string parsers. Invalid input becomes null unless otherwise noted.

Spark's built-in casts are too lenient: they accept `12f` and `NaN` as numbers and `2024` as a
date. Each cast is therefore guarded by a regex.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"\d\d:\d\d:\d\d(?:\.\d+)?"


def _cast_if_matches(text: Column, pattern: str, kind: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(kind))


def is_finite(number: Column) -> Column:
    """Check that a double is neither NaN nor infinite. Return null for null input."""
    return F.abs(number) < math.inf


def parse_finite_double(text: Column) -> Column:
    """Parse a finite number in decimal notation as a double."""
    return F.when(
        is_finite(_cast_if_matches(text, _DECIMAL, "double")), text.try_cast("double")
    )


def parse_number_or_nan(text: Column) -> Column:
    """Parse a double, returning NaN for invalid input to distinguish it from null."""
    return F.when(
        text.isNotNull(),
        F.coalesce(_cast_if_matches(text, _DECIMAL, "double"), F.lit(math.nan)),
    )


def parse_double_lenient(text: Column) -> Column:
    """Parse a double, also accepting `inf` and `Infinity`. Return NaN for invalid input."""
    # The cast only accepts invalid input when it ends in a letter.
    is_safe_to_cast = (F.right(text, F.lit(1)).between("0", "9")) | ~text.rlike(
        r"[\d.][dDfF]"
    )
    number = F.coalesce(
        F.when(is_safe_to_cast, text.try_cast("double")), F.lit(math.nan)
    )
    return F.when(text.isNotNull(), number)


def parse_integer(text: Column, kind: str = "int") -> Column:
    """Parse a whole number that fits the integer type `kind`; `3.0` is accepted as 3."""
    value = F.coalesce(text.try_cast(kind), text.try_cast("double").try_cast(kind))
    return F.when(_cast_if_matches(text, _DECIMAL, "double") % 1 == 0, value)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _cast_if_matches(text, _DATE, "date")


def parse_timestamp(text: Column, separator: str = "T") -> Column:
    """Parse a valid timestamp, keeping optional fractional seconds to microsecond precision."""
    return _cast_if_matches(text, _DATE + separator + _TIME_OF_DAY, "timestamp_ntz")
