"""Parsing and validation of the forecast service's JSON responses."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from galewatch.schemas import DAILY_LISTS

VALUE_LISTS = tuple(DAILY_LISTS.values())
DAILY_FIELDS = ("time", *VALUE_LISTS)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_END_SENTINEL = "galewatch_end_of_document"
_BARE_NAN_PATTERN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'


def is_json(text: Column) -> Column:
    """Check whether all of `text` is valid JSON. Return false for null input.

    Spark's parser stops after the first value and returns partial results for malformed input. The
    text is therefore wrapped in an array and followed by a sentinel, which is at index 1 only if
    exactly one valid value precedes it. Objects, the common case, are skipped rather than
    converted, which is four times as fast.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    as_structs = F.from_json(
        wrapped, f"array<struct<{_END_SENTINEL}: boolean>>", STRICT_JSON_OPTIONS
    )
    as_strings = F.from_json(wrapped, "array<string>", STRICT_JSON_OPTIONS)
    has_sentinel = F.when(text.startswith("{"), F.get(as_structs, 1)[_END_SENTINEL])
    return has_sentinel.otherwise(
        F.get(as_strings, 1).contains(_END_SENTINEL)
    ).eqNullSafe(True)


def parse_response(
    response: Column, array_names: Iterable[str], element_type: str
) -> Column:
    """Parse a response into a struct of `daily` and `misfit`, or null if the JSON is invalid.

    `daily` contains `time` and the arrays in `array_names`. A field is null if it is missing, is
    not an array, or has an element that does not match `element_type`. The last two cases also set
    the corrupt record field, `misfit`. Any element can be parsed as a string.
    """
    fields_ddl = ", ".join(
        [
            "time: array<string>",
            *(f"{name}: array<{element_type}>" for name in array_names),
        ]
    )
    options = STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "misfit"}
    parsed = F.from_json(
        response, f"daily struct<{fields_ddl}>, misfit string", options
    )
    return F.when(is_json(response), parsed)


def daily_keys(response: Column) -> Column:
    """Return the distinct keys of a valid response's `daily` object, or null if there is none."""
    parsed = F.from_json(response, "daily map<string, variant>", STRICT_JSON_OPTIONS)
    return F.when(is_json(response), F.array_distinct(F.map_keys(parsed["daily"])))


def list_length(values: Column) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(values), F.lit(0))


def day_count(response: Column) -> Column:
    """Count the forecast days in a response."""
    return list_length(parse_response(response, (), "string")["daily"]["time"])


def nan_as_null(text: Column) -> Column:
    """Replace unquoted NaN in JSON with null. DataFrame libraries write it for missing values."""
    sanitized = F.regexp_replace(text, _BARE_NAN_PATTERN, "$1null")
    return F.when(text.contains("NaN"), sanitized).otherwise(text)
