"""Parsing of CSV file contents stored in a column.

Spark's CSV source applies one encoding and one header to all its files; uploads differ in both.
Fields are separated by commas and records by LF or CRLF. A double-quoted field may contain commas,
doubled quotes and line breaks. The patterns never backtrack, so files of any length are safe.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def is_utf8(content: Column) -> Column:
    """Check whether `content` is valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def decoded(content: Column) -> Column:
    """Decode `content` as UTF-8 and strip the BOM, or entirely as Latin-1 if any byte is invalid."""
    utf8_text = F.regexp_replace(content.cast("string"), "\\A\ufeff", "")
    return F.when(is_utf8(content), utf8_text).otherwise(
        F.decode(content, "ISO-8859-1")
    )


def records(text: Column) -> Column:
    """Split CSV text into records, including the header and skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def header(text: Column) -> Column:
    """Return the fields of the first record without scanning the rest of the file."""
    return fields(F.regexp_extract(text, _RECORD, 0))


def fields(record: Column) -> Column:
    """Split a record into unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    unquoted_fields = F.when(
        record.contains('"'), F.transform(raw_fields, _unquote_field)
    )
    return unquoted_fields.otherwise(F.split(record, ","))


def _unquote_field(field: Column) -> Column:
    stripped = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1")
    unescaped = F.replace(stripped, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null, since CSV does not distinguish the two."""
    return F.when(text != "", text)
