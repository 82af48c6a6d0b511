"""Tests for text parsing. Inputs are synthetic, and many are deliberately malformed."""

import csv
import io
import json
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from galewatch.functions import csv_text, parsing, responses
from galewatch.functions.labels import format_one_decimal
from tests import rows


def apply_parser(spark, parser, contents):
    parsed_df = rows.files(spark, *contents).withColumn(
        "result", parser(F.col("content"))
    )
    return rows.values(parsed_df, "result", by="file_id")


def assert_parses(spark, parser, expected_by_input, invalid_inputs=()):
    cases = expected_by_input | dict.fromkeys(invalid_inputs)
    assert dict(zip(cases, apply_parser(spark, parser, list(cases)))) == cases


def test_parse_finite_double(spark):
    numbers = {
        "1": 1.0,
        "-2.50": -2.5,
        "+.5": 0.5,
        "3.": 3.0,
        "1e3": 1000.0,
        "1.0E-2": 0.01,
    }
    invalid = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "12f",
        "1.5d",
        "3,5",
        "0x1p3",
        "--1",
        "1\n",
        "١",
    ]
    assert_parses(spark, parsing.parse_finite_double, numbers, invalid)


def test_parse_integer(spark):
    invalid = ["3.5", "3f", "2147483648"]
    assert_parses(
        spark, parsing.parse_integer, {"3": 3, "3.0": 3, "-1e2": -100}, invalid
    )
    long_cases = {"9007199254740993": 9007199254740993, "12.00": 12}
    assert_parses(
        spark, lambda text: parsing.parse_integer(text, "long"), long_cases, ["1e30"]
    )


def test_parse_date(spark):
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "2024-6-3",
        "2024",
        "2024-06-03T00:00",
        "soon",
    ]
    invalid += ["0000-01-01"]
    assert_parses(spark, parsing.parse_date, {"2024-02-29": date(2024, 2, 29)}, invalid)


def test_parse_timestamp_preserves_microseconds_and_ignores_dst(spark):
    timestamps = {
        "2024-03-31T02:30:00": datetime(2024, 3, 31, 2, 30),
        "2024-06-03T05:00:00.1234567": datetime(2024, 6, 3, 5, 0, 0, 123456),
    }
    invalid = ["2024-06-03 05:00:00", "2024-06-03T24:00:00", "2024-06-03T05:00:60"]
    invalid += ["2024-06-03T05:00:00Z"]
    assert_parses(spark, parsing.parse_timestamp, timestamps, invalid)


def test_format_one_decimal_matches_python_reference(spark):
    numbers = ["0", "85", "22.25", "0.35", "-3.46", "1234.5"]
    assert_parses(
        spark, format_one_decimal, {text: f"{float(text):.1f}" for text in numbers}
    )


def test_is_json_accepts_only_strictly_valid_json(spark):
    valid = [
        "{}",
        " [1, {}]\n",
        "null",
        "5",
        '"a"',
        '{"a": 1, "a": 2}',
        '{"it\'s": "NaN"}',
    ]
    invalid = [
        "",
        "{",
        '{"a": [1,',
        "{} x",
        "{}}",
        "{}{}",
        "1, 2",
        "{'a': 1}",
        "[NaN]",
        '"a\tb"',
    ]
    invalid += ['{},"city":"other"', "[1,]", "01"]
    assert_parses(
        spark,
        responses.is_json,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_only_unquoted_nan_becomes_null(spark):
    document = [
        float("nan"),
        "NaN",
        'a\\"NaN',
        {"NaN": [float("nan"), "N"]},
        float("nan"),
    ]
    (repaired,) = apply_parser(spark, responses.nan_as_null, [json.dumps(document)])
    assert json.loads(repaired) == [None, "NaN", 'a\\"NaN', {"NaN": [None, "N"]}, None]


def split_csv(text):
    return F.transform(csv_text.records(text), csv_text.fields)


def reference_split_csv(text):
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


CSV_TABLE_STRATEGY = st.lists(
    st.lists(st.text('a é,"\n\r', max_size=5), max_size=4), max_size=4
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(CSV_TABLE_STRATEGY, min_size=25, max_size=25))
def test_csv_splitting_matches_python_reference(spark, tables):
    texts = []
    for table in tables:
        buffer = io.StringIO()
        csv.writer(buffer).writerows(table)
        texts.append(buffer.getvalue())
    assert apply_parser(spark, split_csv, texts) == [
        reference_split_csv(text) for text in texts
    ]


@pytest.mark.parametrize(
    "text", ['5" pipe,b\nc,6" pipe\n', '\n\na,"b"c,\r\n\r\n,', '""\n"",""']
)
def test_csv_splitting_handles_irregular_quotes_and_blank_lines(spark, text):
    assert apply_parser(spark, split_csv, [text]) == [reference_split_csv(text)]


def test_very_long_fields_and_records_do_not_overflow_the_stack(spark):
    text = '"' + 'a""\n' * 100_000 + '"' + ",b" * 100_000
    assert apply_parser(spark, split_csv, [text]) == [
        [['a"\n' * 100_000] + ["b"] * 100_000]
    ]
