"""Tests for file readers and writers. Uploads are synthetic, and some are deliberately corrupt."""

import csv
import io
import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from galewatch.schemas import SILVER
from galewatch.sources import bronze_json, city_lists, layer_files, queries
from tests import rows

CITY_CSV = """\
city,lat,lng,admin_name
Alpha,33.5,-7.5,North
Bravo,31.25,-8.0,
Écho,27.125,x,South
"""
CITY_ROWS = [
    (1, "Alpha", 33.5, -7.5, "North"),
    (2, "Bravo", 31.25, -8.0, None),
    (3, "Écho", 27.125, None, "South"),
]
REORDERED_CSV = "\r\n".join(
    ",".join(line.split(",")[::-1]) for line in CITY_CSV.splitlines()
)
SILVER_HEADER = ",".join(SILVER.names)
EDGE_CASE_NAMES = [
    ' Pont, "le Vieux" ',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "#1",
    "back\\",
    "NaN",
    "null",
    "É",
]


@pytest.mark.parametrize(
    "content",
    [*map(CITY_CSV.encode, ("utf-8", "utf-8-sig", "latin-1")), REORDERED_CSV.encode()],
)
def test_read_city_list_handles_encodings_and_column_order(spark, tmp_path, content):
    (tmp_path / "cities.csv").write_bytes(content)
    assert (
        rows.values(city_lists.read_city_list(spark, str(tmp_path / "cities.csv")))
        == CITY_ROWS
    )


def test_read_city_list_numbers_rows_by_file_and_line(spark, tmp_path):
    (tmp_path / "b.csv").write_bytes("lng,lat,city\n1,2,Île\n".encode("latin-1"))
    (tmp_path / "a.csv").write_bytes(CITY_CSV.encode())
    actual = rows.values(city_lists.read_city_list(spark, str(tmp_path)))
    assert actual == [*CITY_ROWS, (4, "Île", 2.0, 1.0, None)]


@pytest.mark.parametrize("text", ["city,lat\nA,1\n", "City,lat,lng\nA,1,2\n", "\n", ""])
def test_read_city_list_raises_on_missing_required_columns(spark, tmp_path, text):
    (tmp_path / "cities.csv").write_text(text)
    with pytest.raises(ValueError, match="city, lat, lng"):
        city_lists.read_city_list(spark, str(tmp_path))


@pytest.mark.parametrize(
    "read",
    [
        city_lists.read_city_list,
        bronze_json.read_bronze,
        layer_files.read_silver_csv,
        layer_files.read_silver_parquet,
        layer_files.read_gold_csv,
    ],
)
def test_readers_raise_on_missing_input(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path / "absent"))


def test_uploaded_files_are_validated_independently(spark):
    mixed_encoding = "city,lat,lng\nÉ,1,2\n".encode() + "É,3,4\n".encode("latin-1")
    invalid_utf8_with_bom = b"\xef\xbb\xbfcity,lat,lng\xff"
    files_df = rows.files(
        spark, mixed_encoding, b"", b'\nlng, lat\n"1\n2",3\n\n', invalid_utf8_with_bom
    )
    assert rows.values(city_lists.check_city_files(files_df)) == [
        (1, "latin-1", "", True, 2),
        (2, "utf-8", "city,lat,lng", False, 0),
        (3, "utf-8", "city,lat", False, 1),
        (4, "latin-1", "city,lng", False, 0),
    ]
    imported = city_lists.import_city_files(files_df, ("city", "population"))
    assert rows.values(imported.rows) == [(1, 1, "Ã\x89", None), (1, 2, "É", None)]
    assert rows.values(imported.refused, "file_id") == [2, 3, 4]


def test_silver_csv_round_trip(spark, tmp_path):
    precise_fields = {
        "temperature_max": 0.1 + 0.2,
        "extracted_at": datetime(2024, 3, 31, 2, 30, 0, 123456),
    }
    null_fields = {"city": None, "date": None, "latitude": None, "weather_code": None}
    silver_df = rows.silver(
        spark,
        *({"city": name} | precise_fields for name in EDGE_CASE_NAMES),
        null_fields,
    )
    layer_files.write_csv(silver_df.coalesce(1), str(tmp_path))
    assert rows.values(
        layer_files.read_silver_csv(spark, str(tmp_path))
    ) == rows.values(silver_df)


def test_read_silver_csv_accepts_decimal_codes_and_whole_seconds(spark, tmp_path):
    line = "A,1,2,2024-07-01,1,2,3,4,5,6,3.0,2024-07-01 06:00:00"
    (tmp_path / "a.csv").write_text(f"{SILVER_HEADER}\n{line}\n")
    actual = rows.values(layer_files.read_silver_csv(spark, str(tmp_path)))
    assert actual == [("A", 1, 2, rows.day(1), 1, 2, 3, 4, 5, 6, 3, rows.MORNING)]


def test_read_silver_csv_raises_on_header_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        SILVER_HEADER.replace("longtitude", "longitude") + "\n"
    )
    with pytest.raises(ValueError, match="longtitude"):
        layer_files.read_silver_csv(spark, str(tmp_path))


def test_silver_import_sets_unparseable_fields_to_null(spark):
    lines = ' A ,x,2,2024-02-30,NaN,,3,4,5,6,3.5,2024-07-01T06:00:00,surplus\r\n\r\n"B\nC",1'
    files_df = rows.files(
        spark, f"{SILVER_HEADER}\r\n{lines}", f"{SILVER_HEADER},more\nA\n", ""
    )
    imported = layer_files.import_silver_files(files_df)
    assert rows.values(imported.rows) == [
        (1, 1, " A ", None, 2, None, None, None, 3, 4, 5, 6, None, None),
        (1, 2, "B\nC", 1, *[None] * 10),
    ]
    assert rows.values(imported.refused, "file_id") == [2, 3]


def test_write_bronze_nests_response_and_preserves_nulls_and_accents(spark, tmp_path):
    pretty_json = '{\n "daily": {"x": [1.10, 1e400, null]},\r\n "unit": "°C"}'
    bronze_df = rows.bronze(
        spark, {"city": "É}", "raw_response": pretty_json}, {"raw_response": '{"cut'}
    )
    bronze_json.write_bronze(bronze_df.coalesce(1), str(tmp_path))
    first, second = (
        next(tmp_path.glob("part-*")).read_text(encoding="utf-8").splitlines()
    )
    assert "É}" in first and "1.10" in first and '"admin_name":null' in first
    assert json.loads(first)["raw_response"] == json.loads(pretty_json)
    assert json.loads(second)["raw_response"] == '{"cut'


def test_read_bronze_raises_on_json_array_file(spark, tmp_path):
    (tmp_path / "run.json").write_text(json.dumps([{"city": "A"}], indent=4))
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        bronze_json.read_bronze(spark, str(tmp_path)).collect()


def test_only_complete_arrays_of_objects_are_imported(spark):
    valid = (
        '[{"city": NaN, "lat": 1, "admin_name": "NaN", "raw_response": {"a": [NaN]}},\n'
    )
    valid += '{"raw_response": null, "lng": "east"}, {"raw_response": "text"}]'
    invalid = [
        valid[:-1],
        valid + "]",
        '{"city": "A"}',
        '[{"city": "A"}, 1]',
        "[null]",
        "[[{}]]",
        "",
    ]
    imported = bronze_json.import_bronze_arrays(
        rows.files(spark, valid, " []", *invalid)
    )
    assert rows.values(imported.rows) == [
        (1, 1, None, 1.0, None, "NaN", '{"a":[null]}', None),
        (2, 1, *[None] * 6),
        (3, 1, None, None, None, None, '"text"', None),
    ]
    assert rows.values(imported.refused, "file_id") == list(range(3, 3 + len(invalid)))


def read_uploaded_files(data_dir, table):
    files = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return sorted((file["file_id"], file["content"]) for file in files)


def parse_csv_records(text):
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def convert_or_none(convert, text):
    try:
        return convert(text) if text else None
    except ValueError:
        return None


def test_sample_city_files_match_python_reference(spark, sample_dir):
    texts, checks, cities = [], [], []
    for file_id, content in read_uploaded_files(sample_dir, "city_files"):
        try:
            encoding, text = "utf-8", content.decode("utf-8-sig")
        except UnicodeDecodeError:
            encoding, text = "latin-1", content.decode("latin-1")
        header, *records = parse_csv_records(text) or [[]]
        missing_columns = ",".join(
            name for name in ("city", "lat", "lng") if name not in header
        )
        texts.append(text)
        checks.append(
            (file_id, encoding, missing_columns, not missing_columns, len(records))
        )
        converters = {
            "city": str,
            "lat": float,
            "lng": float,
            "admin_name": str,
            "population": int,
        }
        for record_no, record in enumerate([] if missing_columns else records, start=1):
            fields = dict(zip(header, record))
            cities.append(
                (
                    file_id,
                    record_no,
                    *(
                        convert_or_none(convert, fields.get(name))
                        for name, convert in converters.items()
                    ),
                )
            )

    assert (
        rows.values(queries.decoded_city_files(spark, sample_dir), "text", by="file_id")
        == texts
    )
    assert rows.values(queries.city_files_check(spark, sample_dir)) == checks
    assert rows.values(queries.city_files_scan(spark, sample_dir)) == cities
    rejected_ids = rows.values(queries.refused_city_files(spark, sample_dir), "file_id")
    assert rejected_ids == [check[0] for check in checks if not check[3]]


def test_sample_silver_files_match_python_reference(spark, sample_dir):
    converters = [
        str,
        float,
        float,
        date.fromisoformat,
        *[float] * 7,
        datetime.fromisoformat,
    ]
    expected = [
        (file_id, record_no, *map(convert_or_none, converters, record))
        for file_id, text in read_uploaded_files(sample_dir, "silver_files")
        if parse_csv_records(text)[0] == SILVER.names
        for record_no, record in enumerate(parse_csv_records(text)[1:], start=1)
    ]
    assert rows.values(queries.silver_csv_import(spark, sample_dir)) == expected


def test_sample_bronze_files_match_python_reference(spark, sample_dir):
    expected = []
    for file_id, text in read_uploaded_files(sample_dir, "bronze_files"):
        records = (
            convert_or_none(
                lambda t: json.loads(t, parse_constant=lambda _: None), text
            )
            or []
        )
        for record_no, record in enumerate(records, start=1):
            n_days = len(
                record.get("raw_response", {}).get("daily", {}).get("time") or []
            )
            metadata = {"file_id": file_id, "record_no": record_no, "n_days": n_days}
            expected.append({"raw_response": None} | record | metadata)

    imported_rows = (
        queries.bronze_array_import(spark, sample_dir)
        .orderBy("file_id", "record_no")
        .collect()
    )
    parsed = [
        r.asDict() | {"raw_response": convert_or_none(json.loads, r.raw_response)}
        for r in imported_rows
    ]
    assert parsed == expected
    records = queries.bronze_array_records(spark, sample_dir)
    bronze_rows = rows.values(records, "run_id", "record_id", "raw_response")
    assert bronze_rows == [
        (r.file_id, r.record_no, r.raw_response) for r in imported_rows
    ]
