"""Readers for city list CSV files, in any column order and encoded as UTF-8 or Latin-1."""

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.functions import csv_text
from galewatch.functions.parsing import parse_finite_double, parse_integer
from galewatch.operators.ordering import add_row_numbers
from galewatch.schemas import CITY_LIST, DOUBLE, LONG
from galewatch.sources.csv_files import (
    group_files_by_layout,
    file_order_key,
    scan_as_text,
)
from galewatch.sources.files import require_path
from galewatch.sources.uploads import ImportResult, explode_records, split_csv

REQUIRED_COLUMNS = ["city", "lat", "lng"]
FETCH_COLUMNS = (*REQUIRED_COLUMNS, "admin_name")


def decode_city_files(files: DataFrame) -> DataFrame:
    """Return each file's `encoding` and `text`. Files with any invalid UTF-8 decode as Latin-1."""
    content = F.col("content")
    return files.select(
        "file_id",
        "file_name",
        F.when(csv_text.is_utf8(content), "utf-8")
        .otherwise("latin-1")
        .alias("encoding"),
        csv_text.decoded(content).alias("text"),
    )


def _parse_city_files(files: DataFrame) -> DataFrame:
    missing = F.array_except(F.lit(REQUIRED_COLUMNS), "header")
    return split_csv(decode_city_files(files), F.col("text")).withColumns(
        {
            "missing_columns": F.array_join(missing, ","),
            "accepted": F.size(missing) == 0,
        }
    )


def check_city_files(files: DataFrame) -> DataFrame:
    """Report each file's encoding, missing required columns and record count."""
    n_rows = F.size("records").cast("long").alias("n_rows")
    return _parse_city_files(files).select(
        "file_id", "encoding", "missing_columns", "accepted", n_rows
    )


def import_city_files(files: DataFrame, columns: tuple[str, ...]) -> ImportResult:
    """Import and cast the given `columns`, rejecting files that lack a required column.

    Columns are matched by exact name. Empty fields, missing columns and invalid numbers are null.
    """
    parsed = _parse_city_files(files)
    column_indexes = F.array(
        *((F.array_position("header", name) - 1).cast("int") for name in columns)
    )
    records = explode_records(
        parsed.where("accepted"), "row_no", column_indexes.alias("places")
    )
    rows = records.withColumn("fields", csv_text.fields(F.col("record"))).select(
        "file_id",
        "row_no",
        *(
            _cast_field(name, F.get("fields", F.col("places")[index])).alias(name)
            for index, name in enumerate(columns)
        ),
    )
    rejected = parsed.where("NOT accepted").select(
        "file_id",
        "file_name",
        "missing_columns",
        F.lit(",".join(REQUIRED_COLUMNS)).alias("required_columns"),
    )
    return ImportResult(rows, rejected)


def _cast_field(name: str, field: Column) -> Column:
    dtype = CITY_LIST[name].dataType
    if dtype == DOUBLE:
        return parse_finite_double(field)
    return (
        parse_integer(field, "long") if dtype == LONG else csv_text.empty_as_null(field)
    )


def read_city_list(spark: SparkSession, path: str) -> DataFrame:
    """`src_pos`, city, lat, lng and admin_name from a CSV file or a folder of them.

    `src_pos` is the row's place in the list, by file name and then by line, unless every file
    brings its own. A missing path raises FileNotFoundError and a missing column ValueError.
    """
    require_path(spark, path, "city list")
    groups = group_files_by_layout(spark, path)
    headers = {layout: next(csv.reader(layout.header.split("\r"))) for layout in groups}
    rejected = [
        min(groups[key])
        for key in groups
        if not set(REQUIRED_COLUMNS) <= set(headers[key])
    ]
    if rejected or not groups:
        required = ", ".join(REQUIRED_COLUMNS)
        raise ValueError(
            f"{min(rejected, default=path)} must have the columns {required}"
        )

    scans = []
    for layout, header in headers.items():
        fields = {
            name: F.col(f"field{header.index(name)}") if name in header else F.lit("")
            for name in ("src_pos", *FETCH_COLUMNS)
        }
        typed_cols = [
            _cast_field(name, field).alias(name) for name, field in fields.items()
        ]
        scan = scan_as_text(spark, layout, groups[layout], len(header))
        scans.append(scan.select(*typed_cols, file_order_key().alias("place")))
    cities = reduce(DataFrame.union, scans)
    if not all("src_pos" in header for header in headers.values()):
        cities = add_row_numbers(cities.drop("src_pos"), ["place"], "src_pos")
    return cities.select("src_pos", *FETCH_COLUMNS)
