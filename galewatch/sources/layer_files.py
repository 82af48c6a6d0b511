"""CSV and Parquet readers and writers for the silver and gold layers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from galewatch.functions import csv_text, parsing
from galewatch.operators.ordering import add_row_numbers
from galewatch.schemas import (
    DATE,
    DOUBLE,
    GOLD,
    INT,
    LINEAGE,
    LONG,
    SILVER,
    STRING,
    TIME,
    schema,
)
from galewatch.sources.csv_files import CSV_OPTIONS, file_order_key, build_csv_scans
from galewatch.sources.files import require_path
from galewatch.sources.parquet_files import group_files_by_schema
from galewatch.sources.uploads import ImportResult, explode_records, split_csv

# Cap the file size: a CSV file that is gzipped or has a quoted line break is read by one task.
ROWS_PER_CSV_FILE = 1_000_000

CSV_COMPRESSION_SETTING = "spark.galewatch.csvCompression"

# Makes Spark read nanosecond timestamps as longs instead of rejecting them.
_NANOSECONDS_SETTING = "spark.sql.legacy.parquet.nanosAsLong"


def write_csv(rows: DataFrame, path: str, compression: str | None = None) -> None:
    """Overwrite a CSV folder, keeping surrounding whitespace and microseconds Spark would drop.

    Uncompressed layers would dominate a run's output size, so files are gzipped by default. Set
    `compression` (takes precedence) or `spark.galewatch.csvCompression` to another codec or 'none'.
    """
    rows.write.mode("overwrite").options(
        **CSV_OPTIONS,
        compression=compression
        or rows.sparkSession.conf.get(CSV_COMPRESSION_SETTING, "gzip"),
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_CSV_FILE,
    ).csv(path)


def write_parquet(rows: DataFrame, path: str) -> int:
    """Overwrite a Parquet folder and return the row count observed during the write."""
    metrics = Observation()
    rows.observe(metrics, F.count("*").alias("n_rows")).write.mode("overwrite").parquet(
        path
    )
    return metrics.get["n_rows"]


def read_silver_parquet(
    spark: SparkSession, path: str, numbered: bool = False
) -> DataFrame:
    """Read silver Parquet files that share a schema, including any lineage columns.

    If `numbered` is set, rows without lineage get a `seq` ordered by file name and row position.
    """
    require_path(spark, path, "silver rows")
    return _resolve_file_order(_scan_silver_parquet(spark, [path]), numbered)


def import_silver_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Import silver Parquet files whose column types may differ, adding each row's `file_name`.

    DataFrame libraries write dates and times in nanoseconds, and codes as doubles if any is null.
    Raises FileNotFoundError for a missing path and ValueError for a missing column.
    """
    for path in paths:
        require_path(spark, path, "silver rows")
    scans = [
        _scan_silver_parquet(spark, files).select("place.file_path", *SILVER.names)
        for files in group_files_by_schema(spark, paths)
    ]
    empty_df = spark.createDataFrame(
        [], schema(schema(file_name=STRING), SILVER)
    ).limit(0)
    return reduce(DataFrame.union, scans, empty_df)


def read_silver_csv(
    spark: SparkSession, path: str, numbered: bool = False
) -> DataFrame:
    """Read silver rows from CSV, including any leading lineage columns.

    If `numbered` is set, rows without lineage get a `seq` ordered by file name and line.
    """
    return _resolve_file_order(
        _scan_layer_csv(spark, path, SILVER, "silver rows"), numbered
    )


def read_gold_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read gold rows from CSV, including any leading lineage columns."""
    return _scan_layer_csv(spark, path, GOLD, "gold rows").drop("place")


def _resolve_file_order(rows: DataFrame, numbered: bool) -> DataFrame:
    if numbered and not {"seq", "record_id"} & set(rows.columns):
        rows = add_row_numbers(rows, ["place"], "seq")
    return rows.drop("place")


def _scan_silver_parquet(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    spark.conf.set(_NANOSECONDS_SETTING, True)
    rows = spark.read.parquet(*paths)
    if missing := [name for name in SILVER.names if name not in rows.columns]:
        raise ValueError(f"{paths[0]} lacks the columns {', '.join(missing)}")

    def cast_column(name: str, target_type: DataType) -> Column:
        value = F.col(name)
        source_type = rows.schema[name].dataType
        if target_type in (DATE, TIME) and source_type == LONG:
            micros = f"({name} - pmod({name}, 1000)) DIV 1000"
            value = F.expr(
                f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * ({micros})"
            )
        elif target_type == INT and source_type != INT:
            value = F.when(value % 1 == 0, value.try_cast(INT))
        return value.cast(target_type).alias(name)

    lineage_cols = [name for name in rows.columns if name in LINEAGE.names]
    data_cols = [cast_column(field.name, field.dataType) for field in SILVER]
    return rows.select(*lineage_cols, *data_cols, file_order_key().alias("place"))


def _scan_layer_csv(
    spark: SparkSession, path: str, layer: StructType, description: str
) -> DataFrame:
    """Read CSV with the layer's schema, failing on any file with a mismatched header.

    Numeric columns are read as strings and then parsed. A code may be written as `3.0`. An invalid
    measure or coordinate becomes NaN, which causes the load to reject its run.
    """
    require_path(spark, path, description)
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    lineage = StructType([LINEAGE[name] for name in header if name in LINEAGE.names])
    if header != lineage.names + layer.names:
        raise ValueError(f"{path} must have the columns {', '.join(layer.names)}")
    parsers = {DOUBLE: parsing.parse_double_lenient, INT: parsing.parse_integer}
    numeric_cols = {
        f.name: parsers[f.dataType](F.col(f.name))
        for f in layer
        if f.dataType in parsers
    }
    types = {
        field.name: STRING if field.name in numeric_cols else field.dataType
        for field in layer
    }
    reader = spark.read.schema(schema(lineage, **types)).options(
        **CSV_OPTIONS, enforceSchema=False
    )
    scans = [
        scan.withColumn("place", file_order_key())
        for scan in build_csv_scans(spark, reader, path)
    ]
    return reduce(DataFrame.union, scans).withColumns(numeric_cols)


def import_silver_files(files_df: DataFrame) -> ImportResult:
    """Parse typed rows from CSV files whose header exactly matches the silver columns.

    Empty, missing or unparseable fields become null. No values are imputed.
    """
    split_df = split_csv(files_df, F.col("content").cast("string"))
    has_valid_header = F.col("header") == F.lit(SILVER.names)
    records_df = explode_records(split_df.where(has_valid_header), "row_no")
    parsed_df = records_df.withColumn(
        "fields", csv_text.fields(F.col("record"))
    ).select(
        "file_id",
        "row_no",
        *(
            _cast_field(F.get("fields", index), field.dataType).alias(field.name)
            for index, field in enumerate(SILVER)
        ),
    )
    rejected_df = split_df.where(~has_valid_header).select(
        "file_id", "file_name", F.array_join("header", ",").alias("header")
    )
    return ImportResult(parsed_df, rejected_df)


def _cast_field(field: Column, target_type: DataType) -> Column:
    converters = {
        STRING: csv_text.empty_as_null,
        DOUBLE: parsing.parse_finite_double,
        INT: parsing.parse_integer,
        DATE: parsing.parse_date,
        TIME: lambda text: parsing.parse_timestamp(text, separator=" "),
    }
    return converters[target_type](field)
