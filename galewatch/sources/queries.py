"""Import and round-trip queries over a data folder. Files go to the shared scratch folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.functions.responses import day_count
from galewatch.jobs import imports
from galewatch.layers.scoring import to_gold
from galewatch.plans.checkpoints import new_scratch_path
from galewatch.sources import bronze_json, city_lists, layer_files
from galewatch.sources.tables import Tables


def decoded_city_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded city list as text, with its detected encoding."""
    return city_lists.decode_city_files(Tables(spark, data_dir).city_files)


def city_files_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded city list's encoding, missing columns and size."""
    return city_lists.check_city_files(Tables(spark, data_dir).city_files)


def refused_city_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded city lists that are missing a required column."""
    files_df = Tables(spark, data_dir).city_files
    return city_lists.import_city_files(files_df, city_lists.FETCH_COLUMNS).refused


def city_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all valid uploaded city lists into one typed DataFrame."""
    files_df = Tables(spark, data_dir).city_files
    return imports.import_city_lists(
        files_df, new_scratch_path(spark, "refused-city-lists")
    )


def bronze_array_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of legacy single-file bronze runs without rewriting them."""
    return bronze_json.import_bronze_arrays(Tables(spark, data_dir).bronze_files).rows


def bronze_array_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite legacy single-file bronze runs as JSON Lines and read them back."""
    folder = new_scratch_path(spark, "bronze-import")
    files_df = Tables(spark, data_dir).bronze_files
    imports.rewrite_bronze_arrays(files_df, f"{folder}/bronze", f"{folder}/refused")
    return bronze_json.read_bronze(spark, f"{folder}/bronze").select(
        F.col("run_id").alias("file_id"),
        F.col("record_id").cast("int").alias("record_no"),
        "city",
        "lat",
        "lng",
        "admin_name",
        "extracted_at",
        "raw_response",
        day_count(F.col("raw_response")).alias("n_days"),
    )


def silver_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import legacy silver CSV files as typed rows."""
    files_df = Tables(spark, data_dir).silver_files
    return imports.take_silver_files(
        files_df, new_scratch_path(spark, "refused-silver-files")
    )


def bronze_through_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the bronze records through JSON."""
    path = new_scratch_path(spark, "bronze")
    bronze_json.write_bronze(Tables(spark, data_dir).bronze_to_parse, path)
    return bronze_json.read_bronze(spark, path)


def silver_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the silver rows through CSV."""
    path = new_scratch_path(spark, "silver-csv")
    layer_files.write_csv(Tables(spark, data_dir).silver_to_print, path)
    return layer_files.read_silver_csv(spark, path)


def silver_through_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the silver rows through Parquet."""
    path = new_scratch_path(spark, "silver-parquet")
    layer_files.write_parquet(Tables(spark, data_dir).silver, path)
    return layer_files.read_silver_parquet(spark, path)


def gold_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the silver rows and round-trip the resulting gold rows through CSV."""
    path = new_scratch_path(spark, "gold-csv")
    layer_files.write_csv(to_gold(Tables(spark, data_dir).silver_to_print), path)
    return layer_files.read_gold_csv(spark, path)
