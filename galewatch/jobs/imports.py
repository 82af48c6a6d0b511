"""Ingestion jobs for externally produced files. Each takes a DataFrame with one row per file."""

from pyspark.sql import DataFrame

from galewatch.notices import report
from galewatch.plans.execution import run_concurrently, ensure_parallelism
from galewatch.sources.bronze_json import import_bronze_arrays, write_bronze
from galewatch.sources.city_lists import FETCH_COLUMNS, import_city_files
from galewatch.sources.layer_files import import_silver_files


def import_city_lists(files_df: DataFrame, rejects_path: str) -> DataFrame:
    """Parse uploaded city lists into typed rows and report files missing required columns."""
    imported = import_city_files(files_df, (*FETCH_COLUMNS, "population"))
    report(imported.refused, "City lists refused", rejects_path)
    return imported.rows


def take_silver_files(files_df: DataFrame, rejects_path: str) -> DataFrame:
    """Parse silver CSV files into typed rows and report files with an unexpected header."""
    imported = import_silver_files(files_df)
    report(imported.refused, "Silver files refused", rejects_path)
    return imported.rows


def rewrite_bronze_arrays(
    files_df: DataFrame, bronze_path: str, rejects_path: str
) -> None:
    """Overwrite `bronze_path` with records from JSON array files and report malformed files."""
    imported = import_bronze_arrays(ensure_parallelism(files_df, "file_id"))
    run_concurrently(
        files_df.sparkSession,
        lambda: write_bronze(imported.rows, bronze_path),
        lambda: report(imported.refused, "Bronze files refused", rejects_path),
    )
