"""Backfill missing facts from archived runs without overwriting existing data."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.layers.cleaning import clean_days
from galewatch.layers.scoring import to_gold
from galewatch.notices import report
from galewatch.operators.joins import skew_join
from galewatch.plans.checkpoints import checkpoint, materialize_to_parquet
from galewatch.plans.execution import ensure_parallelism
from galewatch.schemas import GOLD, SILVER
from galewatch.sources.bronze_json import import_bronze_arrays
from galewatch.sources.layer_files import import_silver_files
from galewatch.sources.stored_table import collect_distinct_dates
from galewatch.warehouse.constraints import find_invalid_rows
from galewatch.warehouse.facts import deduplicate_forecasts
from galewatch.warehouse.load import write_cities, write_facts
from galewatch.warehouse.star import with_city_names
from galewatch.warehouse.store import Warehouse

_FILE_KEY = ["source", "file_id"]


@dataclass(frozen=True)
class BackfillResult:
    """The archived city-days, each with its `action` and latest file, and the rejected files."""

    city_days: DataFrame
    refused_files: DataFrame


def backfill(
    warehouse: Warehouse,
    bronze_files: DataFrame,
    silver_files: DataFrame,
    loaded_at: datetime,
) -> BackfillResult:
    """Insert the latest archived forecast for each city-day missing from the fact table.

    Each file is one run. A file that is corrupt or has an invalid row is rejected in full without
    affecting the others. Unknown cities are inserted; existing cities and facts are unchanged.
    """
    archived, rejected_files = _import_archive_rows(bronze_files, silver_files)
    sort_key = F.struct("extracted_at", *_FILE_KEY, "record_id", "day_pos")
    record = F.struct(*_FILE_KEY, "record_id", "day_pos", *GOLD.names)
    latest = (
        archived.groupBy("city", "date")
        .agg(F.max_by(record, sort_key).alias("row"))
        .select("row.*")
    )

    cities = warehouse.create().cities.read()
    existing = with_city_names(
        warehouse.facts.read_dates(collect_distinct_dates(archived, "date")), cities
    )
    existing = existing.selectExpr(
        "city_name AS city", "forecast_date AS date", "'kept' AS action"
    )
    known_cities = cities.selectExpr("city_name AS city", "true AS known")
    classified = checkpoint(
        latest.join(existing.distinct(), ["city", "date"], "left")
        .join(known_cities, "city", "left")
        .fillna({"action": "inserted", "known": False})
    )
    missing = classified.where("action = 'inserted'").withColumn(
        "run_id", F.col("file_id")
    )
    write_cities(warehouse, missing.where("NOT known"))
    write_facts(warehouse, deduplicate_forecasts(missing), loaded_at)
    city_days = classified.selectExpr(
        "city AS city_name", "date AS forecast_date", "action", *_FILE_KEY
    )
    return BackfillResult(city_days, rejected_files)


def _import_archive_rows(
    bronze_files: DataFrame, silver_files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    bronze = import_bronze_arrays(ensure_parallelism(bronze_files, "file_id"))
    silver = import_silver_files(silver_files)
    bronze_rows = clean_days(bronze.rows).selectExpr(
        "'bronze' AS source",
        "run_id AS file_id",
        "record_id",
        "day_pos",
        *SILVER.names,
        "coalesce(bad_date, bad_timestamp) AS malformed",
    )
    silver_rows = silver.rows.selectExpr(
        "'silver' AS source", "file_id", "row_no", "0 AS day_pos", *SILVER.names, "NULL"
    )
    gold = materialize_to_parquet(to_gold(bronze_rows.union(silver_rows)), "archived")

    def label_rejections(df: DataFrame, reason: Column) -> DataFrame:
        return df.select(*_FILE_KEY, reason.alias("reason"))

    rejections = (
        label_rejections(
            bronze.refused.withColumn("source", F.lit("bronze")), F.col("reason")
        ),
        label_rejections(
            silver.refused.withColumn("source", F.lit("silver")), F.lit("wrong header")
        ),
        label_rejections(
            gold.where("malformed IS NOT NULL"), F.lit("malformed date or time")
        ),
        label_rejections(find_invalid_rows(gold), F.array_join("reasons", ", ")),
    )
    rejected = (
        reduce(DataFrame.union, rejections)
        .groupBy(*_FILE_KEY)
        .agg(F.min("reason").alias("reason"))
    )
    rejected = report(rejected, "Archived files refused")
    return (
        skew_join(gold, rejected, _FILE_KEY, "left_anti", spread_by=["record_id"]),
        rejected.rows,
    )
