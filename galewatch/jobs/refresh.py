"""End-to-end refresh pipeline, from the city list to the warehouse."""

import logging
from datetime import datetime
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.dashboard.view import build_serving_view
from galewatch.extraction.outcomes import Service
from galewatch.functions.times import utc_now
from galewatch.jobs.stages import run_bronze, run_silver
from galewatch.layers.scoring import to_gold
from galewatch.plans.checkpoints import checkpoint
from galewatch.schemas import DATE, STRING, schema
from galewatch.sources import files
from galewatch.sources.layer_files import (
    read_gold_csv,
    read_silver_parquet,
    write_csv,
    write_parquet,
)
from galewatch.warehouse.load import load_runs, refused_rows
from galewatch.warehouse.store import Warehouse

LOADED_KEYS_SCHEMA = schema(city_name=STRING, forecast_date=DATE)

log = logging.getLogger(__name__)


class RefreshFailed(RuntimeError):
    """Raised when a refresh completes without loading any rows."""


def run_refresh(
    spark: SparkSession,
    city_list_path: str,
    run_folder: str,
    warehouse_folder: str,
    service: Service,
    run_id: int | None = None,
    loaded_at: datetime | None = None,
    must_load: bool = False,
) -> DataFrame:
    """Fetch, clean, score and load. Return the serving view, flagging this run's rows `refreshed`.

    Each stage writes a subfolder of `run_folder` that the next stage reads. Rerunning with the
    same folder resumes after the last completed stage, so use a new folder for each new run.
    With `must_load`, a failed, rejected or empty run raises RefreshFailed.
    """
    bronze_path, silver_folder, gold_path, loaded_keys_path = (
        f"{run_folder}/{name}" for name in ("bronze", "silver", "gold", "loaded")
    )
    failures_path = f"{run_folder}/failed_cities"
    warehouse = Warehouse(spark, warehouse_folder)

    def load_warehouse() -> None:
        gold = checkpoint(read_gold_csv(spark, gold_path))
        merged_df = load_runs(warehouse, gold, loaded_at or utc_now()).forecasts
        write_parquet(
            merged_df.selectExpr("city AS city_name", "forecast_date"), loaded_keys_path
        )

    stages = {
        bronze_path: lambda: run_bronze(
            spark, city_list_path, bronze_path, failures_path, service, run_id
        ),
        silver_folder: lambda: run_silver(spark, bronze_path, silver_folder),
        gold_path: lambda: write_csv(
            to_gold(read_silver_parquet(spark, f"{silver_folder}/parquet")), gold_path
        ),
        loaded_keys_path: load_warehouse,
    }
    for output_path in dropwhile(lambda path: files.is_complete(spark, path), stages):
        log.info("Building %s", output_path)
        stages[output_path]()
        files.mark_complete(spark, output_path)

    loaded_keys = (
        spark.read.schema(LOADED_KEYS_SCHEMA)
        .parquet(loaded_keys_path)
        .withColumn("refreshed", F.lit(True))
    )
    if must_load and loaded_keys.isEmpty():
        error_paths = f"{failures_path}, {silver_folder}/failed_runs and {refused_rows(warehouse).path}"
        raise RefreshFailed(f"Nothing was loaded; see {error_paths}")
    view = build_serving_view(warehouse.cities.read(), warehouse.facts.read())
    return view.join(loaded_keys, LOADED_KEYS_SCHEMA.names, "left").fillna(
        {"refreshed": False}
    )
