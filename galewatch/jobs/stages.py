"""The bronze, silver and gold stages of a refresh. Each can also run independently."""

import logging
import time
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from galewatch.extraction.outcomes import Service, failures, fetch_counts, to_bronze
from galewatch.functions.risk import DEFAULT_RISK_THRESHOLDS, RiskThresholds
from galewatch.functions.times import utc_now
from galewatch.layers.arrival import with_derived_run_id, derive_run_id
from galewatch.layers.cleaning import FILL_VALUE, clean_runs
from galewatch.layers.scoring import to_gold
from galewatch.notices import report
from galewatch.plans.checkpoints import checkpoint, materialize_to_parquet
from galewatch.plans.execution import run_concurrently
from galewatch.sources import layer_files
from galewatch.sources.bronze_json import read_bronze, write_bronze
from galewatch.sources.city_lists import read_city_list
from galewatch.warehouse.constraints import violates_constraints
from galewatch.warehouse.load import LoadedRuns, check_runs, load_checked_runs
from galewatch.warehouse.store import Warehouse

SILVER_READERS = {
    "csv": layer_files.read_silver_csv,
    "parquet": layer_files.read_silver_parquet,
}

log = logging.getLogger(__name__)


class SilverCounts(NamedTuple):
    """Counts of written rows and failed runs in the silver stage."""

    n_rows: int
    n_failed_runs: int


def run_bronze(
    spark: SparkSession,
    city_list_path: str,
    bronze_path: str,
    failures_path: str,
    service: Service,
    run_id: int | None = None,
) -> Row:
    """Fetch each listed city once, overwrite bronze with the usable responses and return counts.

    Failed cities are reported in `failures_path` and do not abort the run.
    If `run_id` is omitted, it is derived from the current time.
    """
    if run_id is None:
        run_id = derive_run_id(*divmod(time.time_ns() // 1000, 10**6))
    fetched_df = checkpoint(service(read_city_list(spark, city_list_path)))
    counts, *_ = run_concurrently(
        spark,
        fetch_counts(fetched_df).first,
        lambda: write_bronze(to_bronze(fetched_df, run_id), bronze_path),
        lambda: report(
            failures(fetched_df), "Cities that could not be fetched", failures_path
        ),
    )
    log.info("Fetched into %s: %s", bronze_path, counts.asDict())
    return counts


def run_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_folder: str,
    fill_value: float = FILL_VALUE,
) -> SilverCounts:
    """Clean bronze and overwrite the `csv` and `parquet` outputs in `silver_folder`.

    Failed runs are reported in the `failed_runs` subfolder and do not block other runs.
    """
    cleaned = clean_runs(read_bronze(spark, bronze_path), fill_value)
    failures_path = f"{silver_folder}/failed_runs"
    n_rows, _, failed_runs = run_concurrently(
        spark,
        lambda: layer_files.write_parquet(cleaned.silver, f"{silver_folder}/parquet"),
        lambda: layer_files.write_csv(cleaned.silver, f"{silver_folder}/csv"),
        lambda: report(
            cleaned.failed_runs, "Runs with a malformed date or time", failures_path
        ),
    )
    log.info("Wrote %d silver rows to %s", n_rows, silver_folder)
    return SilverCounts(n_rows, failed_runs.count)


def run_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    warehouse_folder: str,
    silver_format: str = "csv",
    loaded_at: datetime | None = None,
    cut_offs: RiskThresholds = DEFAULT_RISK_THRESHOLDS,
) -> LoadedRuns:
    """Score silver, overwrite the gold CSV, then load the warehouse. Gold retains rejected runs."""
    gold = read_and_score_silver(spark, silver_path, silver_format, cut_offs)
    observation = Observation()
    n_invalid = F.count_if(violates_constraints()).alias("n_bad")
    layer_files.write_csv(gold.observe(observation, n_invalid), gold_path)
    checked_runs = check_runs(gold, observation.get["n_bad"])
    warehouse = Warehouse(spark, warehouse_folder).create()
    return load_checked_runs(warehouse, checked_runs, loaded_at or utc_now())


def read_and_score_silver(
    spark: SparkSession, silver_path: str, silver_format: str, cut_offs: RiskThresholds
) -> DataFrame:
    """Read and score silver. CSV is materialized so a load can rescan it without reparsing.

    Input without a `run_id` column is treated as one run, ordered by file name and row position.
    """
    silver = SILVER_READERS[silver_format](spark, silver_path, numbered=True)
    if silver_format == "csv":
        silver = materialize_to_parquet(silver, "silver")
    return to_gold(
        silver if "run_id" in silver.columns else with_derived_run_id(silver), cut_offs
    )
