"""Scheduled job that processes one bronze delivery and loads it into the warehouse."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from galewatch.jobs.stages import run_gold, run_silver
from galewatch.sources.layer_files import read_gold_csv
from galewatch.warehouse.constraints import find_invalid_rows


@dataclass(frozen=True)
class DeliveryResult:
    """A delivery's outcome ('clean_failed', 'no_rows', 'load_refused' or 'loaded') and its cause."""

    outcome: str
    n_rows: int
    cause: str = ""

    @property
    def exit_status(self) -> int:
        """Exit code for the scheduler: 0 if the delivery was loaded, otherwise 1."""
        return int(self.outcome != "loaded")


def run_delivery(
    spark: SparkSession,
    bronze_path: str,
    run_folder: str,
    warehouse_folder: str,
    loaded_at: datetime | None = None,
) -> DeliveryResult:
    """Clean, score and load one run, keeping silver and gold in `run_folder` even on failure.

    A failed delivery leaves both warehouse tables unchanged. Missing input raises FileNotFoundError.
    """
    silver_folder = f"{run_folder}/silver"
    gold_path = f"{run_folder}/gold"
    n_rows, n_failed_runs = run_silver(spark, bronze_path, silver_folder)
    if n_failed_runs:
        cause = f"a malformed date or time; see {silver_folder}/failed_runs"
        return DeliveryResult("clean_failed", 0, cause)
    if not n_rows:
        return DeliveryResult("no_rows", 0, "no response holds a forecast day")
    load_result = run_gold(
        spark,
        f"{silver_folder}/parquet",
        gold_path,
        warehouse_folder,
        "parquet",
        loaded_at,
    )
    if load_result.refused_runs.isEmpty():
        return DeliveryResult("loaded", n_rows)
    violations = (
        find_invalid_rows(read_gold_csv(spark, gold_path))
        .select(F.explode("reasons"))
        .distinct()
    )
    return DeliveryResult(
        "load_refused", n_rows, ", ".join(sorted(r for [r] in violations.collect()))
    )
