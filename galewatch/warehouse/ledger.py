"""Resumable loads that record each run's status and statistics in a ledger."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from galewatch.layers.arrival import content_digest, get_position_columns
from galewatch.operators.joins import anti_join
from galewatch.plans.checkpoints import checkpoint, measure
from galewatch.plans.execution import run_concurrently
from galewatch.schemas import LONG, MEASURES, STRING, schema
from galewatch.sources.stored_table import StoredTable, collect_distinct_dates
from galewatch.warehouse.facts import deduplicate_forecasts
from galewatch.warehouse.load import (
    CheckedRuns,
    LoadedRuns,
    check_runs,
    keep_refused_rows,
    write_cities,
    write_facts,
)
from galewatch.warehouse.star import with_city_names
from galewatch.warehouse.store import Warehouse

LEDGER = schema(
    run_id=LONG,
    status=STRING,
    n_rows=LONG,
    n_bad=LONG,
    new_cities=LONG,
    n_inserted=LONG,
    n_updated=LONG,
    finished=BooleanType(),
    digest=LONG,
)


def run_ledger(warehouse: Warehouse) -> StoredTable:
    """Return the ledger table, which has one row per run submitted through this module."""
    return StoredTable(warehouse.spark, warehouse.folder, "run_ledger", LEDGER)


@dataclass(frozen=True)
class PendingLoad:
    """A load that has written its ledger entries and cities, but not yet its facts."""

    warehouse: Warehouse
    runs: CheckedRuns

    def finish(self, loaded_at: datetime) -> LoadedRuns:
        """Write the facts, and only then mark the runs as finished."""
        ledger = run_ledger(self.warehouse.create())
        ledger.create()
        forecasts = checkpoint(deduplicate_forecasts(self.runs.accepted))
        write_facts(self.warehouse, forecasts, loaded_at)
        ledger.replace(ledger.read().withColumn("finished", F.lit(True)))
        return LoadedRuns(forecasts, self.runs.refused_runs)


def load_new_runs(
    warehouse: Warehouse, gold: DataFrame, loaded_at: datetime
) -> LoadedRuns:
    """Load the unfinished runs in `gold`. Safe to retry after a crash."""
    return begin_load(warehouse, gold).finish(loaded_at)


def begin_load(warehouse: Warehouse, gold: DataFrame) -> PendingLoad:
    """Validate the unfinished runs, record them in the ledger and write their cities.

    A run's statistics are recorded before it changes anything and never recomputed, because after
    a crash its cities would no longer count as new. `gold` must include any interrupted run.
    Reusing a recorded run id with different rows raises ValueError, as skipping it would lose data.
    """
    digest = content_digest(
        *get_position_columns(gold), "city", "date", *MEASURES, "weather_code"
    )
    run_summaries = gold.groupBy("run_id").agg(
        F.count("*").alias("n_rows"), digest.alias("digest")
    )
    ledger = run_ledger(warehouse.create())
    ledger.create()
    recorded, incoming = run_concurrently(
        warehouse.spark,
        lambda: checkpoint(ledger.read()),
        lambda: checkpoint(run_summaries),
    )
    resubmitted = recorded.join(
        incoming.withColumnRenamed("digest", "offered"), "run_id"
    )
    if conflicting_run := resubmitted.where("digest != offered").first():
        raise ValueError(
            f"Run {conflicting_run.run_id} came before with other rows; give it a new id"
        )
    if (
        missing_run := recorded.where("NOT finished")
        .join(incoming, "run_id", "left_anti")
        .first()
    ):
        raise ValueError(
            f"Run {missing_run.run_id} was cut short and must be offered again"
        )

    finished = measure(recorded.where("finished").join(incoming, "run_id", "left_semi"))
    pending = anti_join(gold, finished, "run_id", spread_by=get_position_columns(gold))
    runs = check_runs(pending)
    keep_refused_rows(warehouse, runs)
    run_stats = _compute_run_stats(warehouse, incoming, runs).join(
        recorded, "run_id", "left_anti"
    )
    ledger.replace(recorded.unionByName(run_stats.withColumn("finished", F.lit(False))))
    write_cities(warehouse, runs.accepted)
    return PendingLoad(warehouse, runs)


def _compute_run_stats(
    warehouse: Warehouse, run_summaries: DataFrame, runs: CheckedRuns
) -> DataFrame:
    """Compute per-run statistics, attributing each new city or fact to the first run that has it."""
    keys = checkpoint(runs.accepted.select("run_id", "city", "date").distinct())
    cities = warehouse.cities.read()
    existing = with_city_names(
        warehouse.facts.read_dates(collect_distinct_dates(keys, "date")), cities
    )
    existing = existing.selectExpr(
        "city_name AS city", "forecast_date AS date", "true AS stored"
    )

    first_run_id = F.min("run_id").over(Window.partitionBy("city", "date"))
    fact_counts = (
        keys.join(existing, ["city", "date"], "left")
        .withColumn(
            "inserted", F.col("stored").isNull() & (F.col("run_id") == first_run_id)
        )
        .groupBy("run_id")
        .agg(
            F.count_if("inserted").alias("n_inserted"),
            F.count_if(~F.col("inserted")).alias("n_updated"),
        )
    )
    new_city_counts = (
        keys.groupBy(F.col("city").alias("city_name"))
        .agg(F.min("run_id").alias("run_id"))
        .join(cities, "city_name", "left_anti")
        .groupBy("run_id")
        .agg(F.count("*").alias("new_cities"))
    )
    return (
        run_summaries.join(runs.refused_runs, "run_id", "left")
        .join(new_city_counts, "run_id", "left")
        .join(fact_counts, "run_id", "left")
        .fillna(0)
        .withColumn("status", F.when(F.col("n_bad") > 0, "refused").otherwise("loaded"))
    )
