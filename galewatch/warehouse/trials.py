"""Dry runs of loads, backfills and exports that do not modify the source data directory.

Each runs against its own warehouse in the shared scratch directory and returns the resulting
state, so that a change can be previewed before it is applied to the real tables.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.functions.risk import PRECIPITATION_SCALE, RiskThresholds
from galewatch.layers.scoring import to_gold
from galewatch.operators.joins import skew_join
from galewatch.plans.checkpoints import checkpoint, new_scratch_path
from galewatch.schemas import CITIES, FACTS
from galewatch.sources.database import Database
from galewatch.sources.tables import Tables
from galewatch.warehouse import cities, export, ledger
from galewatch.warehouse.backfill import backfill
from galewatch.warehouse.facts import FACT_VALUES
from galewatch.warehouse.load import load_good_rows, load_runs
from galewatch.warehouse.rescore import rescore
from galewatch.warehouse.store import Warehouse
from galewatch.warehouse.sync import sync_warehouse

# Use a fixed timestamp instead of the current time so that dry runs are comparable.
TRIAL_TIME = datetime(2024, 6, 15)

NAMED_FACT_COLUMNS = ("id", "city_id", "city_name", *FACTS.names[2:])


def create_trial_warehouse(tables: Tables) -> Warehouse:
    """Create a scratch warehouse seeded with the source city and fact tables."""
    scratch_path = new_scratch_path(tables.spark, "warehouse")
    return Warehouse(tables.spark, scratch_path).seed(tables.cities, tables.facts)


def _load_trial_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    tables = Tables(spark, data_dir)
    warehouse = create_trial_warehouse(tables)
    load_runs(warehouse, to_gold(tables.silver), TRIAL_TIME)
    return warehouse


def _summarize_cities(warehouse: Warehouse) -> DataFrame:
    facts_by_city = warehouse.facts.read().groupBy("city_id")
    summary_df = facts_by_city.agg(
        F.count("*").alias("n_facts"),
        F.min("forecast_date").alias("first_date"),
        F.max("forecast_date").alias("last_date"),
        F.max("temp_max").alias("highest_temp"),
    )
    return (
        warehouse.cities.read()
        .join(summary_df, "city_id", "left")
        .fillna({"n_facts": 0})
    )


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or reject each pending run and return the facts with their city names."""
    return (
        _load_trial_warehouse(spark, data_dir).named_facts().select(*NAMED_FACT_COLUMNS)
    )


def facts_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending runs and return the fact table exactly as stored."""
    return _load_trial_warehouse(spark, data_dir).facts.read()


def cities_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending runs and return the city dimension with per-city fact aggregates."""
    return _summarize_cities(_load_trial_warehouse(spark, data_dir))


def update_times_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending runs and count the facts by `forecast_date` and `updated_at`."""
    facts_df = facts_after_load(spark, data_dir)
    return facts_df.groupBy("forecast_date", "updated_at").agg(
        F.count("*").alias("n_facts")
    )


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending runs into an empty warehouse and return a summary of each city."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse")).create()
    load_runs(warehouse, to_gold(Tables(spark, data_dir).silver), TRIAL_TIME)
    return _summarize_cities(warehouse)


def table_sizes_after_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count after running schema creation on existing tables."""
    warehouse = create_trial_warehouse(Tables(spark, data_dir)).create()
    city_count_df, fact_count_df = (
        table.read().agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("n_rows")
        )
        for table in (warehouse.cities, warehouse.facts)
    )
    return city_count_df.union(fact_count_df)


def warehouse_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with row-level rejection and return the written facts with their source row counts."""
    tables = Tables(spark, data_dir)
    warehouse = create_trial_warehouse(tables)
    merged_df = load_good_rows(warehouse, to_gold(tables.silver), TRIAL_TIME)
    join_keys = ["city_name", "forecast_date"]
    written_df = warehouse.named_facts().join(
        merged_df.selectExpr("city AS city_name", "forecast_date", "n_merged"),
        join_keys,
    )
    return written_df.select(*join_keys, *FACT_VALUES, "updated_at", "n_merged")


def warehouse_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load interrupted at its median run, restart it and return the run ledger."""
    tables = Tables(spark, data_dir)
    gold_df = to_gold(tables.silver)
    run_id = F.col("run_id")
    median_run_id = gold_df.agg(F.percentile_approx(run_id, 0.5)).first()[0]

    warehouse = create_trial_warehouse(tables)
    ledger.load_new_runs(warehouse, gold_df.where(run_id < median_run_id), TRIAL_TIME)
    ledger.begin_load(warehouse, gold_df.where(run_id == median_run_id))

    reopened = Warehouse(spark, warehouse.folder)
    ledger.load_new_runs(reopened, gold_df, TRIAL_TIME)
    return ledger.run_ledger(reopened).read().drop("finished", "digest")


def upsert_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid pending cities and return the dimension with each city's merge outcome."""
    tables = Tables(spark, data_dir)
    city_table = Warehouse(spark, new_scratch_path(spark, "warehouse")).cities
    city_table.write(tables.cities, "errorifexists")
    incoming_df = cities.filter_valid_cities(to_gold(tables.silver))
    merged_df = checkpoint(
        cities.merge_cities(city_table.read(), incoming_df).drop("changed")
    )
    city_table.replace(merged_df)
    changes_df = merged_df.drop(*CITIES.names[1:])
    return city_table.read().join(changes_df, "city_id").select(*merged_df.columns)


def rescore_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that change if the moderate rain threshold is its category's lower bound."""
    fact_table = Warehouse(spark, new_scratch_path(spark, "warehouse")).facts
    fact_table.write(Tables(spark, data_dir).facts, "errorifexists")
    thresholds = RiskThresholds(
        moderate_rain=PRECIPITATION_SCALE.bounds["pluie moderee"]
    )
    return rescore(fact_table, thresholds, TRIAL_TIME)


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing facts and return the stored fact for each archived city-day."""
    tables = Tables(spark, data_dir)
    warehouse = create_trial_warehouse(tables)
    city_days = backfill(
        warehouse, tables.bronze_files, tables.silver_files, TRIAL_TIME
    ).city_days
    join_keys = ["city_name", "forecast_date"]
    fact_struct = F.struct(*FACT_VALUES, "updated_at")
    grouped = (
        warehouse.named_facts().join(city_days, join_keys).groupBy(*city_days.columns)
    )
    return grouped.agg(F.min_by(fact_struct, "id").alias("fact")).select(
        *city_days.columns, "fact.*"
    )


def warehouse_database_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync, load and resync; return the database's facts with their city and resync action."""
    tables = Tables(spark, data_dir)
    database = Database.from_settings(spark)
    warehouse = create_trial_warehouse(tables)
    sync_warehouse(warehouse, database)
    load_runs(warehouse, to_gold(tables.silver), TRIAL_TIME)
    actions_df = sync_warehouse(warehouse, database).facts.rows.select("id", "action")
    cities_df, facts_df = export.read_exported(spark, database)
    joined_df = (
        facts_df.join(cities_df, "city_id")
        .join(actions_df, "id", "left")
        .fillna({"action": "kept"})
    )
    return joined_df.select("id", *CITIES.names, *FACTS.names[2:], "action")


def warehouse_database_export(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Export the warehouse and read back all facts, with city names where available.

    `database` defaults to the one configured for the session; see `Database.from_settings`.
    """
    database = database or Database.from_settings(spark)
    export.export_warehouse(Warehouse(spark, data_dir), database)
    cities_df, facts_df = export.read_exported(spark, database)
    names_df = cities_df.select("city_id", "city_name")
    return skew_join(facts_df, names_df, ["city_id"], "left", spread_by=["id"]).select(
        *NAMED_FACT_COLUMNS
    )


def exported_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both tables to the session's database and read back the city dimension."""
    database = Database.from_settings(spark)
    export.export_warehouse(Warehouse(spark, data_dir), database)
    return export.read_exported(spark, database)[0]
