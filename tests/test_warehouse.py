from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from galewatch.functions.risk import RiskThresholds
from galewatch.layers.scoring import to_gold
from galewatch.sources.database import Database
from galewatch.sources.tables import Tables
from galewatch.statements import statement
from galewatch.warehouse import audit, ledger, queries, trials
from galewatch.warehouse.rescore import rescore
from galewatch.warehouse.store import Warehouse
from tests import rows
from tests.comparison import assert_same_rows, connect

NOON = datetime(2024, 7, 1, 12)
EVENING = datetime(2024, 7, 1, 18)


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def gold(spark, *forecasts):
    return to_gold(rows.silver(spark, *forecasts))


def make_forecast(city, latitude, day, temperature, precip_probability):
    return {
        "city": city,
        "latitude": latitude,
        "date": rows.day(day),
        "temperature_max": temperature,
        "precipitation_probability_max": precip_probability,
    }


def collect_tables(warehouse):
    return rows.values(warehouse.cities.read()), rows.values(warehouse.facts.read())


def collect_tables_without_ids(warehouse):
    return (
        rows.values(warehouse.cities.read().drop("city_id")),
        rows.values(warehouse.named_facts().drop("id", "city_id")),
    )


def test_resumed_load_matches_uninterrupted_load(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    pending_df = to_gold(tables.silver)
    uninterrupted = trials.create_trial_warehouse(tables)
    resumed = trials.create_trial_warehouse(tables)
    ledger.load_new_runs(uninterrupted, pending_df, NOON)

    ledger.begin_load(resumed, pending_df.where("run_id <= 2"))
    assigned_ids = set(rows.values(resumed.cities.read(), "city_name", "city_id"))
    assert len(assigned_ids) > tables.cities.count()
    assert resumed.facts.read().count() == tables.facts.count()
    with pytest.raises(ValueError, match="must be offered again"):
        ledger.load_new_runs(resumed, pending_df.where("run_id > 2"), NOON)
    ledger.load_new_runs(Warehouse(spark, resumed.folder), pending_df, NOON)

    assert assigned_ids <= set(
        rows.values(resumed.cities.read(), "city_name", "city_id")
    )
    assert collect_tables_without_ids(resumed) == collect_tables_without_ids(
        uninterrupted
    )
    ledger_rows = [
        rows.values(ledger.run_ledger(w).read()) for w in (resumed, uninterrupted)
    ]
    assert ledger_rows[0] == ledger_rows[1]

    ledger.load_new_runs(resumed, pending_df, EVENING)
    assert collect_tables_without_ids(resumed) == collect_tables_without_ids(
        uninterrupted
    )


def test_rescore_is_idempotent_and_updates_only_risk_and_timestamp(spark, warehouse):
    low_risk = {"temp_max": 20, "risk_score": 0, "risk_level": "faible"}
    facts_df = rows.facts(
        spark,
        low_risk | {"precipitation_sum": 5, "wind_gusts_max": 45, "risk_score": 15},
        low_risk | {"precipitation_sum": 4.9, "city_id": None},
        low_risk | {"forecast_date": rows.day(2)},
    )
    warehouse.seed(rows.cities(spark, "Alpha"), facts_df)
    changes_df = rescore(warehouse.facts, RiskThresholds(moderate_rain=5), NOON)

    assert rows.values(changes_df) == [(1, 1, rows.day(1), 15, "faible", 35, "modere")]
    first_row, *unchanged_rows = rows.values(facts_df)
    assert rows.values(warehouse.facts.read()) == [
        (*first_row[:-3], 35, "modere", NOON),
        *unchanged_rows,
    ]
    assert rescore(warehouse.facts, RiskThresholds(moderate_rain=5), EVENING).isEmpty()


def test_audit_counts_duplicate_names_and_keys(spark):
    cities_df = rows.cities(spark, "Alpha", "Alpha", "x" * 101)
    facts_df = rows.facts(
        spark, {}, {}, {}, {"city_id": None}, {"city_id": None}, {"city_id": 9}
    )
    assert {
        rule: tuple(counts)
        for rule, *counts in audit.audit_integrity(cities_df, facts_df).collect()
    } == {
        "duplicate_name": (2, 3),
        "long_name": (1, 3),
        "city_without_facts": (2, 3),
        "duplicate_key": (3, 6),
        "null_city_id": (2, 6),
        "orphan_fact": (1, 6),
        "null_measure": (6, 6),
        "min_above_max": (0, 6),
        "level_mismatch": (6, 6),
    }


def test_database_write_leaves_no_duplicates_after_task_retry(spark, monkeypatch):
    original_save = DataFrameWriter.save
    retried_saves = []

    def save_with_simulated_retry(writer):
        original_save(writer)
        if not retried_saves:
            retried_saves.append(original_save(writer.mode("append")))
            writer.mode("overwrite")

    monkeypatch.setattr(DataFrameWriter, "save", save_with_simulated_retry)
    database = Database.embedded(spark)
    database.write(rows.cities(spark, "Alpha", "Bravo"), "cities", "city_id")
    assert rows.values(database.read(spark, "cities", "city_id"), "city_name") == [
        "Alpha",
        "Bravo",
    ]


def test_jdbc_settings_are_read_from_session_config(spark):
    # The URL and credentials are dummy test values.
    settings = {
        "url": "jdbc:postgresql://db.invalid/w",
        "password": "none",
        "connections": "3",
    }
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(f"spark.galewatch.jdbc.{name}", value)
    database = Database.from_settings(session)
    assert database == Database(settings["url"], {"password": "none"}, 3)
    assert "none" not in repr(database)


@pytest.mark.parametrize("master", ["local-cluster[3,2,3000]", "yarn"])
@pytest.mark.parametrize(
    "query",
    [
        trials.warehouse_database_export,
        trials.warehouse_database_sync,
        trials.exported_cities,
    ],
)
def test_cluster_execution_requires_shared_database(
    spark, odd_dir, monkeypatch, query, master
):
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with pytest.raises(RuntimeError, match=r"Set spark\.galewatch\.jdbc\.url"):
        query(spark, odd_dir)


def assert_matches_ignoring_ids(actual_df, data_dir, statement_name, *id_columns):
    table = actual_df.toArrow()
    assert_same_rows(
        table.drop_columns(list(id_columns)),
        connect(data_dir).sql(statement(statement_name)),
    )
    assert len(set(table[id_columns[0]].drop_null().to_pylist())) == table.num_rows > 0


def test_trial_load_matches_sql_and_preserves_existing_ids(spark, data_dir):
    loaded_df = trials.warehouse_load(spark, data_dir)
    assert_matches_ignoring_ids(loaded_df, data_dir, "loaded_facts", "id", "city_id")
    keys = ["id", "city_id", "city_name", "forecast_date"]
    assert (
        queries.star_join(spark, data_dir)
        .select(keys)
        .subtract(loaded_df.select(keys))
        .isEmpty()
    )
    city_counts_df = loaded_df.groupBy("city_id", "city_name").count()
    summaries_df = trials.cities_after_load(spark, data_dir).where("n_facts > 0")
    assert rows.values(summaries_df, "city_id", "city_name", "n_facts") == rows.values(
        city_counts_df
    )


def test_bootstrap_matches_sql(spark, data_dir):
    cities_df = trials.warehouse_bootstrap(spark, data_dir)
    assert_matches_ignoring_ids(cities_df, data_dir, "bootstrapped_cities", "city_id")


def test_city_upsert_matches_sql_and_preserves_existing_ids(spark, data_dir):
    merged_df = trials.upsert_cities(spark, data_dir)
    assert_matches_ignoring_ids(merged_df, data_dir, "merged_cities", "city_id")
    assert merged_df.where("city_id != old_city_id").isEmpty()
