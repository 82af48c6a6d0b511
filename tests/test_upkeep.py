"""Tests for warehouse sync, backfill and compaction. The archive files are synthetic."""

import json
from datetime import datetime

import pytest

from galewatch.layers.scoring import to_gold
from galewatch.schemas import SILVER
from galewatch.warehouse import trials
from galewatch.warehouse.backfill import backfill
from galewatch.warehouse.compaction import CompactionResult, compact_facts
from galewatch.warehouse.store import Warehouse
from tests import rows

NOON = datetime(2024, 7, 1, 12, 0, 0, 123456)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def collect_actions(sync_result):
    return rows.values(sync_result.cities.rows, "action"), rows.values(
        sync_result.facts.rows, "action"
    )


def test_synced_database_matches_loaded_warehouse(spark, odd_dir):
    loaded_df = trials.warehouse_load(spark, odd_dir)
    synced_df = trials.warehouse_database_sync(spark, odd_dir)
    assert rows.values(synced_df, *loaded_df.columns) == rows.values(loaded_df)
    assert set(rows.values(synced_df, "action")) == {"inserted", "updated", "kept"}


def test_backfill_inserts_missing_rows_from_valid_files_without_overwriting(
    spark, warehouse
):
    def make_silver_csv(*forecasts):
        default_fields = "0,0,0,0,0,3,2024-07-01 06:00:00"
        lines = [
            f"{city},5,5,{rows.day(day)},{temp_max},{default_fields}"
            for city, day, temp_max in forecasts
        ]
        return "\n".join([",".join(SILVER.names), *lines])

    def make_bronze_json(city, extracted_at):
        response = json.loads(rows.response(days=3))
        return json.dumps(
            [{"city": city, "raw_response": response, "extracted_at": extracted_at}]
        )

    warehouse.seed(rows.cities(spark, "A"), rows.facts(spark, {"temp_max": 1}))
    bronze_files = rows.files(
        spark,
        make_bronze_json("A", "2024-07-01T06:00:00"),
        make_bronze_json("C", "noon"),
        "[{",
    )
    valid_csv = make_silver_csv(("A", 2, 8), ("A", 2, 9), ("B", 1, 7))
    silver_files = rows.files(spark, valid_csv, make_silver_csv(("D", 1, "x")), "a,b")
    result = backfill(warehouse, bronze_files, silver_files, NOON)

    assert rows.values(result.city_days) == [
        ("A", rows.day(1), "kept", "bronze", 1),
        ("A", rows.day(2), "inserted", "silver", 1),
        ("A", rows.day(3), "inserted", "bronze", 1),
        ("B", rows.day(1), "inserted", "silver", 1),
    ]
    assert rows.values(result.refused_files) == [
        ("bronze", 2, "malformed date or time"),
        ("bronze", 3, "not one complete JSON array of objects"),
        ("silver", 2, "no_measure"),
        ("silver", 3, "wrong header"),
    ]
    rerun_result = backfill(warehouse, bronze_files, silver_files, NOON)
    assert set(rows.values(rerun_result.city_days, "action")) == {"kept"}
    assert rows.values(warehouse.facts.read(), "temp_max") == [1, 7, 9, 20]
    assert rows.values(warehouse.cities.read(), "city_name", "lat") == [
        ("A", None),
        ("B", 5),
    ]


def test_compaction_preserves_facts_from_partially_partitioned_directory(
    spark, tmp_path, warehouse
):
    facts_df = rows.facts(spark, {}, {}, {}, {"forecast_date": rows.day(2)})
    mixed_layout_dir = str(tmp_path / "mixed")
    small_file_writer = facts_df.where("id < 3").write.option("maxRecordsPerFile", 1)
    small_file_writer.partitionBy("forecast_date").parquet(mixed_layout_dir)
    facts_df.where("id >= 3").coalesce(1).write.mode("append").parquet(mixed_layout_dir)
    assert compact_facts(
        spark, mixed_layout_dir, warehouse.facts.path
    ) == CompactionResult(3, 4, 2, 4)
    assert rows.values(warehouse.facts.read()) == rows.values(facts_df)
