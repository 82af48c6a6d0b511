"""Test that jobs avoid redundant scans. Inputs are synthetic, and some are corrupt."""

import gzip
import math
import os
from datetime import datetime
from unittest import mock

import pytest

from galewatch.jobs.stages import run_gold
from galewatch.layers.cleaning import clean_runs
from galewatch.layers.scoring import to_gold
from galewatch.plans import execution
from galewatch.schemas import SILVER
from galewatch.sources import layer_files
from galewatch.sources.bronze_json import write_bronze
from galewatch.streaming.bronze import refresh_warehouse
from galewatch.warehouse.store import Warehouse
from tests import rows

NOON = datetime(2024, 7, 1, 12)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed during the test."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_plan_and_checkpoint)
    return plans


def spy(target, method_name):
    return mock.patch.object(
        target, method_name, autospec=True, side_effect=getattr(target, method_name)
    )


def test_well_formed_input_skips_malformed_record_scan(spark, checkpointed):
    null_date_record = {"raw_response": rows.response(time=[None])}
    edge_cases = [
        {"raw_response": None},
        {"extracted_at": None},
        {"run_id": None, "city": None},
        null_date_record,
    ]
    cleaned = clean_runs(rows.bronze(spark, {}, {"record_id": 1}, *edge_cases))
    assert not any(
        "first_malformed" in plan and "ExistingRDD" in plan for plan in checkpointed
    )
    assert rows.values(cleaned.silver, "record_id") == [1, 1, 4, 5, 6]
    assert cleaned.failed_runs.isEmpty()


def test_loadable_silver_is_validated_during_gold_write(
    spark, tmp_path, warehouse, checkpointed
):
    silver_dir = str(tmp_path / "silver")
    gold_dir = str(tmp_path / "gold")
    layer_files.write_parquet(
        rows.silver(spark, {}, {"seq": 1}, {"latitude": None}), silver_dir
    )
    load_result = run_gold(spark, silver_dir, gold_dir, warehouse.folder, "parquet")
    assert not any("reasons" in plan and "FileScan" in plan for plan in checkpointed)
    assert (
        load_result.refused_runs.columns == ["run_id", "n_bad"]
        and load_result.refused_runs.isEmpty()
    )
    assert rows.values(load_result.forecasts, "city", "n_merged") == [("Alpha", 3)]


@pytest.mark.parametrize(
    ("waiting", "refused", "stored"),
    [
        ([], [], []),
        ([{"city": None}, {"seq": 1, "city": None}, {}], [(1, 2)], []),
        ([{"date": None}, {"run_id": None, "city": "Bravo"}], [(1, 1)], ["Bravo"]),
    ],
)
def test_gold_job_handles_empty_input_nulls_and_duplicates(
    spark, tmp_path, warehouse, waiting, refused, stored
):
    silver_dir = str(tmp_path / "silver")
    gold_dir = str(tmp_path / "gold")
    layer_files.write_csv(rows.silver(spark, *waiting), silver_dir)
    assert (
        rows.values(
            run_gold(spark, silver_dir, gold_dir, warehouse.folder).refused_runs
        )
        == refused
    )
    assert rows.values(warehouse.named_facts(), "city_name") == stored
    assert layer_files.read_gold_csv(spark, gold_dir).count() == len(waiting)


@pytest.mark.parametrize(
    "facts",
    [[], [{}, {"id": 1}, {"city_id": None}, {"forecast_date": None}]],
    ids=["empty", "odd"],
)
def test_table_counts_use_parquet_aggregate_pushdown(spark, warehouse, capsys, facts):
    warehouse.seed(rows.cities(spark, *[None] * len(facts)), rows.facts(spark, *facts))
    original_settings = list(map(spark.conf.get, execution.AGGREGATE_PUSHDOWN_SETTINGS))
    with execution.parquet_aggregate_pushdown(spark):
        for table in (warehouse.cities, warehouse.facts):
            assert table.read().count() == len(facts)
            table.read().groupBy().count().explain("formatted")
            assert "PushedAggregation: [COUNT(*)]" in capsys.readouterr().out
    assert (
        list(map(spark.conf.get, execution.AGGREGATE_PUSHDOWN_SETTINGS))
        == original_settings
    )


@pytest.mark.parametrize(
    "names",
    [
        [],
        [
            None,
            " Île ",
            " ",
            "a,b",
            '"',
            'say "hi"',
            "back\\",
            '\\"',
            "#1",
            "\0",
            "\ufeffa",
            "\t",
        ],
        ["two\nlines", "cut\roff", "both\r\nends", '"\n"', "\n"],
    ],
    ids=["empty", "one line each", "line breaks"],
)
def test_gzipped_csv_is_scanned_once_and_matches_uncompressed(spark, tmp_path, names):
    edge_case_fields = {
        "seq": 1,
        "run_id": None,
        "date": None,
        "latitude": math.nan,
        "weather_code": None,
    }
    silver_df = rows.silver(
        spark,
        *(
            {"city": name} | overrides
            for name in names
            for overrides in ({}, edge_case_fields)
        ),
    )
    uncompressed_dir = str(tmp_path / "plain")
    gzipped_dir = str(tmp_path / "gzipped layer 100%")
    layer_files.write_csv(silver_df, uncompressed_dir, "none")
    layer_files.write_csv(silver_df, gzipped_dir)
    with spy(type(silver_df), "collect") as collect_spy:
        actual_df = layer_files.read_silver_csv(spark, gzipped_dir)
    expected_df = layer_files.read_silver_csv(spark, uncompressed_dir)
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )
    assert actual_df.count() == 2 * len(names)
    assert not collect_spy.called


def test_gzipped_silver_without_lineage_preserves_line_order(spark, tmp_path):
    names = ["Charlie", None, "#1", " ", "\0", "Alpha", "Charlie"]
    silver_df = rows.silver(spark, *({"city": name} for name in names)).select(
        *SILVER.names
    )
    layer_files.write_csv(silver_df.coalesce(1), str(tmp_path))
    numbered_df = layer_files.read_silver_csv(spark, str(tmp_path), numbered=True)
    assert rows.values(numbered_df, "city", by="seq") == names


def test_reads_external_gzipped_csv_with_blank_lines_and_mixed_line_endings(
    spark, tmp_path
):
    values = "1,2,2024-07-01,20,0,0,0,0,0,3,2024-07-01 06:00:00"
    text = f"{','.join(SILVER.names)}\r\nB,{values}\n  \n\nC,{values}\r\n"
    layer_files.write_csv(
        rows.silver(spark, {"city": "A"}).select(*SILVER.names), str(tmp_path)
    )
    (tmp_path / "edited.csv.gz").write_bytes(gzip.compress(text.encode()))
    assert rows.values(layer_files.read_silver_csv(spark, str(tmp_path)), "city") == [
        "A",
        "B",
        "C",
    ]
