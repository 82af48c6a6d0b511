"""Check physical plans for performance problems that small inputs would not expose."""

import re
import subprocess
import sys
from types import SimpleNamespace

import pytest

from galewatch.catalog import catalog
from galewatch.dashboard.filters import Selection, apply_selections
from galewatch.dashboard.view import build_serving_view
from galewatch.layers.cleaning import clean_runs
from galewatch.operators.joins import BROADCAST_LIMIT_SETTING, get_broadcast_limit
from galewatch.plans.checkpoints import (
    CHECKPOINT_SETTING,
    measure,
    new_scratch_path,
    get_shared_folder,
)
from galewatch.schemas import SELECTIONS
from galewatch.sources.tables import Tables
from galewatch.warehouse.trials import create_trial_warehouse
from tests import rows

ANALYSIS_QUERIES = [
    name
    for name, query in catalog().items()
    if query.__module__.split(".")[1]
    in {"dashboard", "forecasts", "layers", "quality", "reports"}
]


@pytest.fixture
def plan(spark, odd_dir, capsys):
    def explain(query):
        df = catalog()[query](spark, odd_dir) if isinstance(query, str) else query
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_queries_avoid_nested_loop_joins_and_row_wise_python_udfs(
    spark, plan, monkeypatch, name
):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "daily_flatten_unfilled",
        "zero_fill_risk_impact",
        "bronze_quality_profile",
        "bronze_rejects",
    ],
)
def test_response_is_reparsed_only_on_schema_mismatch(plan, name):
    parse_lines = [
        line
        for line in plan(name).splitlines()
        if "from_json(StructField(daily" in line
    ]
    assert [line.count("from_json(StructField(daily") for line in parse_lines] == [1, 1]
    assert re.search(r"CASE WHEN isnotnull\(direct#\d+.misfit\)", parse_lines[0])


@pytest.mark.parametrize("name", ["city_files_scan", "silver_csv_import"])
def test_csv_splitting_is_not_reevaluated_in_filters(plan, name):
    assert not re.search("Filter .*regexp_extract_all", plan(name))


def test_scoring_prunes_columns_and_avoids_shuffle(plan):
    plan_text = plan("risk_levels")
    assert "Exchange" not in plan_text and "temperature_min" not in plan_text


def test_hottest_forecasts_avoids_global_sort(plan):
    plan_text = plan("hottest_forecasts")
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


def test_hottest_forecasts_applies_group_limit_before_join(plan, no_broadcasts):
    assert re.search(
        "(?s)Join .*WindowGroupLimit [^\n]* Partial", plan("hottest_forecasts")
    )


@pytest.mark.parametrize("name", ["forecast_change_feed", "stale_probability_report"])
def test_previews_push_down_pending_date_filter(plan, name):
    assert re.search(r"PushedFilters: \[[^\n]*In\(forecast_date", plan(name))


def test_constraints_are_checked_in_single_scan(plan):
    assert plan("constraint_violations").count("FileScan") == 1


def test_runs_are_filtered_before_explode(spark, odd_dir, plan):
    plan_text = plan(clean_runs(Tables(spark, odd_dir).bronze).silver)
    assert re.search(
        "(?s)Generate posexplode.*Filter [^\n]*run_id.*Scan ExistingRDD", plan_text
    )
    assert "from_json" not in plan_text


def test_peak_risk_day_applies_group_limit_before_shuffle(plan):
    assert re.search("WindowGroupLimit .* Partial", plan("peak_risk_day_per_city"))


@pytest.mark.parametrize(
    "name", ["risk_ranking", "forecast_revisions", "distinct_locations"]
)
def test_row_numbering_avoids_single_partition_shuffle(plan, name):
    assert "SinglePartition" not in plan(name)


@pytest.mark.parametrize(
    "name", ["forecast_view", "population_at_risk", "city_key_lookup"]
)
def test_dimension_is_broadcast_only_below_threshold(plan, no_broadcasts, name):
    assert not re.search(r"BroadcastHashJoin \[city", plan(name))


def test_selection_prunes_partitions_and_pushes_down_filters(spark, odd_dir, plan):
    warehouse = create_trial_warehouse(Tables(spark, odd_dir))
    selection = Selection(
        ["Hub", "Half"], rows.day(-30), rows.day(-25), ["eleve", "critique"]
    )
    plan_text = plan(
        selection.apply(
            build_serving_view(warehouse.cities.read(), warehouse.facts.read())
        )
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*forecast_date#\d+ >= 2024-05-31", plan_text
    )
    assert "In(city_name" in plan_text and "In(risk_level" in plan_text


def test_date_filter_is_pushed_down_when_all_saved_selections_have_date_ranges(
    spark, odd_dir, plan
):
    tables = Tables(spark, odd_dir)
    selections = [
        {"selection_id": 1, "start_date": rows.day(-30), "end_date": rows.day(-25)}
    ]
    plan_text = plan(
        apply_selections(
            tables.cities,
            tables.facts,
            rows.make_dataframe(spark, SELECTIONS, selections),
        )
    )
    [scan] = re.findall("FileScan .*fact_weather_forecasts.*", plan_text)
    assert "GreaterThanOrEqual(forecast_date,2024-05-31)" in scan


def test_sizes_are_measured_in_bytes_not_rows(spark):
    small, large = (
        measure(rows.cities(spark, name, name)) for name in ("a", "é" * 1000)
    )
    assert small.count == large.count == 2
    assert large.size_bytes - small.size_bytes == 2 * 1999


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("10MB", 10 * 2**20), ("2g", 2**31), ("512b", 512), ("7", 7), ("-1", 0)],
)
def test_broadcast_limit_is_read_from_session_config(spark, setting, limit):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, setting)
    assert get_broadcast_limit(session) == limit


def test_scratch_paths_use_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in new_scratch_path(spark, "trial")


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
