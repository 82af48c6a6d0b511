"""Tests that malformed input never causes silent data loss or corruption.

All input files are synthetic, and many are deliberately corrupted.
"""

import gzip
import json
import os
from datetime import datetime

import pandas as pd
import pytest

from galewatch import cli
from galewatch.functions.risk import RiskThresholds
from galewatch.jobs.delivery import run_delivery
from galewatch.layers.cleaning import clean_runs
from galewatch.layers.scoring import to_gold
from galewatch.models.weather_codes import WeatherCodeModel
from galewatch.schemas import SILVER
from galewatch.sources import bronze_json, city_lists, layer_files
from galewatch.sources.landing import deliver
from galewatch.warehouse import ledger, store
from galewatch.warehouse.rescore import rescore
from galewatch.warehouse.store import Warehouse
from tests import rows

NOON = datetime(2024, 7, 1, 12)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def line(city="A", day=1, heat=20, rain="0", gusts="0"):
    return (
        f"{city},1,2,{rows.day(day)},{heat},0,{rain},0,0,{gusts},3,2024-07-01 06:00:00"
    )


def write_silver_file(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([",".join(SILVER.names), *lines]))
    return str(path)


def test_incremental_load_ingests_new_files_and_skips_duplicates(tmp_path, warehouse):
    first_path, second_path = (
        write_silver_file(tmp_path / f"{day}.csv", line(day=day)) for day in (1, 2)
    )
    for path in (first_path, second_path, first_path):
        assert cli.main(["load", path, warehouse.folder, "--mode", "new-runs"]) == 0
    assert rows.values(warehouse.facts.read(), "forecast_date") == [
        rows.day(1),
        rows.day(2),
    ]
    assert ledger.run_ledger(warehouse).read().count() == 2


def test_reusing_completed_run_id_with_different_rows_raises(spark, warehouse):
    ledger.load_new_runs(warehouse, to_gold(rows.silver(spark, {})), NOON)
    with pytest.raises(ValueError, match="other rows"):
        ledger.load_new_runs(
            warehouse, to_gold(rows.silver(spark, {"city": "Bravo"})), NOON
        )


def test_deliveries_without_run_ids_load_independently_in_arrival_order(
    spark, tmp_path, warehouse
):
    landing_dir = tmp_path / "landing area"
    deliveries = {
        "z": {"temperature_2m_max": [11]},
        "y": {"weather_code": [None]},
        "x": {},
    }
    for mtime_offset, (name, overrides) in enumerate(deliveries.items()):
        bronze_df = rows.bronze(
            spark, {"run_id": None, "raw_response": rows.response(**overrides)}
        )
        deliver(bronze_df, str(landing_dir), name, bronze_json.write_bronze)
        for file in (landing_dir / name).iterdir():
            os.utime(file, (0, 1_700_000_000 + mtime_offset))
    assert (
        cli.main(
            ["follow", str(landing_dir), warehouse.folder, str(tmp_path / "stream")]
        )
        == 1
    )
    assert rows.values(warehouse.facts.read(), "temp_max") == [20]


def test_later_file_takes_precedence_regardless_of_size(tmp_path, warehouse):
    write_silver_file(tmp_path / "silver" / "day1.csv", line(heat=11))
    write_silver_file(
        tmp_path / "silver" / "day2.csv", *[line(heat=21)] * 50, line(heat=22)
    )
    assert cli.main(["load", str(tmp_path / "silver"), warehouse.folder]) == 0
    assert rows.values(warehouse.facts.read(), "temp_max") == [22]


def test_id_reservations_are_compacted_above_max_entries(spark, warehouse, monkeypatch):
    monkeypatch.setattr(store, "MAX_ID_ENTRIES", 2)
    for fact_id in (5, 9, 7):
        warehouse.reserve_ids(rows.facts(spark, {"id": fact_id}))
    assert [warehouse.highest_in_facts() for _ in range(2)] == [(9, 1, 3), (9, 1, 1)]


def test_rescore_persists_all_changes(spark, warehouse):
    warehouse.seed(
        rows.cities(spark), rows.facts(spark, *({"city_id": n} for n in range(40)))
    )
    assert cli.main(["rescore", warehouse.folder]) == 0
    assert spark.read.parquet(f"{warehouse.folder}/rescores/*").count() == 40


def test_non_object_responses_round_trip_and_yield_no_silver_rows(spark, tmp_path):
    responses = ['"busy"', json.dumps(rows.response()), "null", " 1.50", "", None]
    bronze_df = rows.bronze(spark, *({"raw_response": text} for text in responses))
    bronze_json.write_bronze(bronze_df, str(tmp_path))
    reloaded_df = bronze_json.read_bronze(spark, str(tmp_path))
    assert rows.values(reloaded_df, "raw_response", by="record_id") == responses
    assert clean_runs(reloaded_df).silver.isEmpty()


def test_import_preserves_response_with_duplicate_json_key(spark):
    duplicate_key_json = '{"u":1,"u":1,"daily":{"time":["2024-07-01"]}}'
    content = f'[{{"raw_response": "a"}}, {{"raw_response": {duplicate_key_json}}}, {{"raw_response": "b"}}]'
    imported_df = bronze_json.import_bronze_arrays(rows.files(spark, content)).rows
    assert rows.values(imported_df, "raw_response", by="record_id") == [
        '"a"',
        duplicate_key_json,
        '"b"',
    ]


def test_large_city_list_is_partitioned_and_preserves_order(
    spark, tmp_path, small_splits
):
    lines = [f'{n},"É, {n}",1,2' for n in range(1, 2001)]
    indexed_path = tmp_path / "numbered.csv"
    unindexed_path = tmp_path / "lists" / "plain [1].csv"
    unindexed_path.parent.mkdir()
    indexed_path.write_bytes(
        "\r\n".join(["src_pos,city,lat,lng", *lines]).encode("latin-1")
    )
    unindexed_path.write_bytes(
        "\r\n".join(["other,city,lat,lng", *lines]).encode("latin-1")
    )
    (unindexed_path.parent / "wrapped.csv").write_text('city,lat,lng\n"a\nb",1,2\n')
    assert (
        city_lists.read_city_list(spark, str(indexed_path)).rdd.getNumPartitions() > 4
    )
    actual = rows.values(
        city_lists.read_city_list(spark, str(unindexed_path.parent)), "src_pos", "city"
    )
    assert actual == [*((n, f"É, {n}") for n in range(1, 2001)), (2001, "a\nb")]


def test_silver_csv_files_are_split_unless_multiline(spark, tmp_path, small_splits):
    write_silver_file(tmp_path / "a b.csv", *(line(f"c{n}") for n in range(1000)))
    write_silver_file(tmp_path / "c d.csv", *[line('"two\nlines"')] * 300)
    assert layer_files.read_silver_csv(spark, str(tmp_path)).rdd.getNumPartitions() > 4
    actual = rows.values(
        layer_files.read_silver_csv(spark, str(tmp_path), True), "city", by="seq"
    )
    assert actual == [f"c{n}" for n in range(1000)] + ["two\nlines"] * 300


def test_parquet_import_accepts_mixed_timestamp_units_and_code_types(spark, tmp_path):
    extracted_at = datetime(2024, 3, 31, 2, 30, 0, 123456)
    for unit, codes in (("ns", [3.0, None]), ("us", [4, 5])):
        values = dict.fromkeys(SILVER.names, 0.0) | {"city": "A", "weather_code": codes}
        pandas_df = pd.DataFrame(values)
        for name, value in (("date", "1969-12-31"), ("extracted_at", extracted_at)):
            pandas_df[name] = pd.Timestamp(value).as_unit(unit)
        pandas_df.to_parquet(tmp_path / f"{unit}.parquet")
    imported_df = layer_files.import_silver_parquet(spark, str(tmp_path))
    assert rows.values(imported_df, "weather_code") == [None, 3, 4, 5]
    times = set(rows.values(imported_df, "date", "extracted_at"))
    assert times == {(datetime(1969, 12, 31).date(), extracted_at)}
    pandas_df.drop(columns="city").to_parquet(tmp_path / "short.parquet")
    with pytest.raises(ValueError, match="lacks the columns city"):
        layer_files.import_silver_parquet(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("lists", "outcome", "n_rows"),
    [
        ({"time": ["soon"]}, "clean_failed", 0),
        ({"time": []}, "no_rows", 0),
        ({"weather_code": [None]}, "load_refused", 1),
        ({}, "loaded", 1),
    ],
)
def test_delivery_reports_outcome_and_exit_status(
    spark, tmp_path, warehouse, lists, outcome, n_rows
):
    bronze_df = rows.bronze(
        spark, {"run_id": None, "raw_response": rows.response(**lists)}
    )
    bronze_json.write_bronze(bronze_df, str(tmp_path / "bronze"))
    result = run_delivery(
        spark, str(tmp_path / "bronze"), str(tmp_path), warehouse.folder
    )
    assert (result.outcome, result.n_rows) == (outcome, n_rows)
    assert warehouse.create().facts.read().count() == 1 - result.exit_status


def test_delivery_writes_compressed_layers_without_data_loss(
    spark, tmp_path, warehouse
):
    weekly_response = rows.response(days=7)
    city_names = ["two\nlines", " Île ", *(f"c{n}" for n in range(200))]
    bronze_df = rows.bronze(
        spark, *({"city": name, "raw_response": weekly_response} for name in city_names)
    )
    bronze_json.write_bronze(bronze_df, str(tmp_path / "bronze"))
    result = run_delivery(
        spark, str(tmp_path / "bronze"), str(tmp_path), warehouse.folder
    )
    assert (result.outcome, result.n_rows) == ("loaded", 7 * len(city_names))
    layer_readers = {
        "silver/csv": layer_files.read_silver_csv,
        "gold": layer_files.read_gold_csv,
    }
    for layer_dir, read_layer in layer_readers.items():
        compressed = b"".join(
            file.read_bytes() for file in (tmp_path / layer_dir).glob("part-*")
        )
        assert 3 * len(compressed) < len(gzip.decompress(compressed))
        assert rows.values(
            read_layer(spark, str(tmp_path / layer_dir)), "city"
        ) == sorted(city_names * 7)


def test_session_config_can_disable_csv_compression(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(layer_files.CSV_COMPRESSION_SETTING, "none")
    layer_files.write_csv(session.range(2).coalesce(1), str(tmp_path))
    assert [file.read_text() for file in tmp_path.glob("part-*.csv")] == ["id\n0\n1\n"]


def test_gzipped_bronze_respects_max_records_per_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bronze_json, "RECORDS_PER_GZIP_FILE", 2)
    bronze_df = rows.bronze(spark, *[{}] * 5)
    bronze_json.write_bronze(bronze_df.coalesce(1), str(tmp_path), gzipped=True)
    assert len(list(tmp_path.glob("part-*.gz"))) == 3
    assert rows.values(bronze_json.read_bronze(spark, str(tmp_path)), "record_id") == [
        *range(1, 6)
    ]


def test_delivery_fails_on_missing_input(spark, tmp_path, caplog):
    assert cli.main(["deliver", *(str(tmp_path / name) for name in "abc")]) == 1
    assert "deliver failed: No bronze records" in caplog.text


def test_weather_code_model_handles_high_cardinality_labels(spark):
    common_rows = [{"weather_code": code} for code in range(100, 230)] * 3
    rare_rows = [{"weather_code": -7, "precipitation_sum": 90.0}] * 2
    silver_df = rows.silver(spark, *common_rows, *rare_rows)
    predictions_df = WeatherCodeModel.fit(silver_df).predict(silver_df)
    actual = set(rows.values(predictions_df, "precipitation_sum", "predicted_code"))
    assert actual == {(0, 100), (90, -7)}
