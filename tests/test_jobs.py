"""End-to-end tests for file-based jobs, using synthetic cities and service responses."""

import json
from datetime import datetime

import pytest

from galewatch import cli
from galewatch.extraction.replay import RecordedService
from galewatch.jobs import refresh, stages
from galewatch.schemas import SILVER
from galewatch.sources import layer_files
from galewatch.sources.bronze_json import read_bronze, write_bronze
from galewatch.sources.database import Database
from galewatch.sources.landing import deliver
from galewatch.streaming.latest import region_indicators
from galewatch.warehouse.store import Warehouse
from tests import rows

NOON = datetime(2024, 7, 1, 12)
STORMY_RESPONSE = rows.response(
    days=2, precipitation_sum=[30, 0], wind_gusts_10m_max=[80, 0]
)


@pytest.fixture
def city_list(tmp_path):
    path = tmp_path / "cities.csv"
    path.write_bytes(
        "city,lat,lng\nÉcho,33.5,-7.5\nBravo,1,1\nÉcho,2,2\n".encode("latin-1")
    )
    return str(path)


@pytest.fixture
def replies(spark):
    hot_response = rows.response(time=["2024-07-02"], temperature_2m_max=[41.04])
    return rows.replies(
        spark,
        {"body": STORMY_RESPONSE},
        {"lat": 1.0, "lng": 1.0, "status": 404},
        {"lat": 2.0, "lng": 2.0, "body": hot_response},
    )


def test_bronze_job_writes_successes_and_reports_failures(
    spark, tmp_path, city_list, replies
):
    bronze_dir = str(tmp_path / "bronze")
    failed_dir = str(tmp_path / "failed")
    service = RecordedService(replies)
    for run_id in (1, 2):
        counts = stages.run_bronze(
            spark, city_list, bronze_dir, failed_dir, service, run_id
        )
    assert (counts.attempted, counts.succeeded, counts.failed, counts.silver_rows) == (
        3,
        2,
        1,
        3,
    )
    bronze_rows = rows.values(read_bronze(spark, bronze_dir))
    assert bronze_rows[0] == (
        1,
        2,
        "Écho",
        33.5,
        -7.5,
        None,
        STORMY_RESPONSE,
        "2024-07-01T06:00:00",
    )
    assert len(bronze_rows) == 2
    assert rows.values(spark.read.json(failed_dir), "city", "outcome") == [
        ("Bravo", "http_error")
    ]


def test_silver_job_writes_matching_csv_and_parquet_and_reports_failed_runs(
    spark, tmp_path
):
    bronze_df = rows.bronze(
        spark, {"raw_response": STORMY_RESPONSE}, {"run_id": 2, "extracted_at": "noon"}
    )
    write_bronze(bronze_df, str(tmp_path / "bronze"))
    silver_dir = tmp_path / "silver"
    assert stages.run_silver(spark, str(tmp_path / "bronze"), str(silver_dir)) == (2, 1)
    csv_rows = rows.values(layer_files.read_silver_csv(spark, str(silver_dir / "csv")))
    assert csv_rows == rows.values(
        layer_files.read_silver_parquet(spark, str(silver_dir / "parquet"))
    )
    assert rows.values(spark.read.json(str(silver_dir / "failed_runs")), "run_id") == [
        2
    ]


def test_gold_retains_run_rejected_by_warehouse(spark, tmp_path):
    silver_dir, gold_dir, warehouse_dir = (
        str(tmp_path / name) for name in ("silver", "gold", "warehouse")
    )
    layer_files.write_csv(rows.silver(spark, {}, {"weather_code": None}), silver_dir)
    load_result = stages.run_gold(spark, silver_dir, gold_dir, warehouse_dir)
    assert rows.values(load_result.refused_runs) == [(1, 1)]
    assert layer_files.read_gold_csv(spark, gold_dir).count() == 2
    assert Warehouse(spark, warehouse_dir).facts.read().isEmpty()


def test_silver_without_lineage_is_loaded_in_line_order(spark, tmp_path):
    lines = [
        f"A,1,2,2024-07-01,{n},0,0,{n},0,0,3,2024-07-01 06:00:00" for n in (30, 10, 20)
    ]
    (tmp_path / "silver.csv").write_text("\n".join([",".join(SILVER.names), *lines]))
    stages.run_gold(
        spark, *(str(tmp_path / name) for name in ("silver.csv", "gold", "warehouse"))
    )
    facts_df = Warehouse(spark, str(tmp_path / "warehouse")).facts.read()
    assert rows.values(facts_df, "temp_max", "precipitation_probability_max") == [
        (20, 30)
    ]


def test_refresh_resumes_after_crash_without_refetching(
    spark, tmp_path, city_list, replies, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.seed(rows.cities(spark, "Bravo"), rows.facts(spark, {"updated_at": NOON}))

    def run(service):
        run_dir = str(tmp_path / "run")
        view_df = refresh.run_refresh(
            spark, city_list, run_dir, warehouse.folder, service, 1, NOON
        )
        columns = ["city_name", "forecast_date", "temp_max", "risk_score", "refreshed"]
        return rows.values(view_df, *columns)

    def crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "write_csv", crash)
        run(RecordedService(replies))

    expected = [
        ("Bravo", rows.day(1), None, None, False),
        ("Écho", rows.day(1), 20, 70, True),
        ("Écho", rows.day(2), 41, 15, True),
    ]
    assert run(service=crash) == expected
    assert run(service=crash) == expected


def test_cli_runs_end_to_end_from_city_list_to_alert(
    spark, tmp_path, city_list, replies, capsys
):
    replies_dir, run_dir, warehouse_dir = (
        str(tmp_path / name) for name in ("replies", "run", "warehouse")
    )
    layer_files.write_parquet(replies, replies_dir)
    assert (
        cli.main(
            ["refresh", city_list, run_dir, warehouse_dir, "--replies", replies_dir]
        )
        == 0
    )

    cli.main(["indicators", warehouse_dir, "--city", "Écho", "--start", "2024-07-01"])
    alert = "Ville : Écho | Date : 2024-07-01 | Score : 70.0 | Niveau : eleve"
    assert alert in capsys.readouterr().out
    cli.main(["rescore", warehouse_dir, "--severe-gust", "90"])
    cli.main(
        [
            "query",
            warehouse_dir,
            "mean_risk_by_city",
            "--output",
            str(tmp_path / "means"),
        ]
    )
    assert rows.values(spark.read.parquet(str(tmp_path / "means"))) == [("Écho", 35)]
    cli.main(
        [
            "sql",
            warehouse_dir,
            "SELECT max(temp_max) || ' at most' FROM fact_weather_forecasts",
        ]
    )
    assert "41.0 at most" in capsys.readouterr().out


def test_cli_runs_individual_stages(
    spark, tmp_path, city_list, replies, odd_dir, capsys
):
    layer_files.write_parquet(replies, str(tmp_path / "replies"))
    script = """
        bronze {cities} {to}/landing/run {to}/failed --replies {to}/replies
        silver {to}/landing/run {to}/silver
        gold {to}/silver/csv {to}/gold {to}/staged
        follow {to}/landing {to}/streamed {to}/stream
        export-database {to}/streamed {url}
        import-database {url} {to}/copied
        report {to}/copied {to}/answers
        dashboard {to}/copied {odd}/dashboard_selections.parquet {to}/dashboard
    """
    substitutions = dict(
        cities=city_list, to=tmp_path, url=Database.embedded(spark).url, odd=odd_dir
    )
    for line in script.strip().splitlines():
        cli.main([arg.format(**substitutions) for arg in line.split()])

    assert "Score : 70.0" in capsys.readouterr().out
    staged_rows, copied_rows = (
        rows.values(
            Warehouse(spark, str(tmp_path / name)).named_facts().drop("updated_at")
        )
        for name in ("staged", "copied")
    )
    assert staged_rows == copied_rows != []


def test_cli_streams_and_loads_single_batch(spark, tmp_path):
    landing_dir, stream_dir, city_list_dir, warehouse_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    layer_files.write_parquet(rows.city_list(spark, {"country": "Nord"}), city_list_dir)
    deliver(rows.silver(spark, {}, {"city": None}), landing_dir, "run")

    cli.main(
        ["stream", landing_dir, stream_dir, "regions", "--city-list", city_list_dir]
    )
    assert rows.values(region_indicators(spark, stream_dir).read(), "country") == [
        "Nord"
    ]
    cli.main(
        [
            "load",
            f"{landing_dir}/run",
            warehouse_dir,
            "--format",
            "parquet",
            "--mode",
            "good-rows",
        ]
    )
    assert rows.values(Warehouse(spark, warehouse_dir).named_facts(), "city_name") == [
        "Alpha"
    ]


def test_cli_imports_single_file_bronze_run(spark, tmp_path):
    record = {
        "city": "A",
        "raw_response": json.loads(STORMY_RESPONSE),
        "extracted_at": NOON.isoformat(),
    }
    (tmp_path / "run.json").write_text(json.dumps([record], indent=4))
    bronze_dir, rejected_dir, silver_dir = (
        str(tmp_path / name) for name in ("bronze", "refused", "silver")
    )
    cli.main(["import-bronze", str(tmp_path / "run.json"), bronze_dir, rejected_dir])
    cli.main(["silver", bronze_dir, silver_dir])
    assert rows.values(
        spark.read.parquet(f"{silver_dir}/parquet"), "precipitation_sum"
    ) == [0, 30]
