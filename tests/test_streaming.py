"""Tests for streaming jobs, covering restarts between deliveries and batch replay after a crash."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from galewatch.sources.bronze_json import write_bronze
from galewatch.sources.landing import (
    deliver,
    stream_bronze,
    stream_replies,
    stream_silver,
)
from galewatch.sources.layer_files import write_parquet
from galewatch.streaming import bronze, escalations, latest, outages, volume
from tests import rows

EARLY = datetime(2024, 3, 31, 2, 10)
LATE = datetime(2024, 7, 1, 6)
MODERATE = {"precipitation_sum": 25.0}
HIGH = {"precipitation_sum": 25.0, "wind_gusts_max": 70.0}


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a helper that runs a streaming job after each delivery.

    By default, the last micro-batch fails just before its commit and is replayed on restart.
    """
    landing_dir = str(tmp_path / "landing")
    job_dir = str(tmp_path / "job")
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("lost before the commit")

        return original_foreach_batch(writer, process_then_fail)

    def run_job(read_stream, start_query, *deliveries, crash=True):
        write = write_bronze if read_stream is stream_bronze else write_parquet
        for delivery_number, delivery_df in enumerate(deliveries, start=1):
            deliver(delivery_df, landing_dir, f"delivery-{delivery_number}", write)
            if crash and delivery_number == len(deliveries):
                with monkeypatch.context() as patch:
                    patch.setattr(
                        DataStreamWriter, "foreachBatch", failing_foreach_batch
                    )
                    with pytest.raises(
                        StreamingQueryException, match="lost before the commit"
                    ):
                        start_query(
                            read_stream(spark, landing_dir), job_dir
                        ).awaitTermination()
            start_query(read_stream(spark, landing_dir), job_dir).awaitTermination()
        return job_dir

    return run_job


def test_incomplete_deliveries_are_ignored_and_overwrites_rejected(
    spark, tmp_path, feed
):
    landing_dir = tmp_path / "landing"
    write_parquet(
        rows.silver(spark, {"city": "Unfinished"}), str(landing_dir / "_arriving-1")
    )
    job_dir = feed(
        stream_silver,
        latest.upsert_latest_forecasts,
        rows.silver(spark, {}),
        crash=False,
    )
    assert rows.values(latest.latest_forecasts(spark, job_dir).read(), "city") == [
        "Alpha"
    ]
    with pytest.raises(FileExistsError):
        deliver(rows.silver(spark, {}), str(landing_dir), "delivery-1")


def test_daily_rows_are_appended_exactly_once_to_gold_or_rejects(spark, feed):
    bad_dates_response = rows.response(days=3, time=[None, "2024-07-02", "2024-07-32"])
    job_dir = feed(
        stream_bronze,
        bronze.append_gold,
        rows.bronze(spark, {"extracted_at": "unreadable"}),
        rows.bronze(spark, {"record_id": 2, "raw_response": bad_dates_response}),
    )
    gold_df = bronze.read_appended_gold(spark, job_dir)
    scored_rows = rows.values(gold_df, "record_id", "day_pos", "risk_level")
    assert scored_rows == [(1, 0, "faible"), (2, 1, "faible")]
    rejects_df = spark.read.parquet(str(Path(job_dir, "rejects")))
    assert rows.values(rejects_df, "day_pos", "bad_date") == [
        (0, None),
        (2, "2024-07-32"),
    ]


def test_deduplicates_across_restarts(spark, feed):
    records = [
        {},
        {"city": None},
        {"city": "null"},
        {"raw_response": None},
        {"raw_response": "{}"},
    ]
    duplicates = [
        record | {"record_id": 10 + n, "run_id": 2, "lat": 0.0}
        for n, record in enumerate(records)
    ]
    job_dir = feed(
        stream_bronze,
        bronze.append_deduplicated,
        rows.bronze(spark, *records, *records),
        rows.bronze(spark, *duplicates, {"city": "Bravo", "run_id": 2}),
        crash=False,
    )
    assert rows.values(bronze.read_deduplicated(spark, job_dir), "run_id") == [1] * len(
        records
    ) + [2]


def test_late_delivery_is_counted_but_does_not_overwrite_newer_forecast(spark, feed):
    job_dir = feed(
        stream_silver,
        latest.upsert_latest_forecasts,
        rows.silver(
            spark, {}, {"weather_code": None}, {"city": "Bravo"}, {"date": None}
        ),
        rows.silver(spark, {"seq": 9, "extracted_at": EARLY}),
    )
    latest_df = latest.latest_forecasts(spark, job_dir).read()
    actual = rows.values(latest_df, "city", "seq", "weather_code", "n_received")
    assert actual == [("Alpha", 2, None, 3), ("Bravo", 3, 0, 1)]


def test_region_indicators_exclude_superseded_forecasts(spark, feed):
    city_list_df = rows.city_list(
        spark, {"country": "Nord"}, {"country": "listed again"}
    )
    job_dir = feed(
        stream_silver,
        lambda silver_df, output_dir: latest.maintain_region_indicators(
            silver_df, city_list_df, output_dir
        ),
        rows.silver(
            spark, HIGH | {"extracted_at": EARLY}, MODERATE | {"city": "Bravo"}
        ),
        rows.silver(spark, {"seq": 3}),
    )
    assert rows.values(
        latest.region_indicators(spark, job_dir).read().drop("date")
    ) == [
        ("Nord", "unknown", 1, 0, 0),
        ("unknown", "unknown", 1, 1, 40),
    ]


def test_late_rows_are_counted_in_their_event_time_window(spark, feed):
    early_rows = [
        {"extracted_at": EARLY},
        {"extracted_at": EARLY, "city": None, "temperature_max": 0.0},
    ]
    deliveries = rows.silver(spark, *early_rows, {"extracted_at": LATE}), rows.silver(
        spark, *early_rows
    )
    job_dir = feed(stream_silver, volume.count_extractions, *deliveries)
    hourly_counts = rows.values(volume.read_hourly_extractions(spark, job_dir))
    assert hourly_counts == [(EARLY.replace(minute=0), 4, 1, 2, 2), (LATE, 1, 1, 0, 0)]


def test_each_escalation_emits_exactly_one_alert(spark, feed):
    job_dir = feed(
        stream_silver,
        escalations.raise_alerts,
        rows.silver(spark, HIGH, MODERATE, {"city": "Bravo"}),
        rows.silver(
            spark, MODERATE | {"run_id": 2}, {"run_id": 3}, HIGH | {"run_id": 4}
        ),
    )
    alerts = rows.values(escalations.read_alerts(spark, job_dir).drop("city", "date"))
    assert alerts == [(1, None, "modere", 40), (4, "faible", "eleve", 70)]


def test_late_reply_merges_failure_bursts_across_midnight(spark, feed):
    def timestamp_at(seconds):
        return datetime(2024, 7, 1, 23, 59) + timedelta(seconds=seconds)

    def make_reply(seconds, status=503):
        return {
            "reply_id": int(seconds),
            "received_at": timestamp_at(seconds),
            "status": status,
        }

    on_time_replies = [
        make_reply(0),
        make_reply(120, 500),
        make_reply(180.5),
        make_reply(30, 200),
        make_reply(31, 429),
    ]
    job_dir = feed(
        stream_replies,
        outages.track_failures,
        rows.replies(spark, *on_time_replies),
        rows.replies(spark, make_reply(60), make_reply(60), make_reply(0)),
    )
    assert rows.values(outages.read_bursts(spark, job_dir)) == [
        ("server_error", timestamp_at(0), timestamp_at(120), 3, 300),
        ("server_error", timestamp_at(180.5), timestamp_at(180.5), 1, 100),
        ("throttled", timestamp_at(31), timestamp_at(31), 1, 100),
    ]
