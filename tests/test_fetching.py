"""Tests for forecast extraction. The service and its responses are mocked; no network is used."""

import io
import json
import time
from functools import partial
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql import functions as F

from galewatch.extraction import queries
from galewatch.extraction.live import SERVICE_URL_SETTING, LiveService
from galewatch.extraction.replay import RecordedService
from galewatch.sources.tables import Tables
from tests import rows

VALID_RESPONSE = rows.response(days=2)

# Each scenario pairs a city's response sequence with the expected (attempts, status, outcome).
RETRY_SCENARIOS = [
    ([(200, VALID_RESPONSE), (500, "")], (1, 200, "ok")),
    ([(503, ""), (429, ""), (200, VALID_RESPONSE)], (3, 200, "ok")),
    ([(500, "")] * 4 + [(200, VALID_RESPONSE)], (4, 500, "http_error")),
    ([(None, None)] * 4, (4, None, "no_answer")),
    ([(502, ""), (404, VALID_RESPONSE)], (2, 404, "http_error")),
    ([(501, "")], (1, 501, "http_error")),
    ([(200, VALID_RESPONSE[:-1])], (1, 200, "invalid_json")),
    ([(200, '{"data": {"daily": {}}}')], (1, 200, "no_daily")),
    ([(200, '["daily"]')], (1, 200, "no_daily")),
    ([(200, '{"daily": null}')], (1, 200, "ok")),
]


def make_scenario_cities(spark):
    return rows.city_list(
        spark, *({"lat": float(n)} for n in range(len(RETRY_SCENARIOS)))
    )


def collect_fetch_outcomes(fetched_df):
    return rows.values(fetched_df, "attempts", "status", "outcome", by="src_pos")


def make_mock_get(log_path, responses_by_latitude):
    """Return a mock HTTP GET that logs requests and replays each latitude's responses in order."""
    response_indexes = {}

    def get(url, timeout):
        query = {
            name: values[0] for name, values in parse_qs(urlsplit(url).query).items()
        }
        with open(log_path, "a") as log:
            log.write(
                json.dumps(query | {"timeout": timeout, "at": time.time()}) + "\n"
            )
        latitude = int(float(query["latitude"]))
        response_indexes[latitude] = response_indexes.get(latitude, -1) + 1
        return responses_by_latitude[latitude][response_indexes[latitude]]

    return get


def read_request_log(log_path):
    return [json.loads(line) for line in log_path.read_text().splitlines()]


def test_live_requests_are_rate_limited_below_ten_per_second(spark, tmp_path):
    cities_df = rows.city_list(
        spark, *({"lat": float(n)} for n in range(36)), {"lng": None}
    )
    fetched_df = LiveService(
        get=make_mock_get(tmp_path / "log", [[(200, VALID_RESPONSE)]] * 36)
    )(cities_df)
    assert collect_fetch_outcomes(fetched_df) == [(1, 200, "ok")] * 36 + [
        (0, None, "no_answer")
    ]
    timestamps = sorted(request["at"] for request in read_request_log(tmp_path / "log"))
    assert (len(timestamps) - 1) / (timestamps[-1] - timestamps[0]) < 10


def test_live_query_fetches_all_cities_from_configured_url(spark, odd_dir, monkeypatch):
    body = VALID_RESPONSE

    def get(url, _):
        return (
            (200, body)
            if url.startswith("https://mirror.invalid/?key=k&lat")
            else (404, None)
        )

    monkeypatch.setattr(
        queries, "LiveService", partial(LiveService, cities_per_second=99, get=get)
    )
    session = spark.newSession()
    session.conf.set(SERVICE_URL_SETTING, "https://mirror.invalid/?key=k")
    fetched_rows = queries.forecast_fetch_live(session, odd_dir).collect()
    assert len(fetched_rows) == Tables(spark, odd_dir).city_list.count()
    assert all(
        (row.outcome == "ok") == (None not in (row.lat, row.lng))
        for row in fetched_rows
    )


class FakeResponse(io.BytesIO):
    status = 200


def test_replay_logs_retry_waits_for_each_city(spark):
    replies_df = rows.replies(
        spark, *({"status": status} for status in (429, 500, 503, 429))
    )
    retry_after = F.expr("if(reply_id = 3, 'Mon, 01 Jul 2024 06:00:30 GMT', '3')")
    service = RecordedService(replies_df.withColumn("retry_after", retry_after))
    assert rows.values(
        service.retry_waits(rows.city_list(spark, {}, {"lat": None}))
    ) == [
        (1, 1, 429, "retry_after", 3),
        (1, 2, 500, "backoff", 2),
        (1, 3, 503, "retry_after", 30),
        *(
            (2, retry, None, "backoff", wait)
            for retry, wait in ((1, 0), (2, 2), (3, 4))
        ),
    ]
