"""Tests for bronze-to-silver cleaning. Responses are synthetic; some are intentionally malformed."""

from galewatch.layers.cleaning import clean_days, clean_runs
from galewatch.layers.scoring import to_gold
from galewatch.schemas import MEASURES, SILVER
from tests import rows

RAGGED_RESPONSE = rows.response(
    days=3,
    temperature_2m_max=[41.0, None, "36.5"],
    temperature_2m_min=[20.0],
    precipitation_sum=[0.0, "oops", 26.0, 99.0],
    precipitation_probability_max=[10, 20, 90],
    wind_speed_10m_max=[10.0, 30.0, 50.0],
    wind_gusts_10m_max=None,
    weather_code=[0, 3.5],
)


def test_emits_one_row_per_date_regardless_of_other_arrays(spark):
    responses = [RAGGED_RESPONSE, '{"daily": {}}', None, RAGGED_RESPONSE[:-1]]
    silver_df = clean_runs(
        rows.bronze(spark, *({"raw_response": r} for r in responses))
    ).silver
    assert silver_df.columns == ["record_id", "day_pos", "run_id", *SILVER.names]
    assert rows.values(
        to_gold(silver_df), "date", *MEASURES, "weather_code", "risk_score"
    ) == [
        (rows.day(1), 41.0, 20.0, 0.0, 10.0, 10.0, 0.0, 0, 15),
        (rows.day(2), 0.0, 0.0, 0.0, 20.0, 30.0, 0.0, None, 22.5),
        (rows.day(3), 36.5, 0.0, 26.0, 90.0, 50.0, 0.0, None, 55),
    ]


def test_fill_value_is_configurable(spark):
    daily_df = clean_days(
        rows.bronze(spark, {"raw_response": RAGGED_RESPONSE}), fill=9.0
    )
    assert rows.values(daily_df, "temperature_max", by="day_pos") == [41.0, 9.0, 36.5]


def test_malformed_date_or_timestamp_fails_only_its_own_run(spark):
    result = clean_runs(
        rows.bronze(
            spark,
            {"run_id": 1, "raw_response": rows.response(time=[None])},
            {
                "run_id": 1,
                "raw_response": "{}",
                "extracted_at": "has no days, so never read",
            },
            {"run_id": 2},
            {"run_id": 2, "raw_response": rows.response(time=["2024-06-31"])},
            {"run_id": 3, "extracted_at": "2024-07-01"},
        )
    )
    assert rows.values(result.silver, "run_id", "date") == [(1, None)]
    assert rows.values(result.failed_runs) == [
        (2, 1, 4, "2024-06-31"),
        (3, 1, 5, "2024-07-01"),
    ]
