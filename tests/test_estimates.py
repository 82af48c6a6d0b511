"""Validate approximate aggregates against exact results, and models against held-out data."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from galewatch.models import climate
from galewatch.models import queries as models
from galewatch.models.weather_codes import WeatherCodeModel
from galewatch.reports import queries as reports
from galewatch.schemas import DOUBLE, SCORED_MEASURES, schema
from galewatch.statements import statement
from tests import odd_tables, rows
from tests.comparison import assert_same_rows, connect


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_city_counts_are_within_five_percent(spark, data_dir):
    exact_counts = connect(data_dir).sql("""
        SELECT grain, date_trunc(grain, forecast_date)::DATE, risk_level,
            count(*), count(DISTINCT city_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM fact_weather_forecasts)
        WHERE city_id IS NOT NULL AND risk_level IS NOT NULL GROUP BY ALL ORDER BY ALL
    """)
    estimates = rows.values(reports.approx_cities_at_risk(spark, data_dir))
    for actual, expected in zip(estimates, exact_counts.fetchall(), strict=True):
        assert actual[:4] == expected[:4]
        assert abs(actual[4] - expected[4]) <= max(2, 0.05 * expected[4])


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    connection = connect(data_dir)
    values_by_group = {
        (day, measure): np.array(values)
        for measure in SCORED_MEASURES
        for day, values in connection.sql(f"""
            SELECT date, list({measure}) FROM silver_forecasts
            WHERE date IS NOT NULL AND NOT isnan({measure}) GROUP BY date
        """).fetchall()
    }
    estimates = reports.approx_measure_quantiles(spark, data_dir).collect()
    assert len(estimates) == 4 * len(values_by_group)
    for day, measure, pct, n_values, estimate in estimates:
        values = values_by_group[day, measure]
        assert n_values == len(values) and estimate in values
        assert (values < estimate).sum() <= (pct + 0.5) / 100 * n_values + 1
        assert (values <= estimate).sum() >= (pct - 0.5) / 100 * n_values - 1


def test_heavy_hitters_include_cities_with_at_least_two_percent_of_run(spark, data_dir):
    exact_counts = connect(data_dir).sql("""
        SELECT run_id, city, count(*), sum(count(*)) OVER (PARTITION BY run_id)
        FROM bronze_records WHERE city IS NOT NULL GROUP BY run_id, city
    """)
    heavy_hitters = {
        row[:2]: row
        for row in reports.approx_most_fetched_cities(spark, data_dir).collect()
    }
    for run_id, city, count, total in exact_counts.fetchall():
        if row := heavy_hitters.pop((run_id, city), None):
            assert row.run_records == total and count >= 0.01 * total
            assert abs(row.est_records - count) <= 0.01 * total
        else:
            assert count < 0.02 * total
    assert not heavy_hitters


def held_out(data_dir, columns, usable="true"):
    return connect(data_dir).sql(f"""
        WITH leads AS (SELECT * FROM ({statement("forecasts_by_lead")}) WHERE {usable})
        SELECT city, date, early.lead_days, {columns}
        FROM leads early LEFT JOIN (FROM leads WHERE lead_days = 0) final USING (city, date)
        WHERE early.lead_days BETWEEN 1 AND 6 AND date >= '2024-06-11'
    """)


def test_predicts_finite_temperature_for_every_held_out_forecast(spark, data_dir):
    actual = models.temperature_correction(spark, data_dir).toArrow()
    columns = "early.temperature_max AS raw_temperature, final.temperature_max AS final_temperature"
    expected = held_out(data_dir, columns, usable="temperature_max <> 0")
    assert_same_rows(actual.drop_columns("predicted_temperature"), expected)
    assert all(map(math.isfinite, actual["predicted_temperature"].to_pylist()))


def test_predicts_valid_probability_for_every_held_out_forecast(spark, data_dir):
    actual = models.risk_day_probability(spark, data_dir).toArrow()
    expected = held_out(data_dir, "final.risk_score >= 35 AS final_at_risk")
    assert_same_rows(actual.drop_columns("probability"), expected)
    assert all(
        0 <= probability <= 1 for probability in actual["probability"].to_pylist()
    )


def test_temperature_correction_reduces_mean_absolute_error(spark, sample_dir):
    predictions = models.temperature_correction(spark, sample_dir).dropna().toPandas()
    raw_mae, corrected_mae = (
        (predictions[column] - predictions.final_temperature).abs().mean()
        for column in ("raw_temperature", "predicted_temperature")
    )
    assert len(predictions) > 2000 and corrected_mae <= 0.75 * raw_mae


def test_risk_model_brier_score_beats_constant_baseline(spark, sample_dir):
    predictions = models.risk_day_probability(spark, sample_dir).dropna().toPandas()
    labels = predictions.final_at_risk.astype(float)
    assert (
        len(predictions) > 2000
        and ((predictions.probability - labels) ** 2).mean() <= 0.7 * labels.var()
    )


@pytest.mark.parametrize(
    "query", [models.temperature_correction, models.risk_day_probability]
)
def test_future_data_does_not_leak_into_predictions(spark, odd_dir, tmp_path, query):
    cutoff = datetime(2024, 6, 12)
    silver_rows = odd_tables.build_tables()["silver_forecasts"]
    snapshot_rows = [
        row
        for row in silver_rows
        if row["extracted_at"] < cutoff or (row["date"] or date.max) < date(2024, 6, 11)
    ]
    snapshot_dir = odd_tables.write(tmp_path, {"silver_forecasts": snapshot_rows})
    snapshot_predictions, full_predictions = (
        {row[:3]: row[-1] for row in query(spark, input_dir).collect()}
        for input_dir in (snapshot_dir, odd_dir)
    )
    assert 0 < len(snapshot_predictions) < len(full_predictions)
    assert snapshot_predictions == pytest.approx(
        {key: full_predictions[key] for key in snapshot_predictions}
    )


def test_predicts_weather_codes_for_null_and_held_out_rows(spark, data_dir):
    connection = connect(data_dir)
    actual = models.weather_code_imputation(spark, data_dir).toArrow()
    expected = connection.sql("""
        SELECT seq, if(weather_code IS NULL, 'imputed', 'test') AS role, weather_code
        FROM silver_forecasts WHERE weather_code IS NULL OR date >= '2024-06-13'
    """)
    assert_same_rows(actual.drop_columns("predicted_code"), expected)
    training_rows = connection.sql(
        "SELECT weather_code FROM silver_forecasts WHERE date < '2024-06-13'"
    )
    training_codes = {code for (code,) in training_rows.fetchall()} - {None}
    assert set(actual["predicted_code"].to_pylist()) <= training_codes


def test_weather_code_model_meets_held_out_accuracy_target(spark, sample_dir):
    test_df = models.weather_code_imputation(spark, sample_dir).where("role = 'test'")
    assert (
        test_df.agg(F.expr("avg(int(weather_code = predicted_code))")).first()[0] >= 0.6
    )


def test_repair_imputes_only_missing_codes(spark):
    rainy_row = {"precipitation_sum": 30.0, "weather_code": 65}
    model = WeatherCodeModel.fit(rows.silver(spark, {}, rainy_row, {}, rainy_row))
    input_df = rows.silver(
        spark, rainy_row | {"weather_code": None}, rainy_row | {"weather_code": 3}
    )
    assert rows.values(model.repair(input_df), "weather_code", by="seq") == [65, 3]


def test_assigns_cluster_to_every_city_with_complete_features(spark, data_dir):
    actual = models.climate_clusters(spark, data_dir).toArrow()
    expected = connect(data_dir).sql(statement("city_climates"))
    assert_same_rows(actual.drop_columns("cluster_id"), expected)
    assert set(actual["cluster_id"].to_pylist()) <= set(range(5))


def test_clusters_are_compact_and_cities_map_to_nearest_centroid(spark, sample_dir):
    assignments = models.climate_clusters(spark, sample_dir).toPandas()
    features = assignments[list(climate.CLIMATE_FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(assignments.cluster_id).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == list(range(5))
    assert (sq_distances.argmin(axis=1) == assignments.cluster_id).mean() >= 0.95
    assert (
        sq_distances[range(len(assignments)), assignments.cluster_id].sum()
        <= 0.4 * (scaled**2).to_numpy().sum()
    )


@pytest.mark.parametrize("winds", [[], [1.0], [1.0, 1.0, 2.0]])
def test_handles_fewer_cities_than_clusters(spark, winds):
    constant_features = dict.fromkeys(climate.CLIMATE_FEATURES, 0.1)
    feature_schema = schema(**dict.fromkeys(constant_features, DOUBLE))
    climates_df = rows.make_dataframe(
        spark,
        feature_schema,
        [constant_features | {"mean_wind": wind} for wind in winds],
    )
    assignments = rows.values(
        climate.cluster_climates(climates_df), "mean_wind", "cluster_id"
    )
    assert len(assignments) == len(winds)
    assert (
        len(set(assignments))
        == len({cluster_id for _, cluster_id in assignments})
        == len(set(winds))
    )
