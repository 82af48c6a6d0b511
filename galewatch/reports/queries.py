"""Report entry points that query the warehouse in a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from galewatch.jobs.publish import publish_reports
from galewatch.operators.ordering import add_row_numbers, top_rows
from galewatch.plans.checkpoints import new_scratch_path
from galewatch.reports import history, leaders, questions, regions, sketches
from galewatch.sources.tables import Tables
from galewatch.warehouse.store import Warehouse


def hottest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hottest city-days."""
    tables = Tables(spark, data_dir)
    hottest = questions.hottest_days(tables.cities, tables.facts)
    return top_rows(
        hottest, questions.descending_order("temp_max"), questions.HOTTEST_COUNT
    )


def max_precipitation_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum daily precipitation per city, in descending order."""
    tables = Tables(spark, data_dir)
    return questions.wettest_cities(tables.cities, tables.facts)


def mean_risk_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean risk score per city, in descending order."""
    tables = Tables(spark, data_dir)
    return questions.riskiest_cities(tables.cities, tables.facts)


def risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all city-days by descending risk score."""
    tables = Tables(spark, data_dir)
    city_days = questions.city_day_risks(tables.cities, tables.facts)
    return add_row_numbers(city_days, questions.risk_order(), "position")


def peak_risk_day_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-risk day for each city."""
    tables = Tables(spark, data_dir)
    return questions.peak_risk_days(tables.cities, tables.facts)


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five standard reports to the shared scratch directory and return their top rows."""
    return publish_reports(
        Warehouse(spark, data_dir), new_scratch_path(spark, "answers")
    )


def daily_top_risk_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten riskiest cities per date, with their rank on the previous day."""
    tables = Tables(spark, data_dir)
    return leaders.rank_daily_top_cities(tables.cities, tables.facts)


def region_alerts(
    spark: SparkSession, data_dir: str, start_date: date = date(2024, 6, 2)
) -> DataFrame:
    """Return each region's risk alert for the week beginning on `start_date`."""
    tables = Tables(spark, data_dir)
    end_date = start_date + timedelta(days=6)
    return regions.build_region_alerts(
        tables.cities, tables.facts, tables.city_list, start_date, end_date
    )


def region_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly risk metrics by region, by country and overall."""
    tables = Tables(spark, data_dir)
    return regions.weekly_rollup(tables.cities, tables.facts, tables.city_list)


def population_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total population per date and risk level."""
    tables = Tables(spark, data_dir)
    return regions.population_by_level(tables.cities, tables.facts, tables.city_list)


def risk_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's streaks of consecutive at-risk days, with their length and peak."""
    tables = Tables(spark, data_dir)
    return history.find_risk_spells(tables.cities, tables.facts)


def rolling_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 3-day and 7-day rainfall totals, which the daily score does not capture."""
    tables = Tables(spark, data_dir)
    return history.compute_rolling_rainfall(tables.cities, tables.facts)


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return maximum temperatures that are outliers relative to the city's previous 30 days."""
    tables = Tables(spark, data_dir)
    return history.find_temperature_anomalies(tables.cities, tables.facts)


def risk_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days at each risk level per city and month."""
    tables = Tables(spark, data_dir)
    return history.count_days_by_level(tables.cities, tables.facts)


def approx_cities_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cities per level by day, week and month, using only stored daily sketches."""
    daily_sketches = sketches.daily_city_sketches(Tables(spark, data_dir).facts)
    path = new_scratch_path(spark, "city-sketches")
    daily_sketches.write.parquet(path)
    return sketches.estimate_cities_by_period(
        spark.read.schema(daily_sketches.schema).parquet(path)
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the scored measures, for comparison with the thresholds."""
    return sketches.daily_quantiles(Tables(spark, data_dir).silver)


def approx_most_fetched_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities that account for a disproportionate share of a run's requests."""
    return sketches.find_most_fetched_cities(Tables(spark, data_dir).bronze)
