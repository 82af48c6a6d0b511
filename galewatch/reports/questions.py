"""The five standard warehouse reports.

Results are sorted in descending order with nulls first, as in PostgreSQL. Facts are reduced per
city before joining city names, so the join does not shuffle the full fact table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galewatch.warehouse.star import with_city_names

HOTTEST_COUNT = 5


def descending_order(sort_col: str, *tiebreakers: str) -> list[Column | str]:
    """Return sort keys: `sort_col` descending, then `tiebreakers` and city name ascending."""
    return [F.desc_nulls_first(sort_col), *tiebreakers, "city_name"]


def risk_order() -> list[Column | str]:
    """Return sort keys that order city-days by descending risk score."""
    return descending_order("risk_score", "forecast_date")


def hottest_days(
    cities: DataFrame, facts: DataFrame, count: int = HOTTEST_COUNT
) -> DataFrame:
    """Return the `count` hottest city-days. A city can appear more than once."""
    city_window = Window.partitionBy("city_id").orderBy(F.desc_nulls_first("temp_max"))
    candidates = facts.withColumn("place", F.row_number().over(city_window)).where(
        F.col("place") <= count
    )
    with_names = with_city_names(candidates, cities).select("temp_max", "city_name")
    return with_names.orderBy(*descending_order("temp_max")).limit(count)


def wettest_cities(cities: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the maximum daily precipitation per city."""
    return _aggregate_per_city(
        cities, facts, F.max("precipitation_sum"), "precipitation_max"
    )


def riskiest_cities(cities: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the mean risk score per city, rounded to two decimal places.

    `avg` would round to six decimal places first, and double rounding can change the last digit.
    """
    mean = F.try_divide(F.sum("risk_score"), F.count("risk_score"))
    return _aggregate_per_city(cities, facts, mean.cast("decimal(6,2)"), "risque_moyen")


def city_day_risks(cities: DataFrame, facts: DataFrame) -> DataFrame:
    """Return every city-day's risk score and level, unsorted. Use `risk_order` to sort or rank."""
    with_names = with_city_names(facts, cities)
    return with_names.select("forecast_date", "city_name", "risk_score", "risk_level")


def peak_risk_days(cities: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the highest-risk day for each city, breaking ties by earliest date.

    Spark also applies the per-city limit before the shuffle.
    """
    city_window = Window.partitionBy("city_id").orderBy(
        F.desc_nulls_first("risk_score"), "forecast_date"
    )
    peaks = facts.withColumn("place", F.row_number().over(city_window)).where(
        "place = 1"
    )
    return (
        with_city_names(peaks, cities)
        .select("city_name", "forecast_date", "risk_score", "risk_level")
        .orderBy(*risk_order())
    )


def _aggregate_per_city(
    cities: DataFrame, facts: DataFrame, agg_expr: Column, alias: str
) -> DataFrame:
    aggregated = facts.groupBy("city_id").agg(agg_expr.alias(alias))
    return (
        with_city_names(aggregated, cities)
        .select("city_name", alias)
        .orderBy(*descending_order(alias))
    )
