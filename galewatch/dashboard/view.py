"""The dashboard's serving view and filter options."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.warehouse.star import with_city_names

VIEW_COLUMNS = (
    "city_name",
    "forecast_date",
    "temp_max",
    "temp_min",
    "precipitation_sum",
    "risk_score",
    "risk_level",
)


def build_serving_view(cities: DataFrame, facts: DataFrame) -> DataFrame:
    """Return facts with a matching city, left lazy and unsorted to allow predicate pushdown."""
    return with_city_names(facts, cities).select(*VIEW_COLUMNS)


def get_city_options(cities: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the sorted names of cities with at least one fact row."""
    matched_cities = cities.join(
        facts.select("city_id").distinct(), "city_id", "left_semi"
    )
    return matched_cities.select("city_name").orderBy("city_name")


def get_period_bounds(cities: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the date range of facts with a matching city, pre-aggregating before the join."""
    bounds = F.array(F.min("forecast_date"), F.max("forecast_date")).alias("ends")
    city_bounds = (
        facts.groupBy("city_id").agg(bounds).join(cities.select("city_id"), "city_id")
    )
    return get_date_range(city_bounds.select(F.explode("ends").alias("forecast_date")))


def get_date_range(forecasts: DataFrame) -> DataFrame:
    """Return one row with the min and max forecast dates, both null if the input is empty."""
    date_col = F.col("forecast_date")
    return forecasts.agg(
        F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date")
    )
