"""Risk reports by region and country. Both come from the city list, as the warehouse lacks them."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galewatch.dashboard.indicators import riskiest
from galewatch.functions.labels import format_alert
from galewatch.functions.risk import RISK_LEVELS, is_at_risk

REGION_KEY = ["country", "admin_name"]
UNKNOWN = "unknown"


def with_city_attributes(
    df: DataFrame, city_list: DataFrame, name: str = "city_name"
) -> DataFrame:
    """Add country, admin_name and population from the first exact match in the city list.

    `name` is the join key column. Missing values default to `unknown`, or 0 for population.
    """
    city_window = Window.partitionBy("city").orderBy("src_pos")
    city_lookup = (
        city_list.withColumn("entry", F.row_number().over(city_window))
        .where("entry = 1")
        .select(F.col("city").alias(name), *REGION_KEY, "population")
    )
    return (
        df.join(city_lookup, name, "left")
        .fillna(UNKNOWN, REGION_KEY)
        .fillna(0, ["population"])
    )


def build_region_alerts(
    cities: DataFrame,
    facts: DataFrame,
    city_list: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Count the city-days and cities with warnings per region in a date range.

    Each region also gets an alert message for its highest-risk city-day.
    """
    alert_facts = facts.where(
        F.col("forecast_date").between(start_date, end_date)
        & F.col("risk_score").isNotNull()
        & F.col("risk_level").isin(RISK_LEVELS[1:])
    )
    return (
        alert_facts.join(with_city_attributes(cities, city_list), "city_id")
        .groupBy(*REGION_KEY)
        .agg(
            F.count("*").alias("n_periods"),
            F.count_distinct("city_id").alias("n_cities"),
            riskiest().alias("alert"),
        )
        .withColumn("alert", format_alert(F.col("alert")))
    )


def weekly_rollup(
    cities: DataFrame, facts: DataFrame, city_list: DataFrame
) -> DataFrame:
    """Roll up weekly metrics by region, by country and overall.

    Facts are pre-aggregated to one row per city and week. This shrinks the join and rollup inputs
    sevenfold and replaces a distinct count of cities with a plain count.
    """
    city_weeks = facts.groupBy(
        "city_id", F.trunc("forecast_date", "week").alias("week_start")
    ).agg(
        F.count("*").alias("n_periods"),
        F.count_if(is_at_risk()).alias("at_risk_periods"),
        F.sum("risk_score").alias("score_total"),
        F.count("risk_score").alias("n_scores"),
        F.max("temp_max").alias("max_temp"),
        F.max("precipitation_sum").alias("max_precipitation"),
    )
    keys = ["week_start", *REGION_KEY]
    scope = F.when(F.grouping("country") == 1, "all").when(
        F.grouping("admin_name") == 1, "country"
    )
    mean_score = F.try_divide(F.sum("score_total").cast("double"), F.sum("n_scores"))
    rollup = (
        city_weeks.join(with_city_attributes(cities, city_list), "city_id")
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            scope.otherwise("region").alias("scope"),
            F.count("*").alias("n_cities"),
            F.sum("n_periods").alias("n_periods"),
            F.sum("at_risk_periods").alias("at_risk_periods"),
            mean_score.alias("mean_score"),
            F.max("max_temp").alias("max_temp"),
            F.max("max_precipitation").alias("max_precipitation"),
        )
    )
    metric_cols = rollup.columns[len(keys) + 1 :]
    return rollup.fillna("all", REGION_KEY).select(
        "week_start", "scope", *REGION_KEY, *metric_cols
    )


def population_by_level(
    cities: DataFrame, facts: DataFrame, city_list: DataFrame
) -> DataFrame:
    """Return the city count, population and share of the date's population per date and level."""
    level = F.coalesce("risk_level", F.lit(UNKNOWN)).alias("risk_level")
    total_population = F.sum("people").over(Window.partitionBy("forecast_date"))
    return (
        facts.join(with_city_attributes(cities, city_list), "city_id")
        .groupBy("forecast_date", level)
        .agg(F.count("*").alias("n_cities"), F.sum("population").alias("people"))
        .withColumn("share", F.try_divide("people", total_population))
    )
