"""Forecast revision history and point-in-time queries per city-day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.forecasts.city_days import (
    CITY_DAY_KEY,
    extraction_order,
    filter_valid_city_days,
)
from galewatch.functions.risk import risk_level, risk_score
from galewatch.functions.times import at_hour
from galewatch.operators.ordering import add_group_window_columns

TRACKED_CHANGES = {
    "temperature_change": "temperature_max",
    "precipitation_change": "precipitation_sum",
    "gust_change": "wind_gusts_max",
}


def build_revision_history(silver: DataFrame) -> DataFrame:
    """Return each city-day revision with its validity interval and deltas from the previous one."""
    tracked_cols = list(TRACKED_CHANGES.values())
    extractions = (
        filter_valid_city_days(silver)
        .groupBy(*CITY_DAY_KEY, "extracted_at")
        .agg(
            F.max("seq").alias("seq"),
            *(F.max_by(name, "seq").alias(name) for name in tracked_cols),
        )
    )
    return add_group_window_columns(
        extractions, CITY_DAY_KEY, "extracted_at", tracked_cols
    ).select(
        *CITY_DAY_KEY,
        F.col("number").alias("revision_no"),
        "seq",
        F.col("extracted_at").alias("valid_from"),
        F.col("next.extracted_at").alias("valid_to"),
        *(
            (F.col(name) - F.col("previous")[name]).alias(delta_name)
            for delta_name, name in TRACKED_CHANGES.items()
        ),
    )


def get_risk_as_of(silver: DataFrame, days_before: int, hour: int) -> DataFrame:
    """Return each city-day's risk as of `hour` o'clock, `days_before` days before its date.

    The forecast columns are null if nothing had been extracted by then. The cutoff depends only on
    the row itself, so an aggregation is enough and no as-of join is needed.
    """
    within_cutoff = F.col("extracted_at") <= at_hour(
        F.date_sub("date", days_before), F.lit(hour)
    )
    forecast = F.struct("seq", "extracted_at", risk_score().alias("risk_score"))
    as_of_df = (
        filter_valid_city_days(silver)
        .groupBy(*CITY_DAY_KEY)
        .agg(
            F.max_by(forecast, F.when(within_cutoff, extraction_order())).alias("known")
        )
    )
    level = F.when(F.col("known").isNotNull(), risk_level("known.risk_score"))
    return as_of_df.select(*CITY_DAY_KEY, "known.*", level.alias("risk_level"))
