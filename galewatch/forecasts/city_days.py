"""Deduplicate silver forecasts for the same city and date.

Deduplication uses aggregations rather than windows, so rows for a frequently refetched city are
reduced map-side instead of all being shuffled to one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galewatch.schemas import MEASURES

CITY_DAY_KEY = ["city", "date"]

# Measures above this magnitude are treated as sentinel values or data errors.
MAX_PLAUSIBLE_MAGNITUDE = 500


def filter_valid_city_days(silver: DataFrame) -> DataFrame:
    """Keep rows with a non-null city and date."""
    return silver.where("city IS NOT NULL AND date IS NOT NULL")


def extraction_order() -> Column:
    """Return a sort key that orders rows by extraction time, regardless of arrival time."""
    return F.struct("extracted_at", "seq")


def newest(df: DataFrame, keys: list[str], *columns: Column | str) -> DataFrame:
    """Return `columns` from the latest row for each combination of `keys`."""
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*columns), extraction_order()).alias("row")
    )
    return latest.select(*keys, "row.*")


def get_latest_by_lead(silver: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `columns` from the latest plausible forecast per city-day and `lead_days`.

    Lead time is the number of days from extraction to forecast date. Lead 0 is the final forecast.
    """
    max_magnitude = F.greatest(*(F.abs(name) for name in MEASURES))
    plausible = filter_valid_city_days(silver).where(
        max_magnitude <= MAX_PLAUSIBLE_MAGNITUDE
    )
    lead_days = F.datediff("date", F.col("extracted_at").cast("date"))
    return newest(
        plausible.withColumn("lead_days", lead_days),
        [*CITY_DAY_KEY, "lead_days"],
        *columns
    )


def with_final_forecast(forecasts: DataFrame, *columns: str) -> DataFrame:
    """Return early forecasts from `get_latest_by_lead` output, with a `final` struct added.

    The struct holds the final forecast's `columns`, or is null if the city-day has no final
    forecast. Each window partition contains only one row per lead day.
    """
    final = F.first(
        F.when(F.col("lead_days") == 0, F.struct(*columns)), ignorenulls=True
    )
    with_final = forecasts.withColumn(
        "final", final.over(Window.partitionBy(*CITY_DAY_KEY))
    )
    return with_final.where("lead_days >= 1")
