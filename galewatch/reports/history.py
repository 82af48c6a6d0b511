"""Per-city time series reports.

A city has at most one fact per date, so every window partition is bounded by the number of dates.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from galewatch.functions.risk import RISK_LEVELS, is_at_risk
from galewatch.warehouse.star import with_city_names


def city_day_window() -> WindowSpec:
    """Return a per-city window ordered by epoch day, so range frames are in calendar days."""
    return Window.partitionBy("city_id").orderBy(F.unix_date("forecast_date"))


def find_risk_spells(cities: DataFrame, facts: DataFrame) -> DataFrame:
    """Find each city's streaks of consecutive at-risk days, with their peak score and date."""
    # Gaps and islands: the date minus the row number is constant across consecutive dates.
    island_key = F.date_sub("forecast_date", F.dense_rank().over(city_day_window()))
    peak_order = F.when(
        F.col("risk_score").isNotNull(), F.struct(-F.col("risk_score"), "forecast_date")
    )
    spells = (
        facts.where(is_at_risk())
        .withColumn("anchor", island_key)
        .groupBy("city_id", "anchor")
        .agg(
            F.min("forecast_date").alias("start_date"),
            F.max("forecast_date").alias("end_date"),
            F.count("*").cast("int").alias("n_days"),
            F.max("risk_score").alias("peak_score"),
            F.min_by("forecast_date", peak_order).alias("peak_date"),
        )
    )
    return with_city_names(spells, cities).select(
        "city_name", "start_date", "end_date", "n_days", "peak_score", "peak_date"
    )


def compute_rolling_rainfall(cities: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute rolling rainfall over the 3 and 7 calendar days ending on each fact's date."""
    window_3d = city_day_window().rangeBetween(-2, 0)
    window_7d = city_day_window().rangeBetween(-6, 0)
    rain = F.col("precipitation_sum")
    rolling_sums = facts.select(
        "city_id",
        "forecast_date",
        F.sum(rain).over(window_3d).cast("decimal(7,1)").alias("rain_3d"),
        F.sum(rain).over(window_7d).cast("decimal(7,1)").alias("rain_7d"),
        F.count(rain).over(window_7d).cast("int").alias("n_days_7d"),
    )
    return with_city_names(rolling_sums, cities).select(
        "city_name", *rolling_sums.columns[1:]
    )


def find_temperature_anomalies(
    cities: DataFrame,
    facts: DataFrame,
    lookback_days: int = 30,
    min_samples: int = 10,
    z_threshold: int = 3,
) -> DataFrame:
    """Find facts whose `temp_max` is over `z_threshold` standard deviations from the baseline mean.

    The baseline is the city's preceding `lookback_days` days. The comparison uses integer tenths
    of a degree to avoid floating-point error at the threshold.
    """
    tenths = F.col("tenths")

    def sum_over_baseline(value: Column) -> Column:
        """Subtract two cumulative sums: O(1) per row, versus O(lookback_days) for a sliding frame."""
        sum_through_baseline, sum_before_baseline = (
            F.sum(value).over(
                city_day_window().rangeBetween(Window.unboundedPreceding, end)
            )
            for end in (-1, -lookback_days - 1)
        )
        return sum_through_baseline - F.coalesce(sum_before_baseline, F.lit(0))

    baseline_stats = (
        facts.where("temp_max IS NOT NULL")
        .withColumn("tenths", (F.col("temp_max") * 10).cast("long"))
        .withColumns(
            {
                "n": sum_over_baseline(F.lit(1)),
                "total": sum_over_baseline(tenths),
                "squares": sum_over_baseline(tenths * tenths),
            }
        )
    )
    n, total = F.col("n"), F.col("total")
    scaled_diff = n * tenths - total
    scaled_var = n * (n * F.col("squares") - total * total)
    anomalies = baseline_stats.where(
        (n >= min_samples)
        & (scaled_var > 0)
        & (scaled_diff * scaled_diff * (n - 1) > z_threshold**2 * scaled_var)
    )
    return with_city_names(anomalies, cities).select(
        "city_name",
        "forecast_date",
        "temp_max",
        n.cast("int").alias("n_baseline"),
        (scaled_diff / F.sqrt(scaled_var / (n - 1))).alias("z_score"),
    )


def count_days_by_level(cities: DataFrame, facts: DataFrame) -> DataFrame:
    """Count days at each risk level per city and month, plus `unrated` and `missing` days."""
    level = F.col("risk_level")
    month = F.col("month_start")
    counts = {
        **{name: F.count_if(level == name) for name in RISK_LEVELS},
        "unrated": F.count("*") - F.count_if(level.isin(RISK_LEVELS)),
        "missing": F.dayofmonth(F.last_day(month)) - F.count("*"),
    }
    monthly_counts = (
        facts.withColumn("month_start", F.trunc("forecast_date", "month"))
        .groupBy("city_id", month)
        .agg(*(count.cast("int").alias(name) for name, count in counts.items()))
    )
    return with_city_names(monthly_counts, cities).select("city_name", month, *counts)
