"""Approximate aggregations using mergeable sketches, whose size is independent of row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.schemas import SCORED_MEASURES

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KiB.
CITY_SKETCH_BITS = 14

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# The count error is at most about 3.5 / MAX_TRACKED_CITIES of the run's record count.
MAX_TRACKED_CITIES = 2048


def daily_city_sketches(facts: DataFrame) -> DataFrame:
    """Compute the fact count and an HLL sketch of city IDs per date and risk level."""
    return (
        facts.where("city_id IS NOT NULL AND risk_level IS NOT NULL")
        .groupBy("forecast_date", "risk_level")
        .agg(
            F.count("*").alias("n_periods"),
            F.hll_sketch_agg("city_id", CITY_SKETCH_BITS).alias("cities"),
        )
    )


def estimate_cities_by_period(sketches: DataFrame) -> DataFrame:
    """Count facts and estimate distinct cities per risk level at day, week and month grain."""
    day = F.col("forecast_date")
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
    }
    periods = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "risk_level")
        .agg(
            F.sum("n_periods").alias("n_periods"),
            F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("n_cities"),
        )
    )


def daily_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = (5, 50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of each scored measure per date, ignoring NaN."""

    def summarize_measure(measure: str) -> Column:
        value = F.nanvl(measure, F.lit(None))
        estimates = F.percentile_approx(
            value, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(value).alias("n_values"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )

    return (
        silver.where("date IS NOT NULL")
        .groupBy("date")
        .agg(F.array(*map(summarize_measure, SCORED_MEASURES)).alias("summaries"))
        .select("date", F.inline("summaries"))
        .select("*", F.explode("estimates").alias("pct", "estimate"))
        .select("date", "measure", "pct", "n_values", "estimate")
    )


def find_most_fetched_cities(bronze: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find the cities whose estimated share of a run's records is at least `min_share`.

    With the default, the sketch's error bound ensures that a city with a 2% share is included and
    one with under 1% is excluded.
    """
    candidates = F.call_function(
        "approx_top_k",
        F.col("city"),
        F.lit(int(2 / min_share)),
        F.lit(MAX_TRACKED_CITIES),
    )
    return (
        bronze.where("city IS NOT NULL")
        .groupBy("run_id")
        .agg(F.count("*").alias("run_records"), candidates.alias("candidates"))
        .select(
            "run_id", "run_records", F.inline("candidates").alias("city", "est_records")
        )
        .where(F.col("est_records") >= min_share * F.col("run_records"))
        .select("run_id", "city", "run_records", "est_records")
    )
