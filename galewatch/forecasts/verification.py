"""Forecast verification metrics, using the final forecast as a proxy for observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.forecasts.city_days import get_latest_by_lead, with_final_forecast
from galewatch.functions.risk import WARNING_SCORE, risk_score
from galewatch.schemas import SCORED_MEASURES

WET_DAY_MM = 0.1
PROBABILITY_BIN_WIDTH = 10


def _pairs(leads_df: DataFrame, *columns: str) -> DataFrame:
    return with_final_forecast(leads_df, *columns).where("final IS NOT NULL")


def compute_errors_by_lead(silver: DataFrame) -> DataFrame:
    """Compute the bias, MAE and RMSE of each scored measure by lead time."""

    def build_error_metrics(measure: str) -> Column:
        error = F.col(measure) - F.col("final")[measure]
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count("*").alias("n_pairs"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )

    return (
        _pairs(get_latest_by_lead(silver, *SCORED_MEASURES), *SCORED_MEASURES)
        .groupBy("lead_days")
        .agg(F.array(*map(build_error_metrics, SCORED_MEASURES)).alias("summaries"))
        .select("lead_days", F.inline("summaries"))
    )


def count_warning_outcomes_by_lead(silver: DataFrame) -> DataFrame:
    """Count risk warning hits, false alarms, misses and true negatives (`quiet`) by lead time."""
    leads_df = get_latest_by_lead(
        silver, (risk_score() >= WARNING_SCORE).alias("warns")
    )
    early_warning = F.col("warns")
    final_warning = F.col("final.warns")
    return (
        _pairs(leads_df, "warns")
        .groupBy("lead_days")
        .agg(
            F.count_if(early_warning & final_warning).alias("hits"),
            F.count_if(early_warning & ~final_warning).alias("false_alarms"),
            F.count_if(~early_warning & final_warning).alias("misses"),
            F.count_if(~early_warning & ~final_warning).alias("quiet"),
        )
    )


def compute_rain_calibration(silver: DataFrame) -> DataFrame:
    """Compute the percentage of wet days by lead time and forecast rain probability bin."""
    probability = F.col("precipitation_probability_max")
    bin_index = F.least(
        F.floor(probability / PROBABILITY_BIN_WIDTH),
        F.lit(100 // PROBABILITY_BIN_WIDTH - 1),
    )
    is_wet = F.col("final.precipitation_sum") >= WET_DAY_MM
    return (
        _pairs(
            get_latest_by_lead(silver, probability, "precipitation_sum"),
            "precipitation_sum",
        )
        .where(probability.between(0, 100))
        .groupBy(
            "lead_days",
            (bin_index * PROBABILITY_BIN_WIDTH).cast("int").alias("bin_start"),
        )
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(probability).alias("mean_probability"),
            (100 * F.count_if(is_wet) / F.count("*")).alias("wet_percent"),
        )
    )
