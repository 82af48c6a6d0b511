"""Dashboard KPIs and the risk alert."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.functions.labels import format_alert, format_with_unit
from galewatch.functions.risk import is_at_risk


def riskiest() -> Column:
    """Aggregate to the highest-scoring forecast, ignoring null scores.

    Ties are broken by earliest date, then by city name.
    """
    score = F.col("risk_score")
    forecast = F.struct("city_name", "forecast_date", score, "risk_level")
    sort_key = F.struct(-score, "forecast_date", "city_name")
    return F.min_by(forecast, F.when(score.isNotNull(), sort_key))


def compute_kpis(forecasts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute all KPIs in one pass over filtered forecasts, optionally grouped by `group_cols`.

    Empty input produces no rows. Finding the riskiest forecast needs a sort, so a hash aggregation
    first collapses each city's days of equal risk to the earliest, which wins the tie-break.
    """
    partial_aggs = forecasts.groupBy(
        *group_cols, "city_name", "risk_score", "risk_level"
    ).agg(
        F.min("forecast_date").alias("forecast_date"),
        F.max("temp_max").alias("temp_max"),
        F.max("precipitation_sum").alias("precipitation_sum"),
        F.count_if(is_at_risk()).alias("at_risk_periods"),
    )
    kpis = partial_aggs.groupBy(*group_cols).agg(
        F.count_distinct("city_name").alias("n_cities"),
        F.max("temp_max").alias("max_temperature"),
        F.max("precipitation_sum").alias("max_precipitation"),
        F.sum("at_risk_periods").alias("at_risk_periods"),
        riskiest().alias("riskiest"),
    )
    return kpis if group_cols else kpis.where("n_cities > 0")


def format_kpis(kpis: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Format KPIs for display on the dashboard."""
    return kpis.select(
        *group_cols,
        "n_cities",
        format_with_unit(F.col("max_temperature"), "°C").alias("temp_label"),
        format_with_unit(F.col("max_precipitation"), "mm").alias("precipitation_label"),
        "at_risk_periods",
        F.col("riskiest.city_name").alias("riskiest_city"),
        format_alert(F.col("riskiest")).alias("alert"),
    )
