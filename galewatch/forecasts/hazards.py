"""Hazard analyses of the latest forecasts."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.forecasts.city_days import CITY_DAY_KEY, newest, filter_valid_city_days
from galewatch.functions.risk import (
    DEFAULT_RISK_THRESHOLDS,
    RiskThresholds,
    hazard_points,
    risk_level,
    risk_score,
    severity_rank,
)
from galewatch.layers.scoring import build_category_columns
from galewatch.schemas import SCORED_MEASURES


def sum_points_by_hazard(silver: DataFrame) -> DataFrame:
    """Sum each city's risk points by hazard and derive `main_hazard`, taking the first on ties."""
    points = hazard_points()
    totals = (
        newest(filter_valid_city_days(silver), CITY_DAY_KEY, *SCORED_MEASURES)
        .groupBy("city")
        .agg(
            F.count("*").alias("n_days"),
            *(F.sum(expr).alias(f"{hazard}_points") for hazard, expr in points.items()),
        )
    )
    hazard_totals = F.array(F.lit(0.0), *(f"{hazard}_points" for hazard in points))
    max_index = F.array_position(hazard_totals, F.array_max(hazard_totals)).cast("int")
    return totals.withColumn(
        "main_hazard", F.element_at(F.lit(["none", *points]), max_index)
    )


def count_level_changes(
    silver: DataFrame, factors: Sequence[float] = (0.9, 1.1)
) -> DataFrame:
    """Count city-days whose risk level rises or falls as each threshold is scaled by each factor.

    The few variants are evaluated map-side for each city-day, so only their counts are shuffled.
    """
    default_thresholds = asdict(DEFAULT_RISK_THRESHOLDS)
    variants = (
        F.struct(
            F.lit(name).alias("cut_off"),
            F.lit(round(value * factor, 6)).alias("moved_to"),
        )
        for name, value in default_thresholds.items()
        for factor in factors
    )
    adjusted_thresholds = {
        name: F.when(F.col("cut_off") == name, F.col("moved_to")).otherwise(value)
        for name, value in default_thresholds.items()
    }
    level_delta = severity_rank(risk_level("new_score")) - severity_rank(risk_level())
    return (
        newest(filter_valid_city_days(silver), CITY_DAY_KEY, *SCORED_MEASURES)
        .withColumn("risk_score", risk_score())
        .select("*", F.inline(F.array(*variants)))
        .withColumn("new_score", risk_score(RiskThresholds(**adjusted_thresholds)))
        .groupBy("cut_off", "moved_to")
        .agg(
            F.count_if(level_delta > 0).alias("n_raised"),
            F.count_if(level_delta < 0).alias("n_lowered"),
        )
    )


def count_by_categories(silver: DataFrame) -> DataFrame:
    """Count city-days and cities for every category combination, labelling subtotals `all`.

    Pre-aggregate by city so the cube expands the counts rather than every city-day row.
    """
    category_cols = build_category_columns()
    city_counts = (
        newest(filter_valid_city_days(silver), CITY_DAY_KEY, *SCORED_MEASURES)
        .withColumns(category_cols)
        .groupBy("city", *category_cols)
        .count()
    )
    return (
        city_counts.cube(*category_cols)
        .agg(
            F.sum("count").alias("n_city_days"),
            F.count_distinct("city").alias("n_cities"),
        )
        .fillna("all", list(category_cols))
    )
