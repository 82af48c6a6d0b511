"""Analytical queries over the silver forecasts in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from galewatch.forecasts import hazards, revisions, verification
from galewatch.sources.tables import Tables


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to each city-day's forecast between consecutive extractions."""
    return revisions.build_revision_history(Tables(spark, data_dir).silver)


def forecast_as_of_eve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city-day's forecast as of noon on the previous day."""
    return revisions.get_risk_as_of(
        Tables(spark, data_dir).silver, days_before=1, hour=12
    )


def hazard_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each city's forecast risk by rain, gusts, wind and temperature."""
    return hazards.sum_points_by_hazard(Tables(spark, data_dir).silver)


def category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest forecasts by temperature, rain and wind category, with all subtotals."""
    return hazards.count_by_categories(Tables(spark, data_dir).silver)


def cut_off_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest forecasts that change risk level when one threshold moves by 10 percent."""
    return hazards.count_level_changes(Tables(spark, data_dir).silver)


def forecast_drift_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of early forecasts against the final forecast, by lead time in days."""
    return verification.compute_errors_by_lead(Tables(spark, data_dir).silver)


def warning_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits, misses and false alarms for early risk warnings."""
    return verification.count_warning_outcomes_by_lead(Tables(spark, data_dir).silver)


def rain_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare early rain probabilities with the frequency of rain in the final forecasts."""
    return verification.compute_rain_calibration(Tables(spark, data_dir).silver)
