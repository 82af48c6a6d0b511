"""Silver-to-gold scoring as a single projection that stays within whole-stage codegen."""

from pyspark.sql import Column, DataFrame

from galewatch.functions import risk

GOLD_COLUMN_RENAMES = {"latitude": "lat", "longtitude": "lng"}


def with_gold_names(silver: DataFrame) -> DataFrame:
    """Rename the silver coordinate columns to `lat` and `lng`."""
    return silver.withColumnsRenamed(GOLD_COLUMN_RENAMES)


def build_category_columns() -> dict[str, Column]:
    """Return the three weather category expressions, keyed by output column name."""
    return {
        "temp_category": risk.TEMPERATURE_SCALE.label("temperature_max"),
        "precip_category": risk.PRECIPITATION_SCALE.label("precipitation_sum"),
        "wind_category": risk.WIND_SCALE.label("wind_speed_max"),
    }


def with_risk(
    df: DataFrame, thresholds: risk.RiskThresholds = risk.DEFAULT_RISK_THRESHOLDS
) -> DataFrame:
    """Add `risk_score` and `risk_level`, computed from the unrounded measures."""
    scored_df = df.withColumn("risk_score", risk.risk_score(thresholds))
    return scored_df.withColumn("risk_level", risk.risk_level())


def to_gold(
    silver: DataFrame, thresholds: risk.RiskThresholds = risk.DEFAULT_RISK_THRESHOLDS
) -> DataFrame:
    """Convert silver rows to gold, adding weather categories, risk score and risk level."""
    return with_risk(
        with_gold_names(silver).withColumns(build_category_columns()), thresholds
    )
