"""Recompute stored risk scores after the thresholds change."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.functions.risk import RiskThresholds, risk_level, risk_score
from galewatch.functions.times import time_literal
from galewatch.plans.checkpoints import checkpoint
from galewatch.plans.execution import prevent_filter_pushdown
from galewatch.schemas import FACTS
from galewatch.sources.stored_table import StoredTable, collect_distinct_dates


def rescore(
    facts: StoredTable,
    thresholds: RiskThresholds,
    rescored_at: datetime,
    changes_path: str | None = None,
) -> DataFrame:
    """Rescore all facts from their stored measures and return the changes with old and new risk.

    Only date partitions with changes are rewritten, and only changed facts get a new `updated_at`.
    Changes are first saved to the new folder `changes_path`, if given, while the old scores exist.
    """
    facts.create()
    changes = checkpoint(
        _with_new_risk(facts.read(), thresholds)
        .where("changed")
        .select(
            "id",
            "city_id",
            "forecast_date",
            F.col("risk_score").alias("old_score"),
            F.col("risk_level").alias("old_level"),
            "new_score",
            "new_level",
        )
    )
    if changes_path:
        changes.write.parquet(changes_path)
    if dates := collect_distinct_dates(changes, "forecast_date"):
        updated_at = F.when(F.col("changed"), time_literal(rescored_at)).otherwise(
            F.col("updated_at")
        )
        facts.replace(
            _with_new_risk(facts.read_dates(dates), thresholds).withColumns(
                {
                    "risk_score": F.col("new_score"),
                    "risk_level": F.col("new_level"),
                    "updated_at": updated_at,
                }
            )
        )
    return changes


def _with_new_risk(facts: DataFrame, thresholds: RiskThresholds) -> DataFrame:
    score = risk_score(thresholds, temperature="temp_max").cast(
        FACTS["risk_score"].dataType
    )
    return (
        facts.withColumn("new_score", prevent_filter_pushdown(score))
        .withColumn("new_level", risk_level("new_score"))
        .withColumn(
            "changed", ~F.expr("risk_score <=> new_score AND risk_level <=> new_level")
        )
    )
