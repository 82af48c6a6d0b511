"""Bias correction for early maximum temperature forecasts, learned from past revisions.

The final value is modelled as the early value, plus an offset for its lead time, plus a per-city
drift per lead day. Both are computed from sums, so training is one pass over the history. Drifts
are regularized towards 0, so a city with little history falls back to the global correction.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.forecasts.city_days import (
    CITY_DAY_KEY,
    get_latest_by_lead,
    with_final_forecast,
)
from galewatch.layers.cleaning import FILL_VALUE
from galewatch.plans.checkpoints import checkpoint

MAX_LEAD_DAYS = 6

# Shrinks a city's drift towards 0 about as much as two error-free forecasts three days ahead.
DRIFT_PENALTY = 20.0

# Revisions are clipped to this many degrees so that one outlier cannot distort a city's drift.
MAX_REVISION = 10.0


def build_temperature_examples(silver_df: DataFrame) -> DataFrame:
    """Pair early maximum temperatures with the final value where known, excluding fill values."""
    leads_df = get_latest_by_lead(silver_df, "temperature_max").where(
        F.col("temperature_max") != FILL_VALUE
    )
    early_df = with_final_forecast(leads_df, "temperature_max").where(
        F.col("lead_days") <= MAX_LEAD_DAYS
    )
    return early_df.select(
        *CITY_DAY_KEY,
        "lead_days",
        F.col("temperature_max").alias("raw_temperature"),
        F.col("final.temperature_max").alias("final_temperature"),
    )


@dataclass(frozen=True)
class TemperatureCorrection:
    """Bias model with an offset per lead time (from 1 day up) and a `drift` per `city`."""

    offsets: list[float]
    drifts: DataFrame

    @classmethod
    def fit(
        cls, examples_df: DataFrame, max_revision: float = MAX_REVISION
    ) -> "TemperatureCorrection":
        """Fit the model on the examples that have a final temperature."""
        revision = F.col("final_temperature") - F.col("raw_temperature")
        clipped_revision = F.signum(revision) * F.least(
            F.abs(revision), F.lit(max_revision)
        )
        sums_df = checkpoint(
            examples_df.where(revision.isNotNull())
            .groupBy("city", "lead_days")
            .agg(F.count("*").alias("n"), F.sum(clipped_revision).alias("total"))
        )
        lead = F.col("lead_days")
        n = F.col("n")
        total = F.col("total")

        mean_by_lead = dict(
            sums_df.groupBy(lead).agg(F.sum(total) / F.sum(n)).take(MAX_LEAD_DAYS)
        )
        offsets = [mean_by_lead.get(days, 0.0) for days in range(1, MAX_LEAD_DAYS + 1)]
        residual = total - n * F.element_at(F.lit(offsets), lead)
        drift = F.sum(residual * lead) / (F.sum(n * lead * lead) + DRIFT_PENALTY)
        return cls(offsets, sums_df.groupBy("city").agg(drift.alias("drift")))

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Add `predicted_temperature`, using only the row's city, lead time and raw temperature."""
        lead = F.col("lead_days")
        drift = F.coalesce("drift", F.lit(0.0))
        correction = F.element_at(F.lit(self.offsets), lead) + drift * lead
        predicted = (F.col("raw_temperature") + correction).alias(
            "predicted_temperature"
        )
        return examples_df.join(self.drifts, "city", "left").select(
            *examples_df.columns, predicted
        )
