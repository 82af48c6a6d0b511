"""Predict the probability that a city-day ends up at risk, given an early forecast.

Forecasts are grouped into a fixed number of buckets by lead time, by score, and by the scores that
slightly weaker or stronger rain and wind would give, which separate forecasts near a threshold from
those well clear of it. A bucket's probability is its observed at-risk rate, smoothed towards that
of its parent bucket when it has few examples. Training is a single count aggregation, and the
model size is bounded regardless of the amount of history.
"""

from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.forecasts.city_days import (
    CITY_DAY_KEY,
    get_latest_by_lead,
    with_final_forecast,
)
from galewatch.functions.risk import (
    DEFAULT_RISK_THRESHOLDS,
    WARNING_SCORE,
    RiskThresholds,
    risk_score,
)
from galewatch.models.temperature import MAX_LEAD_DAYS
from galewatch.plans.checkpoints import checkpoint
from galewatch.schemas import SCORED_MEASURES

# Ordered from the coarsest grouping to the finest.
FEATURE_SETS = (
    ["score"],
    ["score", "score_if_weaker", "score_if_stronger"],
    ["score", "score_if_weaker", "score_if_stronger", "lead_days"],
)
TYPICAL_ERROR_FACTOR = 1.25
PRIOR_WEIGHT = 20


def _scale_thresholds(factor: float) -> RiskThresholds:
    """Return the default thresholds with those for rain and wind multiplied by `factor`."""
    defaults = DEFAULT_RISK_THRESHOLDS
    return replace(
        RiskThresholds(*(threshold * factor for threshold in astuple(defaults))),
        moderate_heat=defaults.moderate_heat,
        severe_heat=defaults.severe_heat,
        severe_cold=defaults.severe_cold,
    )


def build_risk_examples(silver_df: DataFrame) -> DataFrame:
    """Build features for each early forecast, with the `final_at_risk` label where it is known."""
    scored_df = get_latest_by_lead(silver_df, *SCORED_MEASURES).withColumn(
        "score", risk_score()
    )
    early_df = with_final_forecast(scored_df, "score").where(
        F.col("lead_days") <= MAX_LEAD_DAYS
    )
    return early_df.select(
        *CITY_DAY_KEY,
        "lead_days",
        (F.col("final.score") >= WARNING_SCORE).alias("final_at_risk"),
        "score",
        risk_score(_scale_thresholds(TYPICAL_ERROR_FACTOR)).alias("score_if_weaker"),
        risk_score(_scale_thresholds(1 / TYPICAL_ERROR_FACTOR)).alias(
            "score_if_stronger"
        ),
    )


@dataclass(frozen=True)
class RiskDayModel:
    """Counts of labelled (`seen`) and positive (`at_risk`) examples per finest-grained bucket.

    With 27 possible scores and six lead times, that is under 120,000 rows and safe to broadcast.
    """

    tallies: DataFrame

    @classmethod
    def fit(cls, examples_df: DataFrame) -> "RiskDayModel":
        """Fit the model on the labelled examples."""
        counts_df = examples_df.groupBy(*FEATURE_SETS[-1]).agg(
            F.count("final_at_risk").alias("seen"),
            F.count_if("final_at_risk").alias("at_risk"),
        )
        return cls(checkpoint(counts_df))

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Add a `probability` column, falling back to score / 100 when there is no history."""
        result_df = examples_df.withColumn("probability", F.col("score") / 100)
        n_seen, n_at_risk = (F.coalesce(name, F.lit(0)) for name in ("seen", "at_risk"))
        smoothed = (n_at_risk + PRIOR_WEIGHT * F.col("probability")) / (
            n_seen + PRIOR_WEIGHT
        )
        for feature_cols in FEATURE_SETS:
            counts_df = self.tallies.groupBy(*feature_cols).agg(
                F.sum("seen").alias("seen"), F.sum("at_risk").alias("at_risk")
            )
            result_df = result_df.join(F.broadcast(counts_df), feature_cols, "left")
            result_df = result_df.select(
                *examples_df.columns, smoothed.alias("probability")
            )
        return result_df
