import itertools
import math

from galewatch.functions.risk import RiskThresholds
from galewatch.layers.scoring import to_gold
from galewatch.schemas import GOLD, SCORED_MEASURES
from tests import rows

FINE = "temperature bien"
WARM = "temperature moderee"
HOT = "temperature eleve"
LIGHT = "faibles pluies"
STEADY = "pluie moderee"
HEAVY = "fortes pluies"
CALM = "Calme"
BREEZY = "Vent modéré"
VIOLENT = "Vent violent"

# Each case pairs (temperature, rain, wind, gusts) with the expected categories, score and level.
CASES = [
    ((20, 0, 0, 0), (FINE, LIGHT, CALM, 0, "faible")),
    ((0, 0, 0, 0), (FINE, LIGHT, CALM, 15, "faible")),
    ((1.9, 4.9, 29.9, 44.9), (FINE, LIGHT, CALM, 15, "faible")),
    ((2, 5, 30, 45), (FINE, STEADY, BREEZY, 22.5, "faible")),
    ((30, 9.9, 0, 69.9), (WARM, STEADY, CALM, 15, "faible")),
    ((34.9, 10, 49.9, 0), (WARM, STEADY, BREEZY, 27.5, "faible")),
    ((29.9, 10, 0, 45), (FINE, STEADY, CALM, 35, "modere")),
    ((35, 25, 0, 0), (WARM, HEAVY, CALM, 47.5, "modere")),
    ((20, 24.9, 0, 70), (FINE, STEADY, CALM, 50, "eleve")),
    ((40, 0, 50, 0), (HOT, LIGHT, VIOLENT, 15, "faible")),
    ((40.1, 0, 50.1, 0), (HOT, LIGHT, VIOLENT, 30, "faible")),
    ((39.9, 25, 50.1, 45), (WARM, HEAVY, VIOLENT, 77.5, "eleve")),
    ((40.1, 10, 50.1, 70), (HOT, STEADY, VIOLENT, 80, "critique")),
    ((40.1, 25, 50.1, 70), (HOT, HEAVY, VIOLENT, 100, "critique")),
    ((20, 24.96, 0, 0), (FINE, STEADY, CALM, 20, "faible")),
    ((math.nan,) * 4, (FINE, LIGHT, CALM, 0, "faible")),
    ((None,) * 4, (FINE, LIGHT, CALM, 0, "faible")),
    ((math.inf,) * 4, (HOT, HEAVY, VIOLENT, 100, "critique")),
]


def make_weather_df(spark, measurements):
    return rows.silver(
        spark, *(dict(zip(SCORED_MEASURES, values)) for values in measurements)
    )


def test_categories_and_scores_at_threshold_boundaries(spark):
    gold_df = to_gold(make_weather_df(spark, [measures for measures, _ in CASES]))
    assert gold_df.columns == ["seq", "run_id", *GOLD.names]
    assert rows.values(gold_df, *GOLD.names[-5:], by="seq") == [
        expected for _, expected in CASES
    ]


def test_risk_score_has_27_distinct_values_from_0_to_100(spark):
    combinations = itertools.product(
        (20, 36, 41), (0, 10, 25), (0, 30, 51), (0, 45, 70)
    )
    scores = set(
        rows.values(to_gold(make_weather_df(spark, combinations)), "risk_score")
    )
    assert (len(scores), min(scores), max(scores)) == (27, 0, 100)


def test_custom_thresholds_change_score_but_not_category(spark):
    gold_df = to_gold(
        make_weather_df(spark, [(4, 3, 0, 0)]),
        RiskThresholds(moderate_rain=3, severe_cold=5),
    )
    assert rows.values(gold_df, "precip_category", "risk_score") == [(LIGHT, 35)]
