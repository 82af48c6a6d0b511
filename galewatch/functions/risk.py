"""Weather categories, risk scores and risk levels.

Categories are descriptive, while the score drives warnings. Their thresholds differ on purpose:
exactly 40 °C is the top category but only moderate risk. Labels stay in French because they
are persisted values.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CategoryScale:
    """Labeled bins in ascending order: `lowest`, then one label per inclusive lower bound."""

    lowest: str
    bounds: dict[str, float]

    @property
    def labels(self) -> list[str]:
        return [self.lowest, *self.bounds]

    def label(self, value: Column | str) -> Column:
        """Return the label for `value`. Null and NaN map to `lowest`."""
        number = _nan_to_null(value)
        cases = [(number >= bound, label) for label, bound in self.bounds.items()]
        return _build_case_when(cases[::-1], self.lowest)


# Category and level labels with their inclusive lower bounds (°C, mm, km/h, points).
TEMPERATURE_SCALE = CategoryScale(
    "temperature bien", {"temperature moderee": 30, "temperature eleve": 40}
)
PRECIPITATION_SCALE = CategoryScale(
    "faibles pluies", {"pluie moderee": 5, "fortes pluies": 25}
)
WIND_SCALE = CategoryScale("Calme", {"Vent modéré": 30, "Vent violent": 50})
RISK_SCALE = CategoryScale("faible", {"modere": 35, "eleve": 50, "critique": 80})

RISK_LEVELS = RISK_SCALE.labels
LOW_RISK = RISK_SCALE.lowest
WARNING_SCORE = RISK_SCALE.bounds["modere"]

# Points per severe hazard. Moderate hazards score half, and the total never exceeds 100.
SEVERE_POINTS = {"rain": 40.0, "gust": 30.0, "wind": 15.0, "temperature": 15.0}


@dataclass(frozen=True)
class RiskThresholds:
    """Moderate and severe thresholds for each hazard.

    Thresholds are inclusive, except for `severe_wind`, `severe_heat` and `severe_cold`.
    Both heat and cold are evaluated against the daily maximum temperature.
    """

    moderate_rain: float = 10
    severe_rain: float = 25
    moderate_gust: float = 45
    severe_gust: float = 70
    moderate_wind: float = 30
    severe_wind: float = 50
    moderate_heat: float = 35
    severe_heat: float = 40
    severe_cold: float = 2


DEFAULT_RISK_THRESHOLDS = RiskThresholds()


def hazard_points(
    thresholds: RiskThresholds = DEFAULT_RISK_THRESHOLDS,
    temperature: Column | str = "temperature_max",
) -> dict[str, Column]:
    """Return each hazard's contribution to the risk score. Null and NaN contribute 0."""
    rain, gust, wind, temp = map(
        _nan_to_null,
        ("precipitation_sum", "wind_gusts_max", "wind_speed_max", temperature),
    )
    is_extreme_temp = (temp > thresholds.severe_heat) | (temp < thresholds.severe_cold)
    severity_conditions = {
        "rain": (rain >= thresholds.severe_rain, rain >= thresholds.moderate_rain),
        "gust": (gust >= thresholds.severe_gust, gust >= thresholds.moderate_gust),
        "wind": (wind > thresholds.severe_wind, wind >= thresholds.moderate_wind),
        "temperature": (is_extreme_temp, temp >= thresholds.moderate_heat),
    }
    return {
        hazard: _build_case_when(
            list(zip(severity_conditions[hazard], (points, points / 2))), 0.0
        )
        for hazard, points in SEVERE_POINTS.items()
    }


def risk_score(
    thresholds: RiskThresholds = DEFAULT_RISK_THRESHOLDS,
    temperature: Column | str = "temperature_max",
) -> Column:
    """Sum the hazard points into a risk score from 0 to 100."""
    return reduce(add, hazard_points(thresholds, temperature).values())


def risk_level(score: Column | str = "risk_score") -> Column:
    """Map a risk score to its level."""
    return RISK_SCALE.label(score)


def severity_rank(level: Column | str) -> Column:
    """Return a risk level's rank, starting at 1 for the lowest, or 0 for an unknown label."""
    return F.array_position(F.lit(RISK_LEVELS), _to_column(level))


def is_at_risk(level_col: str = "risk_level") -> Column:
    """Check whether the stored level differs from the lowest. A null level counts as at risk."""
    return ~F.col(level_col).eqNullSafe(LOW_RISK)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _nan_to_null(value: Column | str) -> Column:
    """Convert NaN to null, because Spark treats NaN as greater than any threshold."""
    return F.nanvl(_to_column(value).cast("double"), F.lit(None))


def _build_case_when(cases: list[tuple[Column, object]], default: object) -> Column:
    case_expr = reduce(lambda acc, case: acc.when(*case), cases[1:], F.when(*cases[0]))
    return case_expr.otherwise(default)
