"""Display formatting for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert message template and the placeholder for a null risk level.
ALERT_FORMAT = "Ville : %s | Date : %s | Score : %s | Niveau : %s"
NO_LEVEL = "None"


def format_one_decimal(number: Column) -> Column:
    """Format `number` with one decimal place and no thousands separator, preserving nulls."""
    return F.call_function("format_number", number.cast("double"), F.lit("0.0"))


def format_with_unit(number: Column, unit: str) -> Column:
    """Format `number` with its unit, e.g. `42.5 °C`, preserving nulls."""
    return F.concat(format_one_decimal(number), F.lit(f" {unit}"))


def format_alert(forecast: Column) -> Column:
    """Format an alert from a struct of city_name, forecast_date, risk_score and risk_level."""
    message = F.format_string(
        ALERT_FORMAT,
        forecast["city_name"],
        forecast["forecast_date"].cast("string"),
        format_one_decimal(forecast["risk_score"]),
        F.coalesce(forecast["risk_level"], F.lit(NO_LEVEL)),
    )
    return F.when(forecast.isNotNull(), message)
