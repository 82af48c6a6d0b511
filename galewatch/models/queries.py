"""Queries that train and apply models on a data directory.

Predictive models are trained only on dates before `holdout_from` and applied to the holdout
period, so their predictions can be evaluated against unseen outcomes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.forecasts.city_days import CITY_DAY_KEY
from galewatch.models import climate, outlook
from galewatch.models.risk_days import RiskDayModel, build_risk_examples
from galewatch.models.temperature import (
    TemperatureCorrection,
    build_temperature_examples,
)
from galewatch.models.weather_codes import WeatherCodeModel
from galewatch.sources.tables import Tables


def _split(silver: DataFrame, holdout_from: date) -> tuple[DataFrame, DataFrame]:
    return silver.where(F.col("date") < holdout_from), silver.where(
        F.col("date") >= holdout_from
    )


def temperature_correction(
    spark: SparkSession, data_dir: str, holdout_from: date = date(2024, 6, 11)
) -> DataFrame:
    """Correct early maximum temperature forecasts with a model trained on past revisions."""
    train_df, holdout_df = _split(Tables(spark, data_dir).silver, holdout_from)
    model = TemperatureCorrection.fit(build_temperature_examples(train_df))
    return model.predict(build_temperature_examples(holdout_df))


def risk_day_probability(
    spark: SparkSession, data_dir: str, holdout_from: date = date(2024, 6, 11)
) -> DataFrame:
    """Predict the probability that each early forecast's city-day is ultimately at risk."""
    train_df, holdout_df = _split(Tables(spark, data_dir).silver, holdout_from)
    predictions = RiskDayModel.fit(build_risk_examples(train_df)).predict(
        build_risk_examples(holdout_df)
    )
    return predictions.select(
        *CITY_DAY_KEY, "lead_days", "final_at_risk", "probability"
    )


def weather_code_imputation(
    spark: SparkSession, data_dir: str, holdout_from: date = date(2024, 6, 13)
) -> DataFrame:
    """Predict weather codes for rows with a null code (`imputed`) and holdout rows (`test`)."""
    silver = Tables(spark, data_dir).silver
    is_missing = F.col("weather_code").isNull()
    date_col = F.col("date")
    model = WeatherCodeModel.fit(silver.where(date_col < holdout_from))
    role = F.when(is_missing, "imputed").otherwise("test").alias("role")
    predictions = model.predict(silver.where(is_missing | (date_col >= holdout_from)))
    return predictions.select("seq", role, "weather_code", "predicted_code")


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cities into five climate types."""
    tables = Tables(spark, data_dir)
    return climate.cluster_climates(climate.city_climates(tables.cities, tables.facts))


def risk_level_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the probability of each risk level up to two weeks ahead, by country."""
    tables = Tables(spark, data_dir)
    matrices = outlook.build_transition_matrices(
        tables.cities, tables.facts, tables.city_list
    )
    return outlook.forecast_level_probabilities(matrices)
