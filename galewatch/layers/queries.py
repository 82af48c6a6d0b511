"""Queries that return the output of each cleaning and scoring step for a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.functions.responses import VALUE_LISTS, parse_response
from galewatch.layers import cleaning, scoring
from galewatch.schemas import MEASURES, SCORED_MEASURES
from galewatch.sources.tables import Tables


def daily_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze record's eight daily arrays with string elements."""
    daily = parse_response(F.col("raw_response"), VALUE_LISTS, "string")["daily"]
    records_df = Tables(spark, data_dir).bronze_to_parse.withColumn("daily", daily)
    return records_df.select(
        "record_id", "city", "lat", "lng", "extracted_at", "daily.*"
    )


def flattened_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per bronze record and day, with all silver columns and nulls unfilled."""
    return cleaning.flatten_days(Tables(spark, data_dir).bronze_to_parse)


def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily row's parsed date and extraction time, or the raw string if malformed."""
    daily_df = cleaning.flatten_days(
        Tables(spark, data_dir).bronze_to_parse, columns=()
    )
    return daily_df.drop("city", "latitude", "longtitude")


def coerced_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six numeric measures per bronze record and day, with invalid values as null."""
    daily_df = cleaning.flatten_days(Tables(spark, data_dir).bronze_to_parse, MEASURES)
    return daily_df.select("record_id", "day_pos", *MEASURES)


def filled_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six measures per bronze record and day, with missing values filled."""
    return cleaning.fill_gaps(coerced_measures(spark, data_dir))


def daily_flatten_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unfilled daily rows with a null count, to distinguish missing measures from zeros."""
    daily_df = flattened_days(spark, data_dir)
    n_missing = sum(F.isnull(name).cast("int") for name in MEASURES).alias("n_missing")
    return daily_df.select(
        "record_id", "day_pos", "city", "date", *MEASURES, "weather_code", n_missing
    )


def renamed_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver rows with gold column names."""
    return scoring.with_gold_names(Tables(spark, data_dir).silver)


def _select_gold_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return scoring.to_gold(Tables(spark, data_dir).silver).select(
        "seq", "city", "date", *columns
    )


def temperature_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum temperature and its category for each silver row."""
    return _select_gold_columns(spark, data_dir, "temperature_max", "temp_category")


def precipitation_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precipitation and its category for each silver row."""
    return _select_gold_columns(spark, data_dir, "precipitation_sum", "precip_category")


def wind_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wind speed and its category for each silver row."""
    return _select_gold_columns(spark, data_dir, "wind_speed_max", "wind_category")


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk score and its four input measures for each silver row."""
    return _select_gold_columns(spark, data_dir, *SCORED_MEASURES, "risk_score")


def risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk score and level for each silver row."""
    return _select_gold_columns(spark, data_dir, "risk_score", "risk_level")
