"""Read-only checks and previews of the warehouse and pending rows in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.layers.scoring import to_gold
from galewatch.sources.tables import Tables
from galewatch.warehouse import audit, cities, constraints, previews, star
from galewatch.warehouse.facts import STORED_NAMES, to_stored_column
from galewatch.warehouse.store import Warehouse


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts with their city names, dropping facts with no matching city."""
    tables = Tables(spark, data_dir)
    return star.with_city_names(tables.facts, tables.cities)


def located_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query each fact's risk and city coordinates through the warehouse's SQL interface."""
    return Warehouse(spark, data_dir).sql("""
        SELECT city_name, lat, lng, forecast_date, risk_score, risk_level
        FROM fact_weather_forecasts JOIN dim_cities USING (city_id)
        """)


def city_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending rows whose city is already in the dimension, with its `city_id`."""
    tables = Tables(spark, data_dir)
    matched = star.with_city_ids(tables.silver, tables.cities, spread_by=["seq"])
    return matched.select("seq", "city", "date", "city_id")


def warehouse_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid pending rows with the warehouse's column names and types."""
    gold = to_gold(Tables(spark, data_dir).silver).where(
        ~constraints.violates_constraints()
    )
    return gold.select(
        "seq",
        F.col("city").alias("city_name"),
        *cities.stored_coordinates(),
        F.col("date").alias("forecast_date"),
        *(to_stored_column(name, F.col(name)) for name in STORED_NAMES),
    )


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct city locations in the pending rows, with a location count per city."""
    return cities.distinct_city_locations(to_gold(Tables(spark, data_dir).silver))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pending row and violated warehouse constraint."""
    tables = Tables(spark, data_dir)
    return constraints.find_violations(to_gold(tables.silver), tables.cities)


def forecast_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that the pending rows would insert or update, with old and new risk."""
    tables = Tables(spark, data_dir)
    return previews.preview_changes(tables.silver, tables.cities, tables.facts)


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city-days where late-arriving data would overwrite a newer forecast."""
    return previews.find_late_overwrites(Tables(spark, data_dir).silver)


def stale_probability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city-days whose stored rain probability would differ from the last one received."""
    tables = Tables(spark, data_dir)
    return previews.find_stale_probabilities(tables.silver, tables.cities, tables.facts)


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows with key violations, missing values or inconsistent values."""
    tables = Tables(spark, data_dir)
    return audit.audit_integrity(tables.cities, tables.facts)
