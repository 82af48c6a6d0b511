"""Preview the effects of loading pending silver rows without writing anything."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.forecasts.city_days import (
    CITY_DAY_KEY,
    extraction_order,
    filter_valid_city_days,
)
from galewatch.functions.risk import risk_level, risk_score
from galewatch.layers.arrival import arrival_order
from galewatch.schemas import FACTS
from galewatch.sources.stored_table import filter_to_matching_dates
from galewatch.warehouse.star import with_city_names


def _get_affected_facts(
    silver: DataFrame, cities: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return facts with their city names, reading only the dates present in `silver`."""
    affected = with_city_names(
        filter_to_matching_dates(facts, "forecast_date", silver, "date"), cities
    )
    return affected.withColumnsRenamed({"city_name": "city", "forecast_date": "date"})


def preview_changes(
    silver: DataFrame, cities: DataFrame, facts: DataFrame
) -> DataFrame:
    """Classify each pending city-day as an insert or update, with its old and new risk."""
    pending = (
        filter_valid_city_days(silver)
        .groupBy(*CITY_DAY_KEY)
        .agg(F.max_by(risk_score(), arrival_order(silver)).alias("score"))
        .withColumn("new_level", risk_level("score"))
    )
    is_existing = F.col("id").isNotNull()
    return pending.join(
        _get_affected_facts(silver, cities, facts), CITY_DAY_KEY, "left"
    ).select(
        *CITY_DAY_KEY,
        F.when(is_existing, "update").otherwise("insert").alias("action"),
        F.col("id").alias("fact_id"),
        F.col("risk_score").alias("old_score"),
        F.col("risk_level").alias("old_level"),
        F.col("score").cast(FACTS["risk_score"].dataType).alias("new_score"),
        "new_level",
        (is_existing & ~F.col("risk_level").eqNullSafe(F.col("new_level"))).alias(
            "level_changed"
        ),
    )


def find_late_overwrites(silver: DataFrame) -> DataFrame:
    """Return city-days whose last row to arrive is older than their latest extraction."""
    aliases = {
        "seq": "seq",
        "extracted_at": "extracted_at",
        "temperature_max": "temperature",
    }
    aggregated = (
        filter_valid_city_days(silver)
        .groupBy(*CITY_DAY_KEY)
        .agg(
            F.max_by(F.struct(*aliases), arrival_order(silver)).alias("last"),
            F.max_by(F.struct(*aliases), extraction_order()).alias("newest"),
        )
    )
    return aggregated.where("last.extracted_at < newest.extracted_at").select(
        *CITY_DAY_KEY,
        *(
            F.col(struct_name)[column].alias(f"{struct_name}_{alias}")
            for struct_name in ("last", "newest")
            for column, alias in aliases.items()
        ),
    )


def find_stale_probabilities(
    silver: DataFrame, cities: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return city-days where a load would retain a rain probability other than the last received."""
    probability = F.col("precipitation_probability_max")
    pending = (
        filter_valid_city_days(silver)
        .where(probability.between(0, 100))
        .groupBy(*CITY_DAY_KEY)
        .agg(
            F.min_by(probability, arrival_order(silver))
            .cast("int")
            .alias("first_probability"),
            F.max_by(probability, arrival_order(silver))
            .cast("int")
            .alias("last_probability"),
        )
    )
    is_existing = F.col("id").isNotNull()
    retained_probability = F.when(is_existing, probability).otherwise(
        F.col("first_probability")
    )
    return (
        pending.join(_get_affected_facts(silver, cities, facts), CITY_DAY_KEY, "left")
        .where(~retained_probability.eqNullSafe(F.col("last_probability")))
        .select(
            *CITY_DAY_KEY,
            F.when(is_existing, "warehouse").otherwise("first_row").alias("kept_from"),
            retained_probability.alias("kept_probability"),
            "last_probability",
            (F.col("last_probability").cast("long") - retained_probability).alias(
                "difference"
            ),
        )
    )
