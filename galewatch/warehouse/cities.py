"""Upsert incoming cities into the city dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.layers.arrival import position_in_run
from galewatch.operators.keys import assign_ids
from galewatch.operators.ordering import add_group_window_columns
from galewatch.schemas import CITIES, MAX_CITY_NAME_LENGTH

COORDINATES = ("lat", "lng")


def stored_coordinates() -> list[Column]:
    """Return `lat` and `lng` cast to the dimension's column types, which rounds them."""
    return [F.col(name).cast(CITIES[name].dataType).alias(name) for name in COORDINATES]


def distinct_city_locations(gold: DataFrame) -> DataFrame:
    """Return each city's distinct coordinate pairs, numbered per city in first-seen order."""
    locations = gold.groupBy("city", *COORDINATES).agg(
        F.min("seq").alias("first_seq"), F.count("*").alias("n_rows")
    )
    return add_group_window_columns(locations, ["city"], "first_seq").select(
        "first_seq",
        "city",
        *COORDINATES,
        "n_rows",
        F.col("group_size").alias("n_places"),
        F.col("number").alias("place_no"),
    )


def filter_valid_cities(gold: DataFrame) -> DataFrame:
    """Keep rows whose city name and coordinates fit the dimension, ignoring other columns."""
    valid_rows = gold.where(F.length("city").between(1, MAX_CITY_NAME_LENGTH))
    for name in COORDINATES:
        cast_value = F.col(name).try_cast(CITIES[name].dataType)
        valid_rows = valid_rows.where(F.col(name).isNull() | cast_value.isNotNull())
    return valid_rows


def get_latest_locations(gold: DataFrame) -> DataFrame:
    """Return each city's last distinct location in its latest run as `place`.

    Locations are ordered by first appearance, so a run with P, Q and P again resolves to Q.
    """
    run_locations = gold.groupBy("city", "run_id", *COORDINATES).agg(
        F.min(position_in_run(gold)).alias("first_seen")
    )
    location = F.struct(*stored_coordinates())
    return run_locations.groupBy(F.col("city").alias("city_name")).agg(
        F.max_by(location, F.struct("run_id", "first_seen")).alias("place")
    )


def merge_cities(cities: DataFrame, gold: DataFrame, max_used_id: int = 0) -> DataFrame:
    """Return the dimension merged with `gold`, adding `old_city_id`, `action` and `changed`.

    New cities get new ids. Existing ones keep their id and take incoming coordinates, even nulls.
    """
    is_incoming = F.col("place").isNotNull()
    is_existing = F.col("city_id").isNotNull()
    merged = cities.join(get_latest_locations(gold), "city_name", "full").select(
        "city_name",
        "city_id",
        F.col("city_id").alias("old_city_id"),
        *(
            F.when(is_incoming, F.col("place")[name]).otherwise(F.col(name)).alias(name)
            for name in COORDINATES
        ),
        F.when(~is_existing, "inserted")
        .when(is_incoming, "updated")
        .otherwise("kept")
        .alias("action"),
        (
            is_incoming
            & ~(is_existing & F.col("place").eqNullSafe(F.struct(*COORDINATES)))
        ).alias("changed"),
    )
    last_id = cities.select(F.greatest(F.max("city_id"), F.lit(max_used_id))).scalar()
    return assign_ids(merged, ["city_name"], "city_id", last_id)
