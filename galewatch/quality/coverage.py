"""Completeness checks for ingestion runs and the warehouse, as failed fetches are not recorded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.operators.absences import find_absences
from galewatch.operators.neighbours import nearest
from galewatch.plans.checkpoints import checkpoint
from galewatch.reports.history import city_day_window
from galewatch.reports.spatial import with_positions
from galewatch.warehouse.star import with_city_names


def find_missing_cities(city_list_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Return the listed cities missing from each run, with their consecutive missed run count."""
    missing_df = find_absences(
        members=city_list_df.select("city").dropna(),
        occasions=bronze_df.select("run_id"),
        seen=bronze_df.select("city", "run_id"),
    )
    return missing_df.selectExpr(
        "run_id", "city", "last_seen AS last_seen_run_id", "missed_in_a_row"
    )


def find_date_gaps(cities_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return the missing date ranges between consecutive fact rows for each city."""
    gaps_df = facts_df.select(
        "city_id",
        F.date_add(F.lag("forecast_date").over(city_day_window()), 1).alias(
            "gap_start"
        ),
        F.date_sub("forecast_date", 1).alias("gap_end"),
    ).where("gap_start <= gap_end")
    n_days = (F.datediff("gap_end", "gap_start") + 1).alias("n_days")
    return with_city_names(gaps_df, cities_df).select(
        "city_name", "gap_start", "gap_end", n_days
    )


def compute_freshness(
    cities_df: DataFrame, facts_df: DataFrame, city_list_df: DataFrame
) -> DataFrame:
    """Return each city's latest date and load time, lag behind the freshest, and `listed` flag."""
    city_stats_df = facts_df.groupBy("city_id").agg(
        F.count("*").alias("n_facts"),
        F.max("forecast_date").alias("last_date"),
        F.max("updated_at").alias("last_update"),
    )
    listed_df = city_list_df.selectExpr(
        "city AS city_name", "true AS listed"
    ).distinct()
    freshness_df = checkpoint(
        cities_df.select("city_id", "city_name")
        .join(city_stats_df, "city_id", "left")
        .join(listed_df, "city_name", "left")
        .fillna({"n_facts": 0, "listed": False})
    )
    days_behind = F.datediff(
        freshness_df.select(F.max("last_date")).scalar(), "last_date"
    )
    return freshness_df.select(
        "city_name",
        "n_facts",
        "last_date",
        "last_update",
        days_behind.alias("days_behind"),
        "listed",
    )


def estimate_missing_temperatures(
    cities_df: DataFrame,
    facts_df: DataFrame,
    n_neighbours: int = 3,
    radius_km: float = 50,
) -> DataFrame:
    """Impute each city's missing maximum temperatures on stored dates from its nearest neighbours.

    Uses inverse distance weighting, with distances floored at one kilometre.
    """
    observed_df = facts_df.where("temp_max IS NOT NULL")
    missing_df = checkpoint(
        find_absences(
            members=cities_df.select("city_id"),
            occasions=facts_df.select("forecast_date"),
            seen=observed_df.select("city_id", "forecast_date"),
        ).select("city_id", "forecast_date")
    )
    neighbours_df = nearest(
        with_positions(missing_df, cities_df).withColumnRenamed("city_id", "seeker_id"),
        with_positions(observed_df, cities_df).selectExpr(
            "forecast_date",
            "city_id AS target_id",
            "position",
            "double(temp_max) AS temp_max",
        ),
        within=["forecast_date"],
        count=n_neighbours,
        radius_km=radius_km,
    )
    weight = 1 / F.greatest("distance_km", F.lit(1.0))
    estimates_df = neighbours_df.groupBy(
        F.col("seeker_id").alias("city_id"), "forecast_date"
    ).agg(
        F.count("*").cast("int").alias("n_donors"),
        (F.sum(weight * F.col("temp_max")) / F.sum(weight)).alias("temp_estimate"),
    )
    return missing_df.join(estimates_df, ["city_id", "forecast_date"], "left").fillna(
        {"n_donors": 0}
    )
