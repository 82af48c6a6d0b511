"""Validate a city list before making any API requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.operators.joins import skew_join
from galewatch.warehouse.constraints import blocking_rules

NAME_RULES = ("no_city", "long_city")


def find_city_list_issues(city_list_df: DataFrame) -> DataFrame:
    """Return one row per city list entry and validation issue.

    `no_city` and `long_city` make the warehouse reject the whole run if the fetch succeeds. Rows
    with `no_coordinates` or `impossible_coordinates` cannot be fetched. Among duplicate names, a
    `repeated_line` (same coordinates) only wastes a request, while a `name_clash` (different
    coordinates) overwrites the earlier city's forecasts.
    """
    coords = F.struct("lat", "lng")
    duplicate_names_df = (
        city_list_df.where("city IS NOT NULL")
        .groupBy("city")
        .agg(
            F.min("src_pos").alias("first_pos"),
            F.min_by(coords, "src_pos").alias("first_place"),
            F.count("*").alias("entries"),
        )
        .where("entries > 1")
    )
    is_duplicate = F.col("src_pos") > F.col("first_pos")
    checks = {
        rule: condition
        for rule, condition in blocking_rules().items()
        if rule in NAME_RULES
    } | {
        "no_coordinates": F.isnull("lat") | F.isnull("lng"),
        "impossible_coordinates": (F.abs("lat") > 90) | (F.abs("lng") > 180),
        "repeated_line": is_duplicate & (coords == F.col("first_place")),
        "name_clash": is_duplicate & (coords != F.col("first_place")),
    }
    issues = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return (
        skew_join(
            city_list_df, duplicate_names_df, ["city"], "left", spread_by=["src_pos"]
        )
        .select("src_pos", "city", F.explode(issues).alias("issue"))
        .withColumn("blocks_load", F.col("issue").isin(*NAME_RULES))
    )
