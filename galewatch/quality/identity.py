"""Detect duplicate cities and track changes to city coordinates."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galewatch.operators.joins import skew_join
from galewatch.plans.checkpoints import checkpoint


def normalize_name(name: Column) -> Column:
    """Case-fold and trim `name`, strip its accents, and map dotless i to i.

    Spark has neither Unicode decomposition nor full case folding, so those steps use a pandas UDF.
    """

    @F.pandas_udf("string")
    def casefold_nfd(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFD").str.casefold()

    return F.trim(
        F.translate(F.regexp_replace(casefold_nfd(name), r"\p{M}", ""), "ı", "i")
    )


def find_name_variants(cities_df: DataFrame) -> DataFrame:
    """Return the cities that share a normalized name, with each group's lowest id and size."""
    normalized_df = checkpoint(
        cities_df.select(
            "city_id", "city_name", normalize_name(F.col("city_name")).alias("folded")
        )
    )
    duplicates_df = (
        normalized_df.groupBy("folded")
        .agg(F.min("city_id").alias("group_city_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    return skew_join(
        normalized_df, duplicates_df, ["folded"], spread_by=["city_id"]
    ).drop("folded")


def build_coordinate_history(bronze_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of city coordinates, each version valid until the next begins.

    Records are first deduplicated by city and run, so refetches do not inflate window partitions.
    """
    deduplicated_df = (
        bronze_df.where("city IS NOT NULL")
        .groupBy("city", "run_id")
        .agg(*(F.max_by(name, "record_id").alias(name) for name in ("lat", "lng")))
    )
    city_window = Window.partitionBy("city").orderBy("run_id")
    coords = F.struct("lat", "lng")
    versions_df = (
        deduplicated_df.withColumn(
            "moved", ~coords.eqNullSafe(F.lag(coords).over(city_window))
        )
        .withColumn("version", F.count_if("moved").over(city_window).cast("int"))
        .groupBy("city", "version", "lat", "lng")
        .agg(F.min("run_id").alias("from_run_id"), F.count("*").alias("n_runs"))
    )
    to_run_id = F.lead("from_run_id").over(
        Window.partitionBy("city").orderBy("version")
    )
    return versions_df.select(
        "city",
        "version",
        "lat",
        "lng",
        "from_run_id",
        to_run_id.alias("to_run_id"),
        "n_runs",
    )
