"""Joins with the city dimension. It grows with the data, so broadcasting requires a size check."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.operators.joins import skew_join


def with_city_names(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Add `city_name` by joining on `city_id`, dropping facts with no matching city.

    Spark broadcasts the dimension while its files are small and shuffles otherwise. A city has one
    fact per date, so the join key is not skewed.
    """
    return facts.join(cities.select("city_id", "city_name"), "city_id")


def with_city_ids(
    df: DataFrame, cities: DataFrame, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Add `city_id` to incoming rows by exact match on `city`, dropping unknown cities.

    Pass `spread_by` to handle skew if the rows are not yet deduplicated by city and date.
    """
    city_ids = cities.select("city_id", F.col("city_name").alias("city"))
    return (
        skew_join(df, city_ids, ["city"], spread_by=spread_by)
        if spread_by
        else df.join(city_ids, "city")
    )
