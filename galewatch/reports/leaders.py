"""Daily top-N cities by risk score, with day-over-day ranks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galewatch.operators.joins import skew_join
from galewatch.plans.checkpoints import checkpoint
from galewatch.warehouse.star import with_city_names


def rank_daily_top_cities(
    cities: DataFrame, facts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` riskiest cities per date, with their overall rank on the previous day.

    A full ranking would sort each date in a single task. Instead, the top N are selected before
    the shuffle, and the previous rank is computed by counting the cities ranked at or above each.
    """
    scored = with_city_names(facts.where("risk_score IS NOT NULL"), cities)
    date_window = Window.partitionBy("forecast_date").orderBy(
        F.desc("risk_score"), "city_name"
    )
    top_cities = checkpoint(
        scored.select(
            "city_id",
            "forecast_date",
            F.row_number().over(date_window).alias("position"),
            "city_name",
            "risk_score",
            "risk_level",
        ).where(F.col("position") <= top_n)
    )

    previous_keys = top_cities.selectExpr(
        "city_id",
        "date_sub(forecast_date, 1) AS forecast_date",
        "position",
        "city_name AS leader",
    )
    previous_scores = skew_join(
        facts, previous_keys, ["city_id", "forecast_date"], spread_by=["id"]
    ).selectExpr("forecast_date", "position", "leader", "risk_score AS mark")
    previous_ranks = (
        skew_join(scored, previous_scores, ["forecast_date"], spread_by=["city_id"])
        .where("risk_score > mark OR (risk_score = mark AND city_name <= leader)")
        .groupBy(F.date_add("forecast_date", 1).alias("forecast_date"), "position")
        .agg(F.count("*").alias("previous_position"))
    )
    return top_cities.drop("city_id").join(
        previous_ranks, ["forecast_date", "position"], "left"
    )
