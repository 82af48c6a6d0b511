"""Upsert incoming forecasts into the fact table.

Upserting row by row leaves each city-day with the values of its last row, except in insert-only
columns. Any number of runs can therefore be deduplicated in one aggregation and merged in one
pass. The aggregation also reduces frequently refetched cities before the shuffle.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.functions.times import time_literal
from galewatch.layers.arrival import arrival_order
from galewatch.operators.keys import assign_ids
from galewatch.schemas import FACTS

FACT_KEY = ["city_id", "forecast_date"]

# Maps gold column names to fact table column names.
STORED_NAMES = {
    "temperature_max": "temp_max",
    "temperature_min": "temp_min",
    "precipitation_sum": "precipitation_sum",
    "precipitation_probability_max": "precipitation_probability_max",
    "wind_speed_max": "wind_speed_max",
    "wind_gusts_max": "wind_gusts_max",
    "weather_code": "weather_code",
    "risk_score": "risk_score",
    "risk_level": "risk_level",
}
FACT_VALUES = tuple(STORED_NAMES.values())

# Fact columns that keep the first value loaded for a city-day and ignore later updates.
INSERT_ONLY_COLUMNS = ("precipitation_probability_max",)


def to_stored_column(name: str, value: Column) -> Column:
    """Rename and cast a gold value to the fact schema, rounding decimals and truncating integers."""
    return value.cast(FACTS[STORED_NAMES[name]].dataType).alias(STORED_NAMES[name])


def deduplicate_forecasts(
    gold: DataFrame, insert_only: Sequence[str] = INSERT_ONLY_COLUMNS
) -> DataFrame:
    """Return one row of fact values per `city` and `forecast_date`; `n_merged` counts input rows."""
    strategies = {
        name: "first" if stored_name in insert_only else "last"
        for name, stored_name in STORED_NAMES.items()
    }

    def pack_values(strategy: str) -> Column:
        return F.struct(
            *(name for name in STORED_NAMES if strategies[name] == strategy)
        )

    aggregated = gold.groupBy("city", F.col("date").alias("forecast_date")).agg(
        F.min_by(pack_values("first"), arrival_order(gold)).alias("first"),
        F.max_by(pack_values("last"), arrival_order(gold)).alias("last"),
        F.count("*").alias("n_merged"),
    )
    return aggregated.select(
        "city",
        "forecast_date",
        *(
            to_stored_column(name, F.col(strategy)[name])
            for name, strategy in strategies.items()
        ),
        "n_merged",
    )


def merge_facts(
    existing: DataFrame,
    incoming: DataFrame,
    loaded_at: datetime,
    last_id: int,
    insert_only: Sequence[str] = INSERT_ONLY_COLUMNS,
) -> DataFrame:
    """Return the result of upserting the `incoming` forecasts into the `existing` facts.

    New ids are above `last_id`. Inserted and updated facts have `updated_at` set to `loaded_at`.
    """
    forecast = F.struct(
        *FACT_VALUES, time_literal(loaded_at).alias("updated_at")
    ).alias("new")
    facts_with_city = existing.dropna(subset="city_id")
    joined = facts_with_city.join(
        incoming.select(*FACT_KEY, forecast), FACT_KEY, "full"
    )

    def merge_column(name: str) -> Column:
        use_incoming = F.isnull("id") if name in insert_only else F.isnotnull("new")
        return F.when(use_incoming, F.col("new")[name]).otherwise(F.col(name))

    facts = joined.withColumns(
        {name: merge_column(name) for name in (*FACT_VALUES, "updated_at")}
    )
    facts_with_ids = assign_ids(facts.select(*FACTS.names), FACT_KEY, "id", last_id)
    # Facts with a null city_id bypass the join: they never match and would skew it onto one task.
    return facts_with_ids.union(existing.where("city_id IS NULL"))
