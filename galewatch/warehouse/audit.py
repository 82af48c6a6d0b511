"""Audit the stored star schema against integrity constraints that a database would enforce."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.functions.risk import risk_level
from galewatch.schemas import MAX_CITY_NAME_LENGTH, MEASURES
from galewatch.warehouse.facts import FACT_KEY, STORED_NAMES


def _value_rules() -> dict[str, Column]:
    expected_level = F.when(F.col("risk_score").isNotNull(), risk_level())
    return {
        "null_measure": reduce(
            or_, (F.isnull(STORED_NAMES[name]) for name in MEASURES)
        ),
        "min_above_max": F.col("temp_min") > F.col("temp_max"),
        "level_mismatch": ~(F.col("risk_level") == expected_level).eqNullSafe(True),
    }


def _sum_or_zero(column: Column | str, condition: Column | None = None) -> Column:
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(
        F.sum(column if condition is None else F.when(condition, column)), F.lit(0)
    )


def audit_integrity(cities: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the number of violating rows and checked rows for each of the nine integrity rules.

    Each table is scanned once. Facts are aggregated by key and then by city before the join with
    the dimension, so even a heavily duplicated key does not cause skew.
    """
    value_rules = _value_rules()
    counts_by_key = facts.groupBy(*FACT_KEY).agg(
        F.count("*").alias("n_facts"),
        *(F.count_if(violated).alias(rule) for rule, violated in value_rules.items()),
    )
    has_city_id = F.col("city_id").isNotNull()
    in_dimension = F.col("listed").isNotNull()
    counts_by_city = counts_by_key.groupBy("city_id").agg(
        _sum_or_zero("n_facts", has_city_id & (F.col("n_facts") > 1)).alias(
            "duplicate_key"
        ),
        *(_sum_or_zero(name).alias(name) for name in ("n_facts", *value_rules)),
    )
    city_rules = {
        "duplicate_name": F.when(F.count("city_name") > 1, F.count("city_name")),
        "long_name": F.count_if(F.length("city_name") > MAX_CITY_NAME_LENGTH),
        "city_without_facts": F.count_if(F.col("n_facts").isNull()),
    }
    fact_rules = {
        "duplicate_key": _sum_or_zero("duplicate_key"),
        "null_city_id": _sum_or_zero("n_facts", ~has_city_id),
        "orphan_fact": _sum_or_zero("n_facts", has_city_id & ~in_dimension),
        **{rule: _sum_or_zero(rule) for rule in value_rules},
    }
    row_counts = {
        "n_cities": F.count_if(in_dimension),
        "n_facts": _sum_or_zero("n_facts"),
    }
    metrics = row_counts | city_rules | fact_rules
    totals = (
        counts_by_city.join(cities.withColumn("listed", F.lit(True)), "city_id", "full")
        .groupBy("city_name")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .agg(*(_sum_or_zero(name).alias(name) for name in metrics))
    )
    n_checked = F.when(F.col("rule").isin(*city_rules), F.col("n_cities")).otherwise(
        F.col("n_facts")
    )
    return totals.unpivot(
        ["n_cities", "n_facts"], [*city_rules, *fact_rules], "rule", "n_violations"
    ).select("rule", "n_violations", n_checked.alias("n_checked"))
