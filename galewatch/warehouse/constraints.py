"""Constraints that gold rows must satisfy to be loaded. Parquet does not enforce them."""

from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from galewatch.operators.joins import skew_join
from galewatch.schemas import CITIES, FACTS, MAX_CITY_NAME_LENGTH, MEASURES
from galewatch.warehouse.facts import STORED_NAMES

INT_LIMIT = 2**31


def _overflows(name: str, target_type: DataType) -> Column:
    """Check whether a double is NaN, infinite or out of range after rounding or truncation."""
    value = F.col(name)
    if isinstance(target_type, DecimalType):
        limit = (Decimal(10) ** target_type.precision - Decimal("0.5")).scaleb(
            -target_type.scale
        )
        return F.abs(value) >= float(limit)
    return (value >= INT_LIMIT) | (value <= -INT_LIMIT - 1)


def blocking_rules() -> dict[str, Column]:
    """Return the violation predicate for each blocking rule. Null means no violation."""
    target_types = {name: FACTS[STORED_NAMES[name]].dataType for name in MEASURES}
    target_types |= {name: CITIES[name].dataType for name in ("lat", "lng")}
    return {
        "no_city": F.col("city").isNull() | (F.col("city") == ""),
        "long_city": F.length("city") > MAX_CITY_NAME_LENGTH,
        "no_date": F.col("date").isNull(),
        "no_code": F.col("weather_code").isNull(),
        "no_measure": reduce(or_, map(F.isnull, MEASURES)),
        "out_of_range": reduce(
            or_, (_overflows(*column) for column in target_types.items())
        ),
    }


def violates_constraints() -> Column:
    """Check whether a row violates any blocking rule."""
    return reduce(or_, blocking_rules().values()).eqNullSafe(True)


def find_invalid_rows(gold: DataFrame) -> DataFrame:
    """Return rows that violate a blocking rule, listing the violated rules in `reasons`."""
    return _filter_violating_rows(gold, blocking_rules())


def find_violations(gold: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one row per pending row and violated rule.

    Also reports `repeated_key` (a city and date seen earlier in the same run) and `unknown_city`.
    A load resolves both, so they are not `blocking`. One pass over the keys finds violations of
    these two rules, and one pass over the rows then evaluates every rule.
    """
    join_key = F.struct("run_id", "city", "date").alias("key")
    known_cities = cities.select(
        F.col("city_name").alias("city"), F.lit(True).alias("known")
    ).distinct()
    violating_keys = (
        gold.where("city IS NOT NULL")
        .groupBy("run_id", "city", "date")
        .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .join(known_cities, "city", "left")
        .where("known IS NULL OR first_seq < last_seq")
        .select(join_key, "first_seq", F.isnull("known").alias("unknown_city"))
    )
    blocking = blocking_rules()
    flags = gold.select(
        "seq", join_key, *(violated.alias(rule) for rule, violated in blocking.items())
    )
    flags = skew_join(
        flags, violating_keys, ["key"], "left", spread_by=["seq"]
    ).withColumn(
        "repeated_key", F.isnotnull("key.date") & (F.col("seq") > F.col("first_seq"))
    )
    rules = {rule: F.col(rule) for rule in (*blocking, "repeated_key", "unknown_city")}
    return (
        _filter_violating_rows(flags, rules)
        .select("seq", F.explode_outer("reasons").alias("rule"), "key.run_id")
        .withColumn("blocking", F.col("rule").isin(*blocking))
    )


def _filter_violating_rows(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    reasons = F.array_compact(
        F.array(*(F.when(violated, rule) for rule, violated in rules.items()))
    )
    return df.where(reduce(or_, rules.values())).withColumn("reasons", reasons)
