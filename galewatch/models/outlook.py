"""A Markov chain of risk levels for each country."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.functions.risk import RISK_LEVELS, severity_rank
from galewatch.reports.history import city_day_window
from galewatch.reports.regions import with_city_attributes


def build_transition_matrices(
    cities: DataFrame, facts: DataFrame, city_list: DataFrame
) -> DataFrame:
    """Build each country's `matrix` of day-to-day transition probabilities between risk levels.

    Rows and columns follow the order of `RISK_LEVELS`. A level with no observed outgoing
    transitions is treated as an absorbing state.
    """
    window = city_day_window()
    transitions = (
        facts.where(F.col("risk_level").isin(RISK_LEVELS))
        .select("city_id", "forecast_date", severity_rank("risk_level").alias("today"))
        .withColumn("tomorrow", F.lead("today").over(window))
        .withColumn("next_date", F.lead("forecast_date").over(window))
        .where(F.datediff("next_date", "forecast_date") == 1)
    )
    ranks = range(1, len(RISK_LEVELS) + 1)

    def estimate_probability(src: int, dst: int) -> Column:
        is_src = F.col("today") == src
        probability = F.try_divide(
            F.count_if(is_src & (F.col("tomorrow") == dst)), F.count_if(is_src)
        )
        return F.coalesce(probability, F.lit(float(src == dst)))

    matrix = F.array(
        *(F.array(*(estimate_probability(src, dst) for dst in ranks)) for src in ranks)
    )
    with_country = transitions.join(with_city_attributes(cities, city_list), "city_id")
    return with_country.groupBy("country").agg(matrix.alias("matrix"))


def forecast_level_probabilities(
    matrices: DataFrame, horizon_days: int = 14
) -> DataFrame:
    """Forecast level probabilities 1 to `horizon_days` days ahead per country and initial level."""

    def apply_transition(probs: Column) -> Column:
        weighted_rows = F.zip_with(
            probs, "matrix", lambda p, row: F.transform(row, lambda q: p * q)
        )
        zeros = F.array_repeat(F.lit(0.0), len(RISK_LEVELS))
        return F.aggregate(
            weighted_rows,
            zeros,
            lambda acc, row: F.zip_with(acc, row, lambda p, q: p + q),
        )

    distributions = F.aggregate(
        F.array_repeat(F.lit(0), horizon_days - 1),
        F.array("first_day").cast("array<array<double>>"),
        lambda acc, _: F.array_append(acc, apply_transition(F.element_at(acc, -1))),
    )
    levels = F.lit(RISK_LEVELS)
    initial_states = F.explode(F.map_from_arrays(levels, "matrix")).alias(
        "from_level", "first_day"
    )
    return (
        matrices.select("*", initial_states)
        .select(
            "country",
            "from_level",
            F.posexplode(distributions).alias("step", "chances"),
        )
        .select(
            "country",
            "from_level",
            (F.col("step") + 1).alias("days_ahead"),
            F.explode(F.map_from_arrays(levels, "chances")).alias(
                "to_level", "probability"
            ),
        )
    )
