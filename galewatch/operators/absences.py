"""Detect missing records without a cross join of all expected combinations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galewatch.operators.joins import skew_join
from galewatch.operators.ordering import add_row_numbers
from galewatch.plans.checkpoints import measure


def find_absences(
    members: DataFrame, occasions: DataFrame, seen: DataFrame
) -> DataFrame:
    """Return the occasions, such as runs or dates, for which each member is missing from `seen`.

    `members` and `occasions` have one column each and `seen` has both; all may contain duplicates.
    The result adds `last_seen`, the member's latest earlier occasion, and `missed_in_a_row`. Rows
    are generated from the gaps between observations, so cost scales with input and output size.
    """
    (member_col,), (occasion_col,) = members.columns, occasions.columns
    numbered = measure(add_row_numbers(occasions.distinct(), [occasion_col], "_turn"))
    observed_df = skew_join(
        seen.distinct(), numbered, [occasion_col], spread_by=[member_col]
    )
    sentinel_df = members.distinct().withColumn(
        "_turn", F.lit(numbered.count + 1).cast("long")
    )

    member_window = Window.partitionBy(member_col)
    gaps_df = (
        observed_df.unionByName(sentinel_df, allowMissingColumns=True)
        .select(
            member_col,
            F.lag(occasion_col).over(member_window.orderBy("_turn")).alias("last_seen"),
            F.lag("_turn", default=0)
            .over(member_window.orderBy("_turn"))
            .alias("_after"),
            F.col("_turn").alias("_until"),
            (F.max("_turn").over(member_window) > numbered.count).alias("_is_member"),
        )
        .where("_is_member AND _until > _after + 1")
    )
    missing_df = gaps_df.withColumn(
        "_turn", F.expr("explode(sequence(_after + 1, _until - 1))")
    )
    return skew_join(missing_df, numbered, ["_turn"], spread_by=[member_col]).select(
        member_col,
        occasion_col,
        "last_seen",
        F.expr("int(_turn - _after)").alias("missed_in_a_row"),
    )
