"""Alerts for city-days whose risk level rises from one run to the next."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from galewatch.forecasts.city_days import CITY_DAY_KEY, filter_valid_city_days
from galewatch.functions.risk import LOW_RISK, risk_level, risk_score, severity_rank
from galewatch.plans.checkpoints import checkpoint
from galewatch.schemas import DATE, DOUBLE, LONG, STRING, schema
from galewatch.sources import files
from galewatch.sources.layer_files import write_parquet
from galewatch.sources.stored_table import StoredTable, collect_distinct_dates
from galewatch.streaming.running import batch_folder, start

RUN_SCORES = schema(run_id=LONG, city=STRING, date=DATE, risk_score=DOUBLE)
ALERTS = schema(
    run_id=LONG,
    city=STRING,
    date=DATE,
    previous_level=STRING,
    risk_level=STRING,
    risk_score=DOUBLE,
)


def compute_run_scores(silver: DataFrame) -> DataFrame:
    """Return the risk score of the last row for each run, city and date."""
    grouped = filter_valid_city_days(silver).groupBy("run_id", *CITY_DAY_KEY)
    return grouped.agg(F.max_by(risk_score(), "seq").alias("risk_score"))


def escalations(scores_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return rows of `scores_df` whose risk level exceeds the preceding run's in either input."""
    window = Window.partitionBy(*CITY_DAY_KEY).orderBy("is_new", "run_id")
    return (
        scores_df.withColumn("is_new", F.lit(True))
        .unionByName(previous_df.withColumn("is_new", F.lit(False)))
        .withColumn("risk_level", risk_level())
        .withColumn("previous_level", F.lag("risk_level").over(window))
        .where("is_new")
        .where(
            severity_rank("risk_level")
            > severity_rank(F.coalesce("previous_level", F.lit(LOW_RISK)))
        )
        .select(*ALERTS.names)
    )


def raise_alerts(
    silver: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append each escalation to `alerts` exactly once, assuming complete runs arrive in order.

    A state table stores the latest score per city-day. A batch's alerts are written before that
    table is updated. A replay skips completed alerts, since the table may hold its own scores.
    """
    state_table = StoredTable(
        silver.sparkSession, folder, "last_scores", RUN_SCORES, "date"
    )
    state_table.create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        output_path = batch_folder(f"{folder}/alerts", batch_id)
        scores_df = checkpoint(compute_run_scores(batch_df))
        previous_df = state_table.read_dates(collect_distinct_dates(scores_df, "date"))
        if not files.is_complete(spark, output_path):
            write_parquet(escalations(scores_df, previous_df), output_path)
            files.mark_complete(spark, output_path)
        state_table.replace(
            scores_df.unionByName(previous_df)
            .groupBy(*CITY_DAY_KEY)
            .agg(
                F.max("run_id").alias("run_id"),
                F.max_by("risk_score", "run_id").alias("risk_score"),
            )
        )

    return start(silver.writeStream.foreachBatch(process_batch), folder, interval)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read all alerts written by `raise_alerts` so far."""
    return spark.read.schema(ALERTS).parquet(f"{folder}/alerts").select(*ALERTS.names)
