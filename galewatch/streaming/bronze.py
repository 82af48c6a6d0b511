"""Streaming jobs that process bronze records from a landing folder."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from galewatch.functions.times import utc_now
from galewatch.layers.cleaning import clean_days, clean_runs
from galewatch.layers.scoring import to_gold
from galewatch.notices import report
from galewatch.plans.checkpoints import checkpoint
from galewatch.plans.execution import run_concurrently, ensure_parallelism
from galewatch.schemas import BRONZE, GOLD, INT, LONG, schema
from galewatch.sources.landing import with_run_ids
from galewatch.sources.layer_files import write_parquet
from galewatch.streaming.running import batch_folder, deduplicate_stream, start
from galewatch.warehouse.load import load_runs
from galewatch.warehouse.store import Warehouse

GOLD_DAYS = schema(schema(record_id=LONG, day_pos=INT, run_id=LONG), GOLD)


def refresh_warehouse(
    bronze: DataFrame,
    warehouse_folder: str,
    folder: str,
    interval: str | None = None,
    clock: Callable[[], datetime] = utc_now,
    on_lost_runs: Callable[[int], object] | None = None,
) -> StreamingQuery:
    """Clean, score and load each incoming run, reporting rejected runs in `folder`.

    Runs in the same micro-batch are merged in one pass, equivalent to loading them sequentially.
    The tables are the only state and loads are idempotent, so a replayed batch changes nothing.
    `on_lost_runs` is called with the number of failed or rejected runs in a batch, if any.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        cleaned = clean_runs(
            ensure_parallelism(batch_df, "record_id"), name_runs=with_run_ids
        )
        report_path = batch_folder(f"{folder}/failed_runs", batch_id)
        n_failed = report(
            cleaned.failed_runs, "Runs with a malformed date or time", report_path
        ).count
        warehouse = Warehouse(batch_df.sparkSession, warehouse_folder)
        rejected_df = load_runs(
            warehouse, to_gold(cleaned.silver), clock()
        ).refused_runs
        if on_lost_runs and (n_dropped := n_failed + rejected_df.count()):
            on_lost_runs(n_dropped)

    return start(bronze.writeStream.foreachBatch(load_batch), folder, interval)


def append_gold(
    bronze: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append scored daily forecasts to `gold`, routing rows without a valid date to `rejects`."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = checkpoint(
            clean_days(with_run_ids(ensure_parallelism(batch_df, "record_id")))
        )
        gold_df = to_gold(daily_df.where("date IS NOT NULL")).select(*GOLD_DAYS.names)
        rejected_df = daily_df.where("date IS NULL").drop("date")
        run_concurrently(
            batch_df.sparkSession,
            lambda: write_parquet(gold_df, batch_folder(f"{folder}/gold", batch_id)),
            lambda: write_parquet(
                rejected_df, batch_folder(f"{folder}/rejects", batch_id)
            ),
        )

    return start(bronze.writeStream.foreachBatch(append_batch), folder, interval)


def read_appended_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Read all gold rows written by `append_gold` so far."""
    return (
        spark.read.schema(GOLD_DAYS).parquet(f"{folder}/gold").select(*GOLD_DAYS.names)
    )


def append_deduplicated(
    bronze: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate on city, extraction time and response, and append the result to `records`.

    The state store holds a 32-byte digest of these three fields instead of the full response.
    """
    dedup_key = F.to_json(F.array("city", "extracted_at", F.sha2("raw_response", 256)))
    deduped_df = deduplicate_stream(
        bronze.withColumn("digest", F.unhex(F.sha2(dedup_key, 256))), "digest"
    )
    writer = deduped_df.select(*BRONZE.names).writeStream.format("parquet")
    return start(writer.option("path", f"{folder}/records"), folder, interval)


def read_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records written by `append_deduplicated` so far."""
    return spark.read.schema(BRONZE).parquet(f"{folder}/records")
