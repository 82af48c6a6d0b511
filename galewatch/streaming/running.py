"""Shared helpers for building and starting streaming queries.

Every job takes a streaming DataFrame and one `folder`, which holds its outputs and its checkpoint.
Restarting with the same folder resumes from the checkpoint. Without an `interval`, a job processes
the available data and stops; with one, such as "5 minutes", it keeps running.

No job sets a watermark, because data may arrive any number of days late and must still be counted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from galewatch.plans.checkpoints import checkpoint
from galewatch.plans.execution import get_bucket_count


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints its progress and state under `folder`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_update_stream(
    totals: DataFrame,
    write_batch: Callable[[DataFrame], object],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming aggregation that passes each micro-batch's updated rows to `write_batch`.

    The rows are running totals rather than increments, so rewriting them after a crash is safe.
    """
    writer = totals.writeStream.outputMode("update")
    return start(
        writer.foreachBatch(lambda df, _: write_batch(checkpoint(df))), folder, interval
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each `key`. The deduplication state never expires.

    Spark does not drop duplicates before shuffling them to the state store, so a salted first pass
    keeps a hot key from overloading one task. The salt does not affect which keys are emitted.
    """
    salt = F.spark_partition_id() % get_bucket_count(stream.sparkSession)
    partially_deduplicated = stream.withColumn("_salt", salt).dropDuplicates(
        [key, "_salt"]
    )
    return partially_deduplicated.drop("_salt").dropDuplicates([key])


def batch_folder(output_dir: str, batch_id: int) -> str:
    """Return a micro-batch's output path. A replayed batch overwrites only its own rows."""
    return f"{output_dir}/batch={batch_id}"
