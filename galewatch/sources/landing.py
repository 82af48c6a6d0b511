"""Landing folders that producers write to and streaming queries read from.

Each delivery is a subfolder that is staged under a hidden name and then renamed. A stream
therefore sees all files of a run atomically and never reads a partial run.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from galewatch.layers.arrival import derive_run_id
from galewatch.operators.joins import skew_join
from galewatch.schemas import REPLIES, SILVER_RUNS
from galewatch.sources import files
from galewatch.sources.bronze_json import load_bronze
from galewatch.sources.layer_files import write_parquet


def deliver(
    df: DataFrame,
    landing: str,
    name: str,
    write_fn: Callable[[DataFrame, str], object] = write_parquet,
) -> None:
    """Write complete runs with `write_fn` and publish them as a delivery with a unique `name`."""
    staging_path = f"{landing}/_arriving-{uuid.uuid4().hex}"
    write_fn(df, staging_path)
    files.publish_folder(df.sparkSession, staging_path, f"{landing}/{name}")


def stream_bronze(spark: SparkSession, landing: str) -> DataFrame:
    """Stream bronze JSON deliveries, adding `delivery` and `landed_at` to each record."""
    depth = files.qualify_path(spark, landing).count("/") + 2
    path = F.replace("_metadata.file_path", F.lit(":///"), F.lit(":/"))
    return load_bronze(_recursive_stream_reader(spark, landing), landing).select(
        "*",
        F.substring_index(path, "/", depth).alias("delivery"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def with_run_ids(records: DataFrame) -> DataFrame:
    """Fill null `run_id` values in a raw or parsed `stream_bronze` batch. Scans the batch twice.

    A delivery without run IDs is treated as a separate run, ordered by arrival time.
    """
    missing_by_delivery = records.where("run_id IS NULL").groupBy("delivery")
    arrivals_df = missing_by_delivery.agg(F.max("landed_at").alias("landed_at"))
    epoch_seconds = F.unix_seconds("landed_at")
    rank = F.row_number().over(
        Window.partitionBy(epoch_seconds).orderBy("landed_at", "delivery")
    )
    ids_df = arrivals_df.select(
        "delivery", derive_run_id(epoch_seconds, rank).alias("derived_id")
    )
    joined_df = skew_join(
        records, ids_df, ["delivery"], "left", spread_by=["record_id"]
    )
    output_cols = records.drop("delivery", "landed_at").columns
    return joined_df.withColumn("run_id", F.coalesce("run_id", "derived_id")).select(
        *output_cols
    )


def stream_silver(spark: SparkSession, landing: str) -> DataFrame:
    """Stream silver Parquet deliveries, including `seq` and `run_id`."""
    return _recursive_stream_reader(spark, landing).schema(SILVER_RUNS).parquet(landing)


def stream_replies(spark: SparkSession, landing: str) -> DataFrame:
    """Stream Parquet deliveries of logged API responses."""
    return _recursive_stream_reader(spark, landing).schema(REPLIES).parquet(landing)


def _recursive_stream_reader(spark: SparkSession, landing: str) -> DataStreamReader:
    files.require_path(spark, landing, "landing folder")
    return spark.readStream.option("recursiveFileLookup", True)
