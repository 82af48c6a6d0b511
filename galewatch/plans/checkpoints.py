"""Reliable checkpoints for intermediate results that must survive executor loss.

All checkpoints are stored under the shared directory configured in `spark.checkpoint.dir`.
"""

import atexit
import shutil
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder; on a cluster it is an error.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not (configured_dir or is_local_session(spark)):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or create_temp_folder())
    return sc.getCheckpointDir()


def create_temp_folder() -> str:
    """Create a temporary directory that is removed when Python exits. For local sessions only."""
    temp_dir = tempfile.mkdtemp(prefix="galewatch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, preserving its partitioning and order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` as Parquet in shared storage so later passes read only what they need."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with its observed row count and size in bytes."""

    rows: DataFrame
    count: int
    size_bytes: int

    def renamed(self, *names: str) -> "Measured":
        """Return a copy with the columns renamed to `names`."""
        return Measured(self.rows.toDF(*names), self.count, self.size_bytes)


def measure(df: DataFrame) -> Measured:
    """Checkpoint `df`, computing its row count and uncompressed size in the same pass."""
    row_size_sql = " + ".join(
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation,
            F.expr("count(*) AS count"),
            F.expr(f"sum({row_size_sql}) AS size_bytes"),
        )
    )
    metrics = observation.get
    return Measured(checkpointed_df, metrics["count"], metrics["size_bytes"] or 0)


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL for the byte size of `expr`: an 8-byte slot plus any variable-length data."""
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(_byte_size_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type),
            ]
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, ArrayType):
        item_size_sql = _byte_size_sql("item", data_type.elementType)
        return f"16L + coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_size_sql}), 0)"
    if isinstance(data_type, MapType):
        return f"16L + 8L * greatest(size({expr}), 0) + coalesce(length(to_json({expr})), 0)"
    return "8L"
