"""Compact an unpartitioned, fragmented or partly partitioned fact folder to few files per date."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from galewatch.schemas import FACTS
from galewatch.sources import files

TARGET_FILE_BYTES = 256 * 2**20

# Approximate size of one fact row in Parquet.
_BYTES_PER_FACT = 16
_PARTITION_COLUMN = "forecast_date"


@dataclass(frozen=True)
class CompactionResult:
    """Data file and row counts before and after compaction."""

    files_before: int
    rows_before: int
    files_after: int
    rows_after: int


def compact_facts(
    spark: SparkSession, source: str, target: str, file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Copy all facts from `source` to the new folder `target`, partitioned by date.

    `source` may contain top-level files, date partitions or both. It is left unchanged for the
    caller to delete. Raises RuntimeError if the copy's row count or checksum does not match.
    """
    files.require_path(spark, source, "fact folder")
    source_df = _read_all_facts(spark, source)
    writer = source_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
        _PARTITION_COLUMN
    )
    writer.option("maxRecordsPerFile", max(file_bytes // _BYTES_PER_FACT, 1)).parquet(
        target
    )
    target_df = _read_all_facts(spark, target)
    before = _compute_fingerprint(source_df)
    after = _compute_fingerprint(target_df)
    if before != after:
        raise RuntimeError(f"{target} does not hold the facts of {source}")
    return CompactionResult(
        len(source_df.inputFiles()),
        before.rows,
        len(target_df.inputFiles()),
        after.rows,
    )


def _read_all_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read all facts, including top-level files that Spark skips when date partitions exist."""
    names = files.list_visible_names(spark, folder)
    partitions = [name for name in names if name.startswith(f"{_PARTITION_COLUMN}=")]
    if len(partitions) in (0, len(names)):
        return spark.read.schema(FACTS).parquet(folder).select(*FACTS.names)
    scans = (
        spark.read.schema(FACTS)
        .option("basePath", folder)
        .parquet(f"{folder}/{_PARTITION_COLUMN}=*"),
        spark.read.schema(FACTS).parquet(
            *(f"{folder}/{name}" for name in set(names) - set(partitions))
        ),
    )
    return reduce(DataFrame.unionByName, scans).select(*FACTS.names)


def _compute_fingerprint(facts: DataFrame) -> Row:
    checksum = F.sum(F.xxhash64(*FACTS.names).cast("decimal(38,0)"))
    return facts.agg(F.count("*").alias("rows"), checksum).first()
