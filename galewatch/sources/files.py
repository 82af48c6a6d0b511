"""Filesystem utilities for any storage that Spark supports."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch.operators.joins import skew_join
from galewatch.operators.ordering import add_row_numbers


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified absolute path, including its scheme."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise FileNotFoundError unless `path`, which may be a glob, matches something."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"No {description} at {path}")


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in `folder`, excluding hidden ones that Spark's readers skip."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return [name for name in names if not name.startswith(("_", "."))]


def last_modified(spark: SparkSession, path: str) -> int:
    """Return the latest modification time of anything matching `path`, in epoch milliseconds."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    matches = (fs.listStatus(match.getPath()) for match in fs.globStatus(hadoop_path))
    return max(
        (entry.getModificationTime() for match in matches for entry in match), default=0
    )


def to_literal_path(uri: str) -> str:
    """Convert a file URI reported by a scan to a glob-escaped path matching only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri).replace(":///", ":/", 1))


def mark_complete(spark: SparkSession, folder: str, marker: str = "_COMPLETE") -> None:
    """Create an empty marker file in `folder`. Overwriting the folder removes the marker."""
    fs, marker_path = _resolve_filesystem(spark, f"{folder}/{marker}")
    fs.create(marker_path).close()


def is_complete(spark: SparkSession, folder: str, marker: str = "_COMPLETE") -> bool:
    """Return whether `mark_complete` has been called since the folder was last written."""
    return exists(spark, f"{folder}/{marker}")


def publish_folder(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a completed staging folder to `path`, which must not already exist."""
    fs, target_path = _resolve_filesystem(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    if not fs.rename(_resolve_filesystem(spark, staging_path)[1], target_path):
        raise OSError(f"Could not rename {staging_path} to {path}")


def read_whole_files(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read each non-empty file as one row with its full `file_name` and binary `content`."""
    require_path(spark, path, description)
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(F.col("path").alias("file_name"), "content")


def with_file_ids(files_df: DataFrame) -> DataFrame:
    """Add a 1-based `file_id` in file name order. Only the names are sorted, not the contents."""
    ids_df = add_row_numbers(files_df.select("file_name"), ["file_name"], "file_id")
    return skew_join(files_df, ids_df, ["file_name"], spread_by=["file_name"])
