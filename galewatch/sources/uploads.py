"""Shared helpers for whole-file importers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galewatch.functions import csv_text
from galewatch.plans.execution import prevent_filter_pushdown


@dataclass(frozen=True)
class ImportResult:
    """The rows imported from accepted files, and one row per rejected file."""

    rows: DataFrame
    refused: DataFrame


def split_csv(files_df: DataFrame, text: Column) -> DataFrame:
    """Add each file's `header` fields and data `records`, which are computed only if used."""
    return (
        files_df.withColumn("text", prevent_filter_pushdown(text))
        .withColumn("header", prevent_filter_pushdown(csv_text.header(F.col("text"))))
        .withColumn("records", csv_text.records(F.col("text")))
        .withColumn("records", F.slice("records", 2, F.size("records")))
    )


def explode_records(
    files_df: DataFrame, index_col: str, *extra_cols: Column | str
) -> DataFrame:
    """Explode `records` into rows of `file_id`, `extra_cols`, a 1-based `index_col` and `record`.

    Records are repartitioned evenly before further processing, so that parsing a single very
    large file is distributed across all tasks.
    """
    # A non-outer explode would make Spark split every file twice more just to check for emptiness.
    indexed_record = F.posexplode_outer("records").alias(index_col, "record")
    return (
        files_df.select("file_id", *extra_cols, "records")
        .select("*", indexed_record)
        .drop("records")
        .where(F.isnotnull(index_col))
        .withColumn(index_col, F.col(index_col) + 1)
        .repartition("file_id", index_col)
    )
