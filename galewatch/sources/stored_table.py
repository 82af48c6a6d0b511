"""A Parquet table that can be safely overwritten with data derived from itself."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from galewatch.sources import files

_PUBLISHED = "_PUBLISHED"


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's sorted distinct dates, bounded by date range rather than row count."""
    return sorted(df.agg(F.collect_set(column)).first()[0])


def filter_to_matching_dates(
    df: DataFrame, column: str, other_df: DataFrame, other_column: str
) -> DataFrame:
    """Filter `df` to the dates in `other_df`, using a predicate that allows partition pruning."""
    [epoch_days] = other_df.agg(F.collect_set(F.unix_date(other_column))).first()
    dates_sql = ", ".join(f"date_from_unix_date({day})" for day in sorted(epoch_days))
    return df.where(f"{column} IN ({dates_sql})" if epoch_days else "false")


@dataclass(frozen=True)
class StoredTable:
    """A single-writer table with an explicit schema, optionally partitioned by date.

    New data is fully written to a staging folder next to the table and then copied over it. If a
    job fails during the copy, the next `create` retries it, so no rows are lost.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: StructType
    date_column: str | None = None

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}.parquet"

    @property
    def _staging(self) -> str:
        return f"{self.folder}/staging/{self.name}"

    def create(self) -> None:
        """Initialize the table for writing, preserving any existing rows.

        Raises ValueError if a date-partitioned table has files outside its partition folders,
        because readers would ignore those files once a partition is written.
        """
        if self.date_column and files.exists(self.spark, self.path):
            self._date_folders()
        is_staged = files.is_complete(self.spark, self._staging)
        if is_staged and not files.is_complete(self.spark, self._staging, _PUBLISHED):
            self._publish()
        elif not files.exists(self.spark, self.path):
            self.write(self._no_rows(), "errorifexists")

    def read(self) -> DataFrame:
        """Read the current rows. The result is valid until the table is next rewritten."""
        return self._scan(self.path)

    def read_dates(self, dates: Sequence[date]) -> DataFrame:
        """Read the partitions for `dates` without listing files in any other partition."""
        partitions = {f"{self.date_column}={day}" for day in dates}
        paths = [
            f"{self.path}/{name}" for name in self._date_folders() if name in partitions
        ]
        return self._scan(*paths) if paths else self._no_rows()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in `df`, or the whole table if unpartitioned."""
        self.prepare(df)
        self.commit()

    def prepare(self, df: DataFrame, **metrics: Column) -> dict:
        """Stage `df` for `commit` without changing the table, and return the observed `metrics`."""
        observation = Observation()
        if metrics:
            df = df.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        df.select(*self.schema.names).write.mode("overwrite").parquet(self._staging)
        return observation.get if metrics else {}

    def prepared(self) -> DataFrame:
        """Read the most recently staged rows."""
        return self.spark.read.schema(self.schema).parquet(self._staging)

    def commit(self) -> None:
        """Publish the staged rows with the overwrite semantics of `replace`."""
        files.mark_complete(self.spark, self._staging)
        self._publish()

    def upsert(self, df: DataFrame, key: Sequence[str]) -> list[date]:
        """Upsert `df` on `key` and return the dates of the rewritten partitions.

        The key must include the date column. Matching is null-safe. `df` is scanned several times.
        """
        dates = collect_distinct_dates(df, self.date_column)
        if dates:
            keys_df = df.select(F.struct(*key).alias("_key"))
            unmatched_df = self.read_dates(dates).join(
                keys_df, F.struct(*key) == F.col("_key"), "anti"
            )
            self.replace(unmatched_df.unionByName(df.select(*self.schema.names)))
        return dates

    def write(self, df: DataFrame, mode: str) -> None:
        """Write to the table without staging. `df` must not read from the data it overwrites."""
        df = df.select(*self.schema.names)
        if self.date_column is None:
            df.write.mode(mode).parquet(self.path)
        else:
            # Rebalance so small partitions get one file each and large ones are split across tasks.
            writer = df.hint("rebalance", self.date_column).write.partitionBy(
                self.date_column
            )
            writer.option("partitionOverwriteMode", "dynamic").mode(mode).parquet(
                self.path
            )

    def register(self, name: str) -> None:
        """Register the folder as the external catalog table `name` and recover its partitions."""
        partition_clause = (
            f"PARTITIONED BY ({self.date_column})" if self.date_column else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()})"
            f" USING parquet {partition_clause} LOCATION :path",
            {"name": name, "path": files.qualify_path(self.spark, self.path)},
        )
        if self.date_column:
            self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)

    def _date_folders(self) -> list[str]:
        names = files.list_visible_names(self.spark, self.path)
        if not all(name.startswith(f"{self.date_column}=") for name in names):
            raise ValueError(
                f"{self.path} is not partitioned by {self.date_column}; "
                "make a partitioned copy with `galewatch compact` and load into that"
            )
        return names

    def _publish(self) -> None:
        self.write(self.prepared(), "overwrite")
        files.mark_complete(self.spark, self._staging, _PUBLISHED)

    def _scan(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if paths != (self.path,):
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def _no_rows(self) -> DataFrame:
        nulls = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self.schema
        )
        return self.spark.range(0).selectExpr(*nulls).limit(0)
