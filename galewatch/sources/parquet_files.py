"""Group Parquet files by schema, since a scan supports only one set of column types."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from galewatch.sources.files import to_literal_path

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def group_files_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
    """Group the files at `paths` by schema, reading their footers on the executors."""
    paths_df = spark.read.format("binaryFile").load(list(paths)).select("path")
    schemas_df = paths_df.mapInArrow(_read_footers, "file string, columns string")
    groups_df = schemas_df.groupBy("columns").agg(F.collect_list("file"))
    return [sorted(map(to_literal_path, files)) for _, files in groups_df.collect()]


def _read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        uris = [quote(path, safe="/:@") for path in batch["path"].to_pylist()]
        resolved_paths = map(FileSystem.from_uri, uris)
        schemas = (pq.read_schema(path, filesystem=fs) for fs, path in resolved_paths)
        columns = [
            str([(field.name, field.type) for field in schema]) for schema in schemas
        ]
        yield pa.record_batch({"file": uris, "columns": columns})
