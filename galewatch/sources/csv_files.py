"""CSV readers that split large files across tasks whenever it is safe.

Spark can only split a file that has no multiline records. A parallel scan of the raw lines detects
which files have them, and only those files are read by a single task.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from galewatch.sources.files import to_literal_path

CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}

_SPARK_GZIP_PART_PATTERN = re.compile(r"/part-\d+-[0-9a-f-]{36}[-.]c\d+\.csv\.gz\Z")


class CsvLayout(NamedTuple):
    """Properties that files must share to be read in a single scan."""

    header: str
    encoding: str
    spans_lines: bool


def file_order_key() -> Column:
    """Return a sort key that orders scanned rows by file path, then by position in the file."""
    return F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )


def group_files_by_layout(spark: SparkSession, path: str) -> dict[CsvLayout, list[str]]:
    """Group the non-empty files at `path` by layout. Any invalid UTF-8 marks a file as Latin-1."""
    line = F.col("value")
    is_header_candidate = (F.col("place.file_block_start") == 0) & ~line.isin("", "\r")
    file_layouts = (
        _read_lines(spark, path)
        .withColumn("place", file_order_key())
        .groupBy("place.file_path")
        .agg(
            F.min(F.when(is_header_candidate, F.struct("place.row", line)))[
                "value"
            ].cast("binary"),
            F.bool_and(F.is_valid_utf8(line)),
            F.bool_or(_is_partial_record(line)),
        )
    )
    groups = defaultdict(list)
    for file, header, is_utf8, is_multiline in file_layouts.collect():
        encoding = "UTF-8" if is_utf8 else "ISO-8859-1"
        groups[
            CsvLayout((header or b"").decode(encoding), encoding, is_multiline)
        ].append(file)
    return groups


def build_csv_scans(
    spark: SparkSession, reader: DataFrameReader, path: str
) -> list[DataFrame]:
    """Build one or two scans covering the files at `path`, which must have the same columns.

    Gzip is not splittable, so gzipped part files written by Spark skip multiline detection. Files
    from other tools are still checked: blank lines and mixed line endings need a line-based reader.
    """
    lines = _read_lines(spark, path)
    input_files = lines.inputFiles()
    if all(map(_SPARK_GZIP_PART_PATTERN.search, input_files)):
        return [reader.csv(path, multiLine=True)]
    multiline_paths = (
        lines.where(_is_partial_record(F.col("value")))
        .select("_metadata.file_path")
        .distinct()
    )
    multiline_files = {to_literal_path(file) for [file] in multiline_paths.collect()}
    if not multiline_files:
        return [reader.csv(path, multiLine=False)]
    line_delimited_files = set(map(to_literal_path, input_files)) - multiline_files
    groups = ((multiline_files, True), (line_delimited_files, False))
    return [
        reader.csv(sorted(files), multiLine=is_multiline)
        for files, is_multiline in groups
        if files
    ]


def scan_as_text(
    spark: SparkSession, layout: CsvLayout, files: Sequence[str], n_fields: int
) -> DataFrame:
    """Read the first `n_fields` fields of each record as string columns `field0`, `field1`, etc."""
    reader = spark.read.schema(
        ", ".join(f"field{index} string" for index in range(n_fields))
    )
    return reader.options(**CSV_OPTIONS).csv(
        list(map(to_literal_path, files)),
        encoding=layout.encoding,
        multiLine=layout.spans_lines,
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n")


def _is_partial_record(line: Column) -> Column:
    """Check for an unclosed quote, or an embedded CR that a line-based reader would split on."""
    has_unclosed_quote = line.contains('"') & (
        F.regexp_count(line, F.lit('"')) % 2 == 1
    )
    return has_unclosed_quote | (line.contains("\r") & line.rlike(r"\r(?!\z)"))
