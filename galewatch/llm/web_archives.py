"""Reading and writing web archives packaged as ZIP files in the WACZ format.

A package stores its WARC files under `archive/` without ZIP compression, with each record gzipped
individually, and its CDXJ indexes under `indexes/`. Packages are never extracted: the ZIP central
directory locates the members, the indexes locate the records, and tasks read those byte ranges.
This allows a package of any size to be read in parallel. Folders may be on any filesystem that is
accessible to both Spark and PyArrow.
"""

import gzip
import hashlib
import io
import json
import uuid
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from itertools import batched, chain, groupby
from posixpath import basename
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from galewatch.llm.texts import SLICE_BYTES, iter_text_slices, encode_utf8
from galewatch.llm.warc_records import (
    RECORD_SCHEMA,
    serialize_capture_record,
    parse_records,
    payload_digest,
)
from galewatch.llm.zip_directory import (
    STORED,
    read_data_offset,
    list_members,
    read_member,
)
from galewatch.operators.joins import skew_join
from galewatch.plans.checkpoints import checkpoint, materialize_to_parquet
from galewatch.plans.execution import get_shuffle_partitions
from galewatch.sources import files

SPLIT_BYTES = 8 * 2**20
MIN_REVISIT_BYTES = 1000

_ARCHIVE_MEMBER = "archive/data.warc.gz"
_RANGE_SCHEMA = pa.schema(
    {"package": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_INDEX_ENTRY_SCHEMA = pa.schema(
    [*_RANGE_SCHEMA, ("url", pa.string()), ("digest", pa.string())]
)


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one record per page to a new `folder`; return each `package` and its `records` count.

    The payload is the UTF-8 encoded `html`, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest `page_id` is written as a
    response and the others as revisits. A page with a null id is always a response. Duplicate rows
    produce duplicate records, and empty input produces an empty folder. A null `url` becomes
    about:blank, and characters that are invalid in a URI are percent-encoded. `captured_at` is in
    UTC. A retried task overwrites its own package.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    records = pages.select(
        F.col("page_id").cast("long"), "url", encode_utf8("html").alias("text")
    )
    records = records.withColumn(
        "record_id", _record_id("page_id", "url", F.xxhash64("text"))
    )
    revisits = _find_revisits(records, min_revisit_bytes)
    captures = skew_join(
        records, revisits, ["record_id"], "left", spread_by=["page_id"]
    )
    write_fn = partial(
        _write_package,
        folder=files.qualify_path(spark, folder),
        captured_at=captured_at,
    )
    packages = materialize_to_parquet(
        captures.mapInArrow(write_fn, "package string, records long"), "packages"
    )
    files.mark_complete(spark, folder)
    return packages


def read_packages(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all records from the packages at `path`, which may be a file, folder or glob.

    WARC members are split at indexed record offsets into ranges of about `split_bytes`. Unindexed
    records are also read; a member with no index is a single split. A corrupt package, or one with
    ZIP-compressed WARC files, fails the job with an error that names the package.
    """
    ranges = _flat_map_packages(
        spark, path, partial(_compute_splits, split_bytes=split_bytes), _RANGE_SCHEMA
    )
    return read_ranges(
        ranges.repartition(get_shuffle_partitions(spark), "package", "offset")
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return the `package`, `offset`, `length`, `url` and `digest` of each indexed record."""
    return _flat_map_packages(spark, path, _iter_index_entries, _INDEX_ENTRY_SCHEMA)


def read_ranges(ranges: DataFrame) -> DataFrame:
    """Read only the records in the given byte ranges, such as filtered rows of `read_index`."""
    sorted_ranges = ranges.select(*_RANGE_SCHEMA.names).sortWithinPartitions(
        "package", "offset"
    )
    return sorted_ranges.mapInArrow(_read_ranges, from_arrow_schema(RECORD_SCHEMA))


def resolve_revisits(
    records: DataFrame, carry: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit with its response's `carry` columns and `page_id` (as `refers_to`).

    These are null if the response is missing from `records`. Drop unneeded columns before calling.
    """
    materialized = materialize_to_parquet(records, "records")
    responses = materialized.select(
        F.col("record_id").alias("refers_to_record"),
        F.struct("page_id", *carry).alias("_response"),
    )
    referenced = responses.join(
        materialized.select("refers_to_record").distinct(), "refers_to_record"
    )
    deduplicated = referenced.groupBy("refers_to_record").agg(
        F.max("_response").alias("_response")
    )
    joined = skew_join(
        materialized,
        deduplicated,
        ["refers_to_record"],
        "left",
        spread_by=["record_id"],
    )
    is_revisit = F.col("record_type") == "revisit"
    response = F.col("_response")
    resolved_cols = {
        name: F.when(is_revisit, response[name]).otherwise(F.col(name))
        for name in carry
    }
    refers_to = F.when(is_revisit, response["page_id"])
    return joined.withColumns({**resolved_cols, "refers_to": refers_to}).drop(
        "_response"
    )


def _record_id(*key_cols: Column | str) -> Column:
    """Build a deterministic, name-based UUID so that record ids are stable across retries."""
    hex_digest = F.md5(F.to_json(F.struct(*key_cols)))
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `record_id` of each revisit, with the record and URL that it refers to."""
    candidates = records.where(
        F.isnotnull("page_id") & (F.octet_length("text") >= min_bytes)
    )
    content_hash = F.sha2("text", 256).alias("key")
    hashed = checkpoint(candidates.select("page_id", "record_id", "url", content_hash))
    responses = hashed.groupBy("key").agg(
        F.max(F.struct("page_id", "record_id", "url")).alias("response"),
        F.count("*").alias("pages"),
    )
    duplicates = skew_join(
        hashed, responses.where("pages > 1"), ["key"], spread_by=["page_id"]
    )
    return (
        duplicates.where("page_id < response.page_id")
        .select("record_id", "response")
        .distinct()
    )


def _write_package(
    batches: Iterable[pa.RecordBatch], folder: str, captured_at: datetime
) -> Iterator[pa.RecordBatch]:
    captures = (
        row for batch, _ in iter_text_slices(batches) for row in batch.to_pylist()
    )
    first_capture = next(captures, None)
    if first_capture is None:
        return
    filename = f"part-{TaskContext.get().partitionId():06d}.wacz"
    fs, base_path = _resolve_filesystem(folder)
    fs.create_dir(base_path)
    temp_path = f"{base_path}/.{filename}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, None, buffer_size=2**20) as stream:
        with zipfile.ZipFile(stream, "w") as package:
            record_count = _write_package_contents(
                package, chain([first_capture], captures), captured_at
            )
    fs.move(temp_path, f"{base_path}/{filename}")
    yield pa.record_batch(
        {"package": [f"{folder}/{filename}"], "records": [record_count]}
    )


def _write_package_contents(
    package: zipfile.ZipFile, captures: Iterable[dict], captured_at: datetime
) -> int:
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    cdx_timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index = []
    pages = []
    offset = 0
    checksum = hashlib.sha256()
    with package.open(_ARCHIVE_MEMBER, "w", force_zip64=True) as archive:
        for capture in captures:
            url, digest = _encode_uri(capture["url"]), payload_digest(capture["text"])
            response = capture["response"]
            headers = {
                "WARC-Record-ID": capture["record_id"],
                "WARC-Date": warc_date,
                "WARC-Target-URI": url,
                "WARC-Payload-Digest": digest,
                "WARC-Refers-To": response and response["record_id"],
                "WARC-Refers-To-Target-URI": response and _encode_uri(response["url"]),
                "WARC-Refers-To-Date": response and warc_date,
                "Galewatch-Page-ID": capture["page_id"],
            }
            record = serialize_capture_record(headers, capture["text"])
            location = {
                "filename": basename(_ARCHIVE_MEMBER),
                "offset": offset,
                "length": len(record),
            }
            metadata = {
                "mime": "warc/revisit" if response else "text/html",
                "status": 200,
            }
            entry = json.dumps({"url": url, "digest": digest, **metadata, **location})
            index.append(f"{_surt_key(url)} {cdx_timestamp} {entry}\n")
            pages.append(json.dumps({"url": url, "ts": warc_date}) + "\n")
            checksum.update(record)
            offset += archive.write(record)

    resources = [
        _build_resource_descriptor(_ARCHIVE_MEMBER, checksum.hexdigest(), offset)
    ]
    pages.insert(
        0, '{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}\n'
    )
    for name, lines in (
        ("indexes/index.cdxj", sorted(index)),
        ("pages/pages.jsonl", pages),
    ):
        content = "".join(lines).encode()
        package.writestr(
            zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED, compresslevel=1
        )
        resources.append(
            _build_resource_descriptor(
                name, hashlib.sha256(content).hexdigest(), len(content)
            )
        )
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(manifest))
    return len(index)


def _build_resource_descriptor(path: str, sha256: str, size: int) -> dict:
    return {
        "name": basename(path),
        "path": path,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _surt_key(url: str) -> str:
    """Return the index sort key: the URL in SURT form (host reversed), e.g. com,example)/path."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return ",".join(reversed(host.removeprefix("www.").split("."))) + ")/" + path


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(quote(path, safe="/:@"))


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    fs, path = _resolve_filesystem(package)
    with fs.open_input_file(path) as file:
        try:
            yield file
        except Exception as error:
            error.add_note(f"While reading {package}")
            raise


def _flat_map_packages(
    spark: SparkSession, path: str, extract_rows, schema: pa.Schema
) -> DataFrame:
    """Open each package and return the rows from `extract_rows`. Spark's scan reads only paths."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for package in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            with _open_package(package) as file:
                for rows in batched(extract_rows(file), 10_000):
                    rows_with_package = [row | {"package": package} for row in rows]
                    yield pa.RecordBatch.from_pylist(rows_with_package, schema)

    package_paths = spark.read.format("binaryFile").load(path).select("path")
    return package_paths.mapInArrow(process_partition, from_arrow_schema(schema))


def _get_warc_byte_ranges(file: pa.NativeFile) -> dict[str, range]:
    """Map each WARC member's filename, as used in the indexes, to its byte range in the package."""
    byte_ranges = {}
    for member in list_members(file):
        if member.name.endswith((".warc", ".warc.gz")):
            if member.method != STORED:
                raise ValueError(
                    f"{member.name} is compressed by ZIP, so it has no byte ranges"
                )
            start = read_data_offset(file, member)
            byte_ranges[member.name.removeprefix("archive/")] = range(
                start, start + member.size
            )
    return byte_ranges


def _iter_index_entries(file: pa.NativeFile) -> Iterator[dict]:
    warc_ranges = _get_warc_byte_ranges(file)
    for member in list_members(file):
        if not member.name.removesuffix(".gz").endswith((".cdx", ".cdxj")):
            continue
        content = io.BytesIO(read_member(file, member))
        for line in gzip.open(content) if member.name.endswith(".gz") else content:
            _, brace, fields = line.partition(b" {")
            entry = (
                json.loads(brace + fields)
                if brace and not line.startswith(b"!")
                else {}
            )
            if warc_range := warc_ranges.get(entry.get("filename")):
                location = {
                    "offset": warc_range[int(entry["offset"])],
                    "length": int(entry["length"]),
                }
                yield entry | location


def _compute_splits(file: pa.NativeFile, split_bytes: int) -> Iterator[dict]:
    """Yield ranges covering all WARC members, split at one indexed record per `split_bytes`."""
    split_offsets = defaultdict(dict)
    for entry in _iter_index_entries(file):
        split_offsets[entry["filename"]][entry["offset"] // split_bytes] = entry[
            "offset"
        ]
    for name, warc_range in _get_warc_byte_ranges(file).items():
        boundaries = sorted(
            {warc_range.start, *split_offsets[name].values(), warc_range.stop}
        )
        yield from (
            {"offset": start, "length": end - start}
            for start, end in zip(boundaries, boundaries[1:])
        )


def _read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ranges = chain.from_iterable(batch.to_pylist() for batch in batches)
    buffer, buffered_bytes = [], 0
    for package, splits in groupby(ranges, lambda split: split["package"]):
        with _open_package(package) as file:
            streams = (
                _open_range_stream(file, split["offset"], split["length"])
                for split in splits
            )
            for record in chain.from_iterable(map(parse_records, streams)):
                buffer.append(record)
                buffered_bytes += len(record["payload"]) + 1024
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)


def _open_range_stream(
    file: pa.NativeFile, offset: int, length: int
) -> io.BufferedReader:
    is_gzipped = file.read_at(2, offset) == b"\x1f\x8b"
    stream = file.get_stream(offset, length)
    return io.BufferedReader(
        pa.CompressedInputStream(stream, "gzip") if is_gzipped else stream
    )
