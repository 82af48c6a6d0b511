"""Utilities for passing whole texts to Python workers in size-bounded batches."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from galewatch.llm.arrays import slice_by_size

SLICE_BYTES = 3 * 2**20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

TextBatchFn = Callable[[list[bytes]], Sequence]
ArrowBatchFn = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def encode_utf8(column: str) -> Column:
    """Encode a text column as UTF-8. Nulls become empty and invalid bytes become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).cast(
        "binary"
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield (batch slice, texts) pairs of about `SLICE_BYTES` of `text`, never splitting a text."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch[row_slice], batch["text"][row_slice].to_pylist()


def map_batches(
    df: DataFrame, batch_fn: ArrowBatchFn, schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` to text rows while minimising off-heap memory use.

    Spark's Arrow batches hold up to 64 MB, and the JVM and the Python worker each keep several
    copies. This sets the session's batch size to `SLICE_BYTES` and does not restore it, because
    Spark only reads the setting at execution time. Workers are reused across tasks, so each task
    releases unused Arrow memory when it finishes.
    """
    df.sparkSession.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batch_fn(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    documents: DataFrame,
    batch_fn_factory: Callable[[], TextBatchFn],
    output_ddl: str,
    keep: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return each document's `keep` columns, then the `output_ddl` columns computed from its text.

    `batch_fn_factory` is called once per task and returns a function that maps a list of texts to
    one array per output column.
    """
    input_df = documents.select(*keep, encode_utf8("text").alias("text"))
    schema = StructType([*input_df.schema[:-1], *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_fn = batch_fn_factory()
        for batch, texts in iter_text_slices(batches):
            yield pa.record_batch(
                [*batch.columns[:-1], *batch_fn(texts)], schema=arrow_schema
            )

    return map_batches(input_df, process_partition, schema)


def resolve_vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokeniser file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Give the folder of the tokeniser files, or set TOKENIZER_DIR")
    return os.path.join(folder, filename)
