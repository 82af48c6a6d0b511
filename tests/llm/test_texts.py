"""Test that texts reach Python workers intact, in size-limited batches."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from galewatch.llm.texts import BATCH_BYTES_SETTING, SLICE_BYTES, map_batches


def test_batch_exceeds_byte_limit_only_by_its_last_text(spark):
    def get_text_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"sizes": [pc.binary_length(batch["text"]).to_pylist()]}
            )

    spark.conf.unset(BATCH_BYTES_SETTING)
    length = F.when(F.col("id") == 50, 2 * SLICE_BYTES).otherwise(100_000)
    texts_df = spark.range(0, 100, 1, 1).select(
        F.repeat(F.lit("x"), length).alias("text")
    )
    batches = [
        row.sizes
        for row in map_batches(texts_df, get_text_sizes, "sizes array<long>").collect()
    ]
    assert all(sum(batch[:-1]) <= SLICE_BYTES for batch in batches)
    actual_sizes = [size for batch in batches for size in batch]
    assert actual_sizes == [100_000] * 50 + [2 * SLICE_BYTES] + [100_000] * 49
