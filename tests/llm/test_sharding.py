import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement, pairwise

from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from galewatch.llm import queries, sharding
from tests.llm.corpus import documents, edge_case_rows


def max_shard_size(sizes, boundaries):
    return max(
        sum(sizes[start:end]) for start, end in pairwise([*boundaries, len(sizes)])
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@settings(deadline=None)
@given(
    strategies.lists(strategies.integers(0, 30), max_size=8), strategies.integers(1, 4)
)
def test_boundaries_minimize_max_shard_size(sizes, num_shards):
    boundaries = sharding.find_minimax_boundaries(sizes, num_shards)
    candidates = combinations_with_replacement(range(len(sizes) + 1), num_shards - 1)
    assert (
        len(boundaries) == num_shards
        and boundaries == sorted(boundaries)
        and boundaries[0] == 0
    )
    assert max_shard_size(sizes, boundaries) == min(
        max_shard_size(sizes, [0, *candidate]) for candidate in candidates
    )


def test_boundary_search_on_summary_matches_full_search(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "repeat(id % 30000, id % 37 + 1) AS text"
    )
    group_sizes_df = docs_df.groupBy(F.xxhash64("text").alias("key")).agg(
        F.sum(sharding.text_size())
    )
    sizes = [size for _, size in sorted(group_sizes_df.collect())]
    assignments = sharding.assign_shards(docs_df, 7).collect()
    shard_sizes = Counter()
    for row in assignments:
        shard_sizes[row.shard] += row.size
    assert max(shard_sizes.values()) == max_shard_size(
        sizes, sharding.find_minimax_boundaries(sizes, 7)
    )
    assert len({(row.text, row.shard) for row in assignments}) == len(sizes)
    assert_contiguous_slots(assignments)


def test_hot_key_gets_own_shard_and_other_keys_fill_remaining_shards(spark):
    texts = ["same"] * 300 + [f"{n:04d}" for n in range(600)]
    assignments = sharding.assign_shards(documents(spark, texts), 8).collect()
    row_counts = Counter(row.shard for row in assignments)
    [hot_shard] = {row.shard for row in assignments if row.text == "same"}
    assert (
        row_counts[hot_shard] == max(row_counts.values()) == 300
        and len(row_counts) == 8
    )
    assert_contiguous_slots(assignments)


def test_write_shards_preserves_edge_case_rows_and_extra_columns(spark, tmp_path):
    texts, doc_ids = edge_case_rows()
    sharding.write_shards(
        documents(spark, texts, doc_ids), 20, str(tmp_path / "shards")
    )
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    sizes = (len((text or "").encode()) + 1 for text in texts)
    actual = Counter((row.doc_id, row.text, row.size) for row in written_rows)
    assert actual == Counter(zip(doc_ids, texts, sizes))
    assert {(row.key, row.number, row.kept) for row in written_rows} == {("extra",) * 3}
    assert_contiguous_slots(written_rows)


def test_empty_input_returns_no_rows(spark):
    assert sharding.assign_shards(documents(spark, []), 3).collect() == []


def test_sample_corpus_fills_sixteen_shards(spark, sample_dir):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")["doc_id", "text"].collect()
    )
    assignments = queries.shard_assignments(spark, sample_dir).collect()
    checksums = {doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()}
    assert {row.doc_id: row.text_crc32 for row in assignments} == checksums
    shards = {(row.law, row.shard, row.grown_shard) for row in assignments}
    assert shards == {("bytes", shard, None) for shard in range(16)}
