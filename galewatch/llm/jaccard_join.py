"""Exact near-duplicate grouping using a pigeonhole similarity join on parity sketches.

1. Generate candidates. If two matching sketches differ in at most `k` parts, their `k + 1` rarest
   parts must overlap (prefix filtering). Part frequencies are counted over the whole corpus. Most
   documents have `k + 1` unique parts and are pruned here; the rest are assigned to one bucket per
   shared part in their prefix.
2. Deduplicate and match anchors. Identical shingle sets are deduplicated. Each remaining set is
   compared with its anchor, the most typical set in its buckets, which connects a large cluster of
   near duplicates with one comparison per member.
3. Resolve remaining buckets. Buckets that still contain several components are compared in tiles of
   bounded size, using a Hamming distance filter followed by exact verification. Tiles only emit
   links that merge two components.

Buckets are never truncated, so no link is missed. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from galewatch.llm.arrays import Ragged
from galewatch.llm.parity_sketches import JaccardRule, Sketches, TileComparison
from galewatch.llm.tally import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    DistributedCounter,
    assign_blocks,
)
from galewatch.llm.texts import map_batches, iter_text_slices, encode_utf8
from galewatch.llm.tiles import join_tile_pairs, iter_tile_members
from galewatch.operators.components import connected_components
from galewatch.operators.joins import skew_join
from galewatch.plans.checkpoints import (
    Measured,
    checkpoint,
    measure,
    materialize_to_parquet,
)
from galewatch.plans.execution import eager_shuffle_cleanup

TILE_SHINGLES = 2**17

# Per-set overhead added to the shingle count, so that tiles of very small sets are also bounded.
SET_WEIGHT = 128

# Keys shared by more sketches than this are hot keys and are never collected into a single task.
LARGE_BUCKET_THRESHOLD = 256

_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "text": pa.binary(),
        "typicality": pa.float64(),
        "rare_keys": pa.list_(pa.int64()),
        "crowded_keys": pa.list_(pa.int64()),
    }
)


def find_near_duplicate_groups(
    documents: DataFrame,
    rule: JaccardRule = JaccardRule(),
    block_bytes: int = BLOCK_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id).

    Text is split on ASCII whitespace, with A-Z lowercased. The similarity threshold is inclusive.
    Text that is null or contains no words has no shingles and no links. Rows with a duplicate
    `doc_id` each produce an output row but form a single node with their combined links. Rows with
    a null id have no links and a null component. Empty input produces empty output. `block_bytes`
    and `tile_shingles` bound task memory and do not affect the result.
    """
    sketched = _sketch_documents(documents, rule, block_bytes)
    candidates = sketched.where("digest IS NOT NULL AND doc_id IS NOT NULL")
    min_ids = measure(candidates.groupBy("digest").agg(F.min("doc_id").alias("first")))
    duplicates = skew_join(
        candidates.select("doc_id", "digest"), min_ids, ["digest"], spread_by=["doc_id"]
    )
    buckets = _assign_buckets(
        candidates.join(min_ids.rows, F.col("doc_id") == F.col("first"), "semi")
    )

    labels = checkpoint(
        connected_components(_find_anchor_links(buckets, candidates, rule))
    )
    labelled = buckets.join(labels, F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("label")
    )
    links = duplicates.select("doc_id", "first").union(labels)
    if (
        tile_pairs := _find_unresolved_tile_pairs(
            labelled, candidates, ["label"], tile_shingles
        )
    ) is not None:
        links = links.union(
            map_batches(
                tile_pairs, partial(_compare_tiles, rule=rule), "a long, b long"
            )
        )
    components = connected_components(measure(links.toDF("a", "b").where("a != b")))
    return sketched.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def count_links(
    documents: DataFrame,
    rule: JaccardRule = JaccardRule(),
    block_bytes: int = BLOCK_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id` and `n_links`, the number of other rows directly linked to it.

    Links are defined as in `find_near_duplicate_groups`, and duplicate rows link to each other. No
    comparison can be skipped here, so the tiled comparison of a cluster of distinct near duplicates
    is quadratic in the cluster size.
    """
    sketched = _sketch_documents(documents, rule, block_bytes)
    keyed = sketched.withColumn(
        "digest", F.when(F.isnotnull("doc_id"), F.col("digest"))
    )
    representative = F.any_value(
        F.struct(*keyed.drop("doc_id", "digest").columns)
    ).alias("set")
    by_digest = keyed.dropna(subset="digest").groupBy("digest")
    deduplicated = by_digest.agg(F.count("*").alias("rows"), representative)
    node_id = F.monotonically_increasing_id().alias("doc_id")
    sets = materialize_to_parquet(
        deduplicated.select(node_id, "digest", "rows", "set.*"), "sets"
    )

    link_counts = sets.select("digest", (F.col("rows") - 1).alias("links"))
    labelled = _assign_buckets(sets).withColumn("label", F.col("doc_id"))
    if (
        tile_pairs := _find_unresolved_tile_pairs(
            labelled, sets, ["digest", "rows"], tile_shingles
        )
    ) is not None:
        count_fn = partial(_count_links_in_tiles, rule=rule)
        link_counts = link_counts.union(
            map_batches(tile_pairs, count_fn, "digest binary, links long")
        )
    totals = link_counts.groupBy("digest").agg(F.sum("links").alias("n_links"))
    joined = skew_join(keyed, totals, ["digest"], "left", spread_by=["doc_id"])
    return joined.select("doc_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _sketch_documents(
    documents: DataFrame, rule: JaccardRule, block_bytes: int
) -> DataFrame:
    """Return each document's shingle count, plus the text and bucket keys of match candidates."""
    texts = documents.select(
        F.col("doc_id").cast("long"), encode_utf8("text").alias("text")
    )
    blocks, n_blocks = assign_blocks(texts, block_bytes)
    # Counts only rank the parts, so occasional 32-bit key collisions just cost extra comparisons.
    counter = DistributedCounter(n_blocks, key_bits=32)

    def emit_key_counts(block: pa.Table) -> pa.Table:
        sketches = rule.sketches(rule.shingles(block["text"].to_pylist()))
        return counter.report(block, sketches.keys.values)

    def select_bucket_keys(block: pa.Table, responses: pa.Table) -> pa.Table:
        sets = rule.shingles(block["text"].to_pylist())
        sketches = rule.sketches(sets)
        counts = counter.totals(responses)[counter.cells(sketches.keys.values)[1], 0]
        return _build_sketch_table(block, sets, sketches, sketches.keys.holding(counts))

    responses = counter.answer(
        blocks.groupBy("block").applyInArrow(emit_key_counts, MESSAGE_SCHEMA)
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    with eager_shuffle_cleanup(documents.sparkSession):
        return materialize_to_parquet(
            cogrouped.applyInArrow(
                select_bucket_keys, from_arrow_schema(_SKETCH_SCHEMA)
            ),
            "sketched",
        )


def _build_sketch_table(
    block: pa.Table, sets: Ragged, sketches: Sketches, counts: Ragged
) -> pa.Table:
    doc_ids = block["doc_id"].to_pylist()
    rows = [
        {"doc_id": doc_id, "n_shingles": size}
        for doc_id, size in zip(doc_ids, sets.sizes)
    ]
    n_unique = counts.where(counts.values == 1).sizes
    for sketch_idx in np.flatnonzero(
        (n_unique <= sketches.allowances) & (n_unique < counts.sizes)
    ):
        row_idx = sketches.owners[sketch_idx]
        keys = sketches.keys[sketch_idx]
        key_counts = counts[sketch_idx]
        rarest = np.lexsort((keys, key_counts))[
            n_unique[sketch_idx] : sketches.allowances[sketch_idx] + 1
        ]
        prefix_keys = keys[rarest].view(np.int64)
        is_hot = key_counts[rarest] > LARGE_BUCKET_THRESHOLD
        row = rows[row_idx]
        row["digest"] = xxhash.xxh3_128_digest(sets[row_idx])
        row["text"] = block["text"][row_idx].as_py()
        row["typicality"] = np.log(key_counts).mean()
        row.setdefault("rare_keys", []).extend(prefix_keys[~is_hot].tolist())
        row.setdefault("crowded_keys", []).extend(prefix_keys[is_hot].tolist())
    return pa.Table.from_pylist(rows, _SKETCH_SCHEMA)


def _assign_buckets(sets: DataFrame) -> DataFrame:
    """Assign each `doc_id` to its buckets, deduplicating small buckets with identical members."""
    key_window = Window.partitionBy("key")
    rare_keys = sets.select(
        "doc_id", "typicality", F.explode("rare_keys").alias("key")
    ).select(
        "doc_id",
        "typicality",
        F.bit_xor(F.xxhash64("doc_id")).over(key_window).alias("members"),
        F.min("doc_id").over(key_window).alias("lowest"),
        F.max("doc_id").over(key_window).alias("highest"),
    )
    small_buckets = rare_keys.where("lowest < highest").select(
        "doc_id", "typicality", F.xxhash64("members", "lowest").alias("bucket")
    )
    large_buckets = sets.select("doc_id", "typicality", F.explode("crowded_keys"))
    with eager_shuffle_cleanup(sets.sparkSession):
        return materialize_to_parquet(
            small_buckets.distinct().union(large_buckets), "buckets"
        )


def _find_anchor_links(
    buckets: DataFrame, candidates: DataFrame, rule: JaccardRule
) -> Measured:
    """Return verified links from each set to its anchor, the most typical set in its buckets."""
    pivots = buckets.groupBy("bucket").agg(
        F.max(F.struct("typicality", "doc_id")).alias("pivot")
    )
    anchors = checkpoint(
        skew_join(buckets, pivots, ["bucket"], spread_by=["doc_id"])
        .groupBy("doc_id")
        .agg(F.max("pivot")["doc_id"].alias("anchor"))
        .where("anchor != doc_id")
    )
    texts = candidates.select("doc_id", "text")
    anchor_texts = texts.toDF("anchor", "anchor_text").join(anchors, "anchor", "semi")
    pairs = skew_join(
        anchors.join(texts, "doc_id"), anchor_texts, ["anchor"], spread_by=["doc_id"]
    )
    return measure(
        map_batches(pairs, partial(_verify_pairs, rule=rule), "a long, b long")
    )


def _verify_pairs(
    batches: Iterable[pa.RecordBatch], rule: JaccardRule
) -> Iterator[pa.RecordBatch]:
    for pairs, texts in iter_text_slices(batches):
        doc_sets, anchor_sets = rule.shingles(texts), rule.shingles(
            pairs["anchor_text"].to_pylist()
        )
        distances = [
            len(np.setxor1d(doc_sets[i], anchor_sets[i], assume_unique=True))
            for i in range(len(doc_sets))
        ]
        matches = pairs.filter(
            rule.allows(np.array(distances), doc_sets.sizes, anchor_sets.sizes)
        )
        yield pa.record_batch({"a": matches["doc_id"], "b": matches["anchor"]})


def _find_unresolved_tile_pairs(
    labelled: DataFrame, candidates: DataFrame, extra_columns: list[str], tile_size: int
) -> DataFrame | None:
    """Return tile pairs whose sets share a bucket but not a `label`, or None if there are none."""
    mixed_buckets = measure(
        labelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "label")).alias("main"),
            F.sum("count").alias("members"),
        )
        .where("main.count < members")
    )
    if not mixed_buckets.count:
        return None
    unresolved = skew_join(labelled, mixed_buckets, ["bucket"], spread_by=["doc_id"])
    is_minority = (F.col("label") != F.col("main.label")).alias("outsider")
    unresolved = checkpoint(
        unresolved.select("bucket", "members", "doc_id", "label", is_minority)
    )
    assignments = _assign_tiles(unresolved, candidates, tile_size)

    # Members of a bucket's largest component are already connected, so need no pairwise comparison.
    bucket_tiles = checkpoint(
        unresolved.join(assignments.drop("label"), "doc_id")
        .groupBy("bucket", "tile")
        .agg(F.max("outsider").alias("outsider"))
    )
    probe_tiles = bucket_tiles.where("outsider").select(
        "bucket", F.col("tile").alias("seeker")
    )
    tile_pairs = probe_tiles.join(bucket_tiles, "bucket").select(
        F.least("seeker", "tile").alias("a"), F.greatest("seeker", "tile").alias("b")
    )
    members = F.collect_list(F.struct(*extra_columns, "text"))
    tiles = assignments.join(candidates, "doc_id").groupBy("tile").agg(members)
    return join_tile_pairs(tile_pairs.distinct(), tiles)


def _assign_tiles(
    unresolved: DataFrame, candidates: DataFrame, tile_size: int
) -> DataFrame:
    """Assign each set a `tile`, grouping by its largest bucket and its `outsider` flag there."""
    primary_buckets = unresolved.groupBy("doc_id", "label").agg(
        F.xxhash64(F.max(F.struct("members", "bucket", "outsider"))).alias("home")
    )
    primary_buckets = checkpoint(
        primary_buckets.join(candidates.select("doc_id", "n_shingles"), "doc_id")
    )
    n_tiles = F.ceil(F.sum(F.col("n_shingles") + SET_WEIGHT) / tile_size).alias("tiles")
    with_tile_counts = skew_join(
        primary_buckets,
        primary_buckets.groupBy("home").agg(n_tiles),
        ["home"],
        spread_by=["doc_id"],
    )
    tile = F.xxhash64("home", F.pmod(F.xxhash64("doc_id"), "tiles"))
    return with_tile_counts.select("doc_id", "label", tile.alias("tile"))


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], rule: JaccardRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = []
        for members, comparison in _iter_tile_comparisons(batch, rule):
            links += comparison.joining_links(members.field("label").to_numpy())
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"a": a, "b": b})


def _count_links_in_tiles(
    batches: Iterable[pa.RecordBatch], rule: JaccardRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for members, comparison in _iter_tile_comparisons(batch, rule):
            link_counts = comparison.link_weights(members.field("rows").to_numpy())
            yield pa.record_batch(
                {"digest": members.field("digest"), "links": link_counts}
            )


def _iter_tile_comparisons(batch: pa.RecordBatch, rule: JaccardRule) -> Iterator[tuple]:
    for members, split in iter_tile_members(batch):
        yield members, TileComparison(
            rule, rule.shingles(members.field("text").to_pylist()), split
        )
