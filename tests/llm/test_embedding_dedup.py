from collections import Counter
from math import inf, nan

import numpy as np
import pyarrow as pa

from galewatch.llm import queries
from galewatch.llm.embedding_dedup import (
    find_similar_pairs,
    find_vector_duplicate_groups,
)
from tests.llm.corpus import reference_components, with_clashing_columns

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def groups(spark, rows, **options):
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows], EMBEDDING_SCHEMA
    )
    embeddings_df = with_clashing_columns(spark.createDataFrame(table))
    return Counter(
        map(tuple, find_vector_duplicate_groups(embeddings_df, **options).collect())
    )


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    group_ids = reference_components(ids, ids[np.argwhere(adjacency)])
    return Counter(
        (i, n - 1, group_ids[i], group_ids[i] == i)
        for i, n in zip(ids, adjacency.sum(axis=1))
    )


def test_clusters_duplicates_and_skewed_label_with_small_tiles(spark, no_broadcasts):
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(400, 8)) * np.geomspace(3, 0.3, 8)
    cluster = random_vectors[0] + rng.normal(0, 0.3, (200, 8))
    vectors = [*random_vectors, *cluster, *[random_vectors[1]] * 50]
    rows = [
        (1000 - n, vector.tolist(), int(n % 5 == 0)) for n, vector in enumerate(vectors)
    ]
    assert groups(spark, rows, tile_rows=32) == brute_force_dedup(rows)


def test_invalid_vectors_are_singletons_and_extreme_magnitudes_match(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, nan],
        [inf, 1],
        [-inf, 1],
    ] * 2
    rows = [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (30, [1, 1], None),
        (31, [1, 1], None),
        (32, [1, 1, 0], 0),
        (None, [1, 1], 0),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (1, [1e300, 1e300], 0),
        (2, [1e-300, 1e-300], 0),
        (3, [1, 1], 0),
        (3, [1, 1], 0),
    ]
    duplicates = [(1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False), (3, 3, 1, False)]
    assert groups(spark, rows) == Counter(singletons + duplicates)


def test_cosine_threshold_is_inclusive_under_rotation():
    left = np.array([[1.0, 0, 0, 0]])
    right = np.array([[1.0, 1, 1, 1]])
    axes = np.linalg.qr(np.random.default_rng(0).normal(size=(4, 4))).Q
    assert len(find_similar_pairs(left, right, axes, 0.5)[0]) == 1
    assert len(find_similar_pairs(left, right, axes, np.nextafter(0.5, 1))[0]) == 0


def test_empty_input_returns_no_rows(spark):
    assert not groups(spark, [])


def test_sample_embedding_groups_match_brute_force(spark, sample_dir):
    rows = queries.read_table(spark, sample_dir, "embeddings").collect()
    actual = queries.embedding_duplicate_groups(spark, sample_dir).collect()
    assert Counter(map(tuple, actual)) == brute_force_dedup(rows)
