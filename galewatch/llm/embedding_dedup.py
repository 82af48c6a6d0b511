"""Exact grouping of near-duplicate vectors using tiled comparisons along principal components.

Vectors are sorted by label and first principal component, then split into tiles. Tile pairs that
are too far apart on that component are skipped. Within a tile pair, dot products are accumulated
over the leading components first. The remaining components add at most the product of the two
suffix norms, so a vector is pruned as soon as none of its cosine similarities can reach the
threshold.

The speedup depends on how much variance the leading components explain. If they explain little,
the work within a label stays quadratic, but is evenly distributed and runs in bounded memory.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galewatch.llm.arrays import Ragged
from galewatch.llm.tiles import join_tile_pairs, iter_tile_members
from galewatch.operators.components import connected_components, label_components
from galewatch.operators.joins import skew_join
from galewatch.operators.ordering import add_row_numbers
from galewatch.plans.checkpoints import checkpoint, measure, materialize_to_parquet

TILE_ROWS = 1024

# Well above the floating-point error that rotating the vectors can add to a cosine similarity.
ROUNDING_TOLERANCE = 1e-9


def find_vector_duplicate_groups(
    embeddings: DataFrame, threshold: float = 0.93, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` cosine similarity is at least `threshold`.

    Returns each row's `vec_id`, `n_links` (number of other rows linked directly), `component_id`
    (lowest ID in its connected component) and `kept` (whether `component_id` equals `vec_id`).

    A row has no links if its ID, label or vector is null, or if the vector is empty, all zeros, or
    has a null or non-finite element. Vectors of different dimensions never link, and identical
    vectors always do. Rows with a duplicate ID each produce an output row and count as links, but
    share one graph node. Empty input gives empty output. `tile_rows` bounds per-task memory and
    does not affect the result.
    """
    rows = _with_digests(embeddings)
    by_vector = rows.where("digest IS NOT NULL").groupBy("digest", "label", "vector")
    deduplicated = by_vector.agg(
        F.min("vec_id").alias("node"), F.count("*").alias("rows")
    )
    vectors = materialize_to_parquet(deduplicated, "vectors")
    axes = compute_principal_axes(vectors)
    projected = vectors.withColumns({"width": F.size("vector"), "lead": F.lit(0.0)})
    projected = projected.mapInArrow(
        partial(_project_onto_first_axis, axes=axes), projected.schema
    )
    sorted_vectors = add_row_numbers(
        projected, ["label", "width", "lead", "digest"], "number"
    )

    compare = partial(_compare_tiles, axes=axes, threshold=threshold)
    tile_pairs = _find_candidate_tile_pairs(sorted_vectors, threshold, tile_rows)
    matches = checkpoint(
        tile_pairs.mapInArrow(compare, "number long, links long, a long, b long")
    )
    summary = (
        sorted_vectors.select("digest", "number", "node", "rows")
        .join(
            matches.groupBy("number").agg(F.sum("links").alias("links")),
            "number",
            "left",
        )
        .join(connected_components(measure(matches.where("a != b"))), "node", "left")
        .select(
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("rows") - 1).alias("links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    component = F.coalesce("component", "vec_id")
    digests = rows.select("vec_id", "digest")
    return skew_join(
        checkpoint(digests), summary, ["digest"], "left", spread_by=["vec_id"]
    ).select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Compute the principal axes of the vectors with the most common dimension.

    The axes are returned as columns in descending order of variance.
    """
    dim_counts = vectors.groupBy(F.size("vector").alias("width")).count()
    most_common = dim_counts.orderBy(F.desc("count"), "width").first()
    if most_common is None:
        return np.empty((0, 0))
    dim = most_common["width"]

    def sum_second_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _normalize_vectors(_to_matrix(batch["vector"]))
            total += unit_vectors.T @ unit_vectors
        flat_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": flat_indices, "sum": total.ravel()[flat_indices]}
        )

    partials = vectors.select("vector").where(F.size("vector") == dim)
    partials = partials.mapInArrow(sum_second_moments, "cell long, sum double")
    flat_indices, sums = partials.groupBy("cell").sum("sum").toArrow().columns
    moments = np.zeros((dim, dim))
    moments.flat[flat_indices.to_numpy()] = sums.to_numpy()
    return np.linalg.eigh(moments).eigenvectors[:, ::-1]


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float
) -> tuple:
    """Return the `left` and `right` row indices of pairs with cosine similarity >= `threshold`."""
    dim = left.shape[1]
    a, b = (
        (
            _normalize_vectors(side) @ axes
            if len(axes) == dim
            else _normalize_vectors(side)
        )
        for side in (left, right)
    )
    rows, columns = np.arange(len(a)), np.arange(len(b))
    products, start = np.zeros((len(a), len(b))), 0
    for stop in (dim // 4, dim // 2, dim):
        products += a[rows, start:stop] @ b[columns, start:stop].T
        suffix_norms = (
            np.linalg.norm(suffix, axis=1)
            for suffix in (a[rows, stop:], b[columns, stop:])
        )
        is_candidate = (
            products + np.outer(*suffix_norms) >= threshold - ROUNDING_TOLERANCE
        )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows, columns, start = rows[row_mask], columns[column_mask], stop
        products = products[row_mask][:, column_mask]

    indices = np.nonzero(products >= threshold - ROUNDING_TOLERANCE)
    rows, columns, is_match = (
        rows[indices[0]],
        columns[indices[1]],
        products[indices] >= threshold + ROUNDING_TOLERANCE,
    )
    for pair in np.flatnonzero(~is_match):
        x, y = _rescale_vectors(np.stack([left[rows[pair]], right[columns[pair]]]))
        is_match[pair] = x @ y / sqrt((x @ x) * (y @ y)) >= threshold
    return rows[is_match], columns[is_match]


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Add a 128-bit `digest` of each row's label and vector, or null if the row is invalid."""
    vector = F.col("embedding").cast("array<double>")
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    infinity = float("inf")
    is_valid = (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        # This also rejects vectors with a null element, for which the check evaluates to null.
        & ~F.array_contains(vector, float("nan"))
        & (min_value > -infinity)
        & (max_value < infinity)
        & ((min_value != 0) | (max_value != 0))
    )
    hashes = (F.hex(F.xxhash64(F.lit(seed), "label", vector)) for seed in (1, 2))
    digest = F.when(is_valid, F.concat_ws("-", *hashes))
    return embeddings.select(
        F.col("vec_id").cast("long"),
        "label",
        vector.alias("vector"),
        digest.alias("digest"),
    )


def _project_onto_first_axis(
    batches: Iterable[pa.RecordBatch], axes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dim_matches = Ragged.of_lists(batch["vector"]).sizes == len(axes)
        projections = np.zeros(len(batch))
        if dim_matches.any():
            projections[dim_matches] = (
                _normalize_vectors(_to_matrix(batch["vector"].filter(dim_matches)))
                @ axes[:, 0]
            )
        yield pa.record_batch([*batch.columns[:-1], projections], schema=batch.schema)


def _find_candidate_tile_pairs(
    sorted_vectors: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Find tile pairs that may contain a link, using the distance bound on linked unit vectors."""
    max_distance = sqrt(max(2 - 2 * threshold, 0)) + sqrt(ROUNDING_TOLERANCE)
    tiled = sorted_vectors.withColumn("place", F.expr(f"number DIV {tile_rows}"))
    tile_key = F.struct("label", "width", "place")
    # The next tile's minimum projection bounds this tile's projections, and so its search range.
    last_tile_in_range = F.expr(
        "max(place) OVER (PARTITION BY label, width ORDER BY low "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {max_distance}D FOLLOWING)"
    )
    upper_bound = F.lead("furthest").over(
        Window.partitionBy("label", "width").orderBy("place")
    )
    tile_ranges = (
        tiled.groupBy("label", "width", "place")
        .agg(F.min("lead").alias("low"))
        .withColumn("furthest", last_tile_in_range)
        .withColumn("last", F.coalesce(upper_bound, "place"))
        .repartition("label", "width", "place")
    )
    candidates = tile_ranges.withColumn(
        "partner", F.explode(F.sequence("place", "last"))
    )
    pairs = candidates.select(
        tile_key, F.struct("label", "width", F.col("partner").alias("place"))
    )
    members = F.collect_list(F.struct("number", "node", "rows", "vector"))
    return join_tile_pairs(pairs, tiled.groupBy(tile_key).agg(members))


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], axes: np.ndarray, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each linked vector's link count and an edge to its component root, per tile pair."""
    for batch in batches:
        for members, left_size in iter_tile_members(batch):
            row_numbers, nodes, counts = (
                members.field(name).to_numpy() for name in ("number", "node", "rows")
            )
            vectors = _to_matrix(members.field("vector"))
            right_start = left_size if left_size < len(counts) else 0
            a, b = find_similar_pairs(
                vectors[:left_size], vectors[right_start:], axes, threshold
            )
            a, b = a[a < b + right_start], b[a < b + right_start] + right_start
            n_links = np.bincount(a, counts[b], len(counts)) + np.bincount(
                b, counts[a], len(counts)
            )
            roots = nodes[label_components(len(nodes), a, b)]
            columns = {
                "number": row_numbers,
                "links": n_links.astype(np.int64),
                "a": nodes,
                "b": roots,
            }
            yield pa.record_batch(columns).filter(n_links > 0)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors losslessly by powers of two to avoid overflow or underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
