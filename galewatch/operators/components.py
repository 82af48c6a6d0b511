"""Connected components of a graph too large for a single task.

Each pass sorts the edges, splits them into chunks of bounded size and computes local components
within each chunk. Nodes that occur in several chunks link those components, and these cross-chunk
edges form a much smaller graph for the next pass.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.operators.joins import skew_join
from galewatch.plans.checkpoints import Measured, checkpoint, measure

CHUNK_EDGES = 2_000_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame | Measured,
    locality: Sequence[str] = (),
    chunk_edges: int = CHUNK_EDGES,
) -> DataFrame:
    """Label each `node` in the bigint edges (`a`, `b`) with the lowest node in its `component`.

    Sorting by the `locality` columns should co-locate connected edges, which saves passes without
    changing the result. `Measured` edges that fit into one chunk skip the sort.
    """
    label_partition = partial(_compute_local_components, chunk_edges=chunk_edges)
    if isinstance(edges, Measured):
        if edges.count <= chunk_edges:
            chunk_df = edges.rows.select("a", "b").coalesce(1)
            return chunk_df.mapInArrow(label_partition, "node long, component long")
        edges = edges.rows
    sorted_df = edges.select(
        *locality, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).orderBy(*locality, "a", "b")
    local_roots_df = sorted_df.select("a", "b").mapInArrow(
        label_partition, "node long, root long"
    )
    # A node has at most one root for each chunk that it occurs in.
    roots_df = checkpoint(
        local_roots_df.groupBy("node").agg(F.collect_set("root").alias("roots"))
    )
    labels_df = roots_df.select("node", F.array_min("roots").alias("component"))

    cross_chunk_edges = roots_df.select(
        F.array_min("roots").alias("a"), F.explode("roots").alias("b")
    )
    cross_chunk_edges = measure(cross_chunk_edges.where("a != b").distinct())
    if not cross_chunk_edges.count:
        return labels_df
    merged_df = connected_components(cross_chunk_edges, chunk_edges=chunk_edges).toDF(
        "component", "merged"
    )
    return skew_join(
        labels_df, merged_df, ["component"], "left", spread_by=["node"]
    ).select("node", F.coalesce("merged", "component").alias("component"))


def _compute_local_components(
    batches: Iterable[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches, chunk_edges):
        endpoints = np.stack([chunk["a"].to_numpy(), chunk["b"].to_numpy()])
        nodes, indexes = np.unique(endpoints, return_inverse=True)
        roots = nodes[label_components(len(nodes), *indexes.reshape(endpoints.shape))]
        yield pa.record_batch({"node": nodes, "root": roots})


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while buffer.num_rows >= chunk_size:
            yield buffer.slice(0, chunk_size)
            buffer = buffer.slice(chunk_size)
    if buffer is not None and buffer.num_rows:
        yield buffer


def label_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to n_nodes - 1 with the lowest node in their component, given edges (a, b)."""
    root = np.arange(n_nodes)
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
    return root
