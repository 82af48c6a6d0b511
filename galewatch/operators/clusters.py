"""Cluster points that are linked, directly or transitively, by proximity in space and time.

To avoid an all-pairs comparison, points are binned into grid cells small enough that all points in
the same cell and day are guaranteed to be linked, so each cell becomes a single graph node. Only a
fixed number of neighbouring cells can be in range, and one close pair of points connects two cells.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galewatch.functions import geo
from galewatch.operators.components import connected_components
from galewatch.operators.joins import skew_join
from galewatch.operators.neighbours import nearest
from galewatch.plans.checkpoints import Measured, checkpoint, measure
from galewatch.plans.execution import run_concurrently

# A cell's diagonal is the linking distance, so linked cells are at most two apart on each axis.
SEARCH_RADIUS_CELLS = 2

# Blocks are the join key for neighbouring cells; the much larger tiles sort edges for locality.
BLOCK_SIDE = 2 * SEARCH_RADIUS_CELLS
TILE_SIDE = 64


def cluster_points(
    points_df: DataFrame, radius_km: float, max_days_apart: int
) -> DataFrame:
    """Add a `cluster` column holding the lowest `id` in each point's connected component.

    Points have a unique `id`, a `day` and a `position`. Two points are linked if they are within
    `radius_km` and `max_days_apart` of each other.
    """
    max_chord = geo.chord_of(radius_km) + geo.TOLERANCE_KM
    position = F.col("position")
    binned_df = checkpoint(
        points_df.withColumn("_cell", geo.cell_of(position, max_chord / math.sqrt(3)))
    )
    cells = measure(
        binned_df.groupBy("day", "_cell").agg(
            F.min("id").alias("node"),
            geo.first_point(position, "id").alias("_sample"),
            geo.bounding_box(position).alias("_box"),
        )
    )
    with_nodes_df = skew_join(binned_df, cells, ["day", "_cell"], spread_by=["id"])
    cell_points_df, pairs_df = run_concurrently(
        points_df.sparkSession,
        lambda: checkpoint(with_nodes_df.select(*points_df.columns, "node")),
        lambda: checkpoint(
            _find_candidate_cell_pairs(cells, max_chord, max_days_apart)
        ),
    )

    edges_df = pairs_df.where("certain").drop("certain")
    edges_df = edges_df.unionByName(
        _verify_cell_pairs(pairs_df.where("NOT certain"), cell_points_df, radius_km)
    )
    components_df = connected_components(edges_df, locality=["tile", "day"])
    return skew_join(
        cell_points_df, components_df, ["node"], "left", spread_by=["id"]
    ).select(*points_df.columns, F.coalesce("component", "node").alias("cluster"))


def _find_candidate_cell_pairs(
    cells: Measured, max_chord: float, max_days_apart: int
) -> DataFrame:
    """Find cell pairs with bounding boxes in range; `certain` if their sample points are too."""
    cell = F.col("_cell")
    summary = F.struct("day", "node", "_sample", "_box")
    right_df = cells.rows.select(
        "day", geo.cell_of(cell, BLOCK_SIDE).alias("block"), summary.alias("host")
    )
    days = F.array(
        *(F.date_add("guest.day", offset) for offset in range(max_days_apart + 1))
    )
    left_df = cells.rows.select(
        summary.alias("guest"),
        geo.cell_of(cell, TILE_SIDE).alias("tile"),
        F.explode(geo.cells_around(cell, SEARCH_RADIUS_CELLS, BLOCK_SIDE)).alias(
            "block"
        ),
    ).withColumn("day", F.explode(days))

    # A block has a fixed number of cells, so this join cannot have hot keys.
    left_cell = F.col("guest")
    right_cell = F.col("host")
    return (
        left_df.join(right_df, ["day", "block"])
        .where(
            (left_cell["day"] < right_cell["day"])
            | (left_cell["node"] < right_cell["node"])
        )
        .where(geo.least_chord(left_cell["_box"], right_cell["_box"]) <= max_chord)
        .select(
            "tile",
            "day",
            left_cell["node"].alias("a"),
            right_cell["node"].alias("b"),
            (
                geo.chord_between(left_cell["_sample"], right_cell["_sample"])
                <= max_chord
            ).alias("certain"),
        )
    )


def _verify_cell_pairs(
    pairs_df: DataFrame, cell_points_df: DataFrame, radius_km: float
) -> DataFrame:
    """Return the pairs where a point in cell `a` is within `radius_km` of a point in cell `b`."""
    left_points_df = cell_points_df.select(F.col("node").alias("a"), "id", "position")
    query_points_df = skew_join(
        left_points_df, pairs_df, ["a"], spread_by=["id"]
    ).select("b", F.struct("id", "a", "tile", "day").alias("seeker_id"), "position")
    targets_df = cell_points_df.select(
        F.col("node").alias("b"), F.col("id").alias("target_id"), "position"
    )
    matches_df = nearest(
        query_points_df, targets_df, within=["b"], count=1, radius_km=radius_km
    )
    return matches_df.select(
        "seeker_id.tile", "seeker_id.day", "seeker_id.a", "b"
    ).distinct()
