"""Test generic operators against brute-force references, with settings that simulate large data."""

import itertools
import math
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from galewatch.operators.absences import find_absences
from galewatch.operators.components import connected_components
from galewatch.operators.joins import skew_join
from galewatch.operators.ordering import add_row_numbers, add_group_window_columns
from galewatch.schemas import DATE, DOUBLE, LONG, STRING, schema
from tests import rows

PLACES_SCHEMA = schema(id=LONG, day=DATE, lat=DOUBLE, lng=DOUBLE)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles keep multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def make_skewed_df(spark, row_count):
    """Return a DataFrame where about a third of the keys are 0 and a tenth are null."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 7 != 0, F.col("id") % 500)
    return spark.range(row_count).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_unsalted_join(spark, no_broadcasts, how):
    lookup_df = spark.range(600).select(
        (F.col("id") % 300).alias("key"), F.col("id").alias("value")
    )
    left_df = make_skewed_df(spark, 3000)
    joined_df = skew_join(left_df, lookup_df, ["key"], how, spread_by=["id"])
    assert rows.values(joined_df) == rows.values(left_df.join(lookup_df, "key", how))


def test_skew_join_distributes_hot_key_across_partitions(
    spark, no_broadcasts, many_partitions
):
    lookup_df = spark.range(500).withColumnRenamed("id", "key")
    joined_df = skew_join(
        make_skewed_df(spark, 30_000), lookup_df, ["key"], "left", spread_by=["id"]
    )
    partition_sizes = rows.values(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 4


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    numbered_df = add_row_numbers(
        make_skewed_df(spark, 2000), [F.desc_nulls_first("key"), "id"], "place"
    )
    expected = (
        make_skewed_df(spark, 2000).orderBy(F.desc_nulls_first("key"), "id").collect()
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.collect() == [
        (n, *row) for n, row in enumerate(expected, start=1)
    ]


def test_group_window_columns_are_computed_across_partitions(spark, many_partitions):
    input_df = make_skewed_df(spark, 900).withColumn(
        "label", F.when(F.col("id") % 5 > 0, -F.col("id"))
    )
    groups = {}
    for row in input_df.orderBy("id").collect():
        groups.setdefault(row.key, []).append((row.id, row.label))
    expected = [
        (
            item[0],
            index + 1,
            len(group),
            [None, *group][index],
            [*group, None][index + 1],
        )
        for group in groups.values()
        for index, item in enumerate(group)
    ]
    windowed_df = add_group_window_columns(input_df, ["key"], "id", ["label"])
    actual = rows.values(
        windowed_df, "id", "number", "group_size", "previous", "next", by="id"
    )
    assert actual == sorted(expected)


def test_find_absences_counts_missed_runs_and_ignores_non_members(spark):
    observations = [
        ("a", 10),
        ("a", 40),
        ("a", 40),
        ("b", 25),
        ("stranger", 30),
        (None, 50),
    ]
    observations_df = rows.make_dataframe(
        spark,
        schema(name=STRING, run=LONG),
        [{"name": n, "run": r} for n, r in observations],
    )
    members_df = rows.make_dataframe(
        spark, schema(name=STRING), [{"name": name} for name in "aabc"]
    )
    assert rows.values(
        find_absences(members_df, observations_df.select("run"), observations_df)
    ) == [
        *[("a", 25, 10, 1), ("a", 30, 10, 2), ("a", 50, 40, 1)],
        *[("b", 10, None, 1), ("b", 30, 25, 1), ("b", 40, 25, 2), ("b", 50, 25, 3)],
        *[("c", run, None, n) for n, run in enumerate([10, 25, 30, 40, 50], start=1)],
    ]


def reference_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


def test_chunked_connected_components_on_chain_star_and_random_edges(
    spark, many_partitions
):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [*itertools.pairwise(chain), *((999, leaf) for leaf in range(800, 950))]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    edges += [(-5, -5), (2**62, -7), (-7, 2**62)]
    edges_df = rows.make_dataframe(
        spark, schema(a=LONG, b=LONG), [{"a": a, "b": b} for a, b in edges]
    )
    actual = rows.values(connected_components(edges_df, chunk_edges=40))
    assert actual == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def distance_km(a, b):
    lat_a, lng_a, lat_b, lng_b = map(
        math.radians, (a["lat"], a["lng"], b["lat"], b["lng"])
    )
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lng_term))
    )


def generate_places(seed):
    """Generate sparse, dense, coincident, antimeridian and North Pole clusters of points."""
    rng = random.Random(seed)
    clusters = [(45, 7, 1.2), (45, 7, 0.001), (45.2, 7.1, 0.02), (45.3, 7, 0)]
    clusters += [(-16, 180, 0.8), (89.7, 0, 0.3)]
    places = [
        {
            "day": date(2024, 6, 1) + timedelta(days=rng.choice([0, 0, 1, 3])),
            "lat": lat + rng.uniform(-span, span),
            "lng": (lng + rng.uniform(-span, span) * (600 if lat > 89 else 1) + 180)
            % 360
            - 180,
        }
        for lat, lng, span in clusters
        for _ in range(90)
    ]
    return [
        place | {"id": n} for n, place in enumerate(rng.sample(places, len(places)))
    ]
