"""Tests that skew-resistant operators match naive implementations and distribute hot keys."""

import math
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lead,
    lit,
    nullif,
    pmod,
    rank,
    row_number,
    spark_partition_id,
    when,
)

from studylake.operators import proximity, skew
from studylake.operators.components import connected_components
from studylake.operators.paths import ROOT, distances_from_root
from studylake.operators.proximity import sum_within_radius
from studylake.operators.ranking import first_per_key, last_per_key, with_rank
from studylake.operators.sequences import Sequences
from tests.support import to_multiset, physical_plan, rows, settings

ROW_COUNT = 6000
# Disable partition coalescing and automatic broadcast joins to simulate a large table.
LARGE_DATASET_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def events(spark):
    """Return skewed events: half have key 0, and most of those share one `moment` value."""
    id_col = col("id")
    return spark.range(ROW_COUNT).select(
        "id",
        when(id_col % 2 == 0, 0).otherwise(id_col % 701).alias("key"),
        when(id_col % 5 > 0, 50)
        .otherwise(pmod(F.hash(id_col), lit(100)))
        .alias("moment"),
    )


def largest_task_share(df) -> float:
    partition_sizes = to_multiset(
        row[:1] for row in rows(df, spark_partition_id(), "*")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_sequences_match_native_window_functions(events):
    sequences = Sequences(events, ["key"], ["moment", "id"])
    window = Window.partitionBy("key").orderBy("moment", "id")
    assert to_multiset(
        rows(sequences.with_previous(events, {"before": "id"}))
    ) == to_multiset(rows(events, "*", lag("id").over(window)))
    assert to_multiset(
        rows(sequences.with_position(events, "place", following={"after": "id"}))
    ) == to_multiset(
        rows(events, "*", row_number().over(window), lead("id").over(window))
    )


def test_sequences_when_every_row_is_a_split_point(spark):
    small_df = spark.range(5).withColumn("key", col("id") > 0)
    numbered_df = Sequences(small_df, ["key"], ["id"]).with_position(
        small_df, "place", {"after": "id"}
    )
    expected = [(0, 1, None), (1, 1, 2), (2, 2, 3), (3, 3, 4), (4, 4, None)]
    assert sorted(rows(numbered_df, "id", "place", "after")) == expected


def test_sequences_distribute_hot_key_across_partitions(spark, events):
    with settings(spark, LARGE_DATASET_CONF):
        sequences = Sequences(events, ["key"], ["moment", "id"])
        lagged_df = sequences.with_previous(events, {"before": "id"})
        assert largest_task_share(lagged_df) < 0.15


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_is_exact_and_distributes_hot_key(spark, events, hot_key):
    events = events.withColumn(
        "key", when(col("key") != 0, col("key")).otherwise(hot_key)
    )
    lookup = {key: f"fact {key}" for key in [hot_key, *range(1, 600)]}
    with settings(spark, LARGE_DATASET_CONF):
        lookup_df = spark.createDataFrame(lookup.items(), "key bigint, fact string")
        joined_df = skew.salted_join(events, lookup_df, ["key"], ["id"], "left")
        assert to_multiset(rows(joined_df)) == to_multiset(
            (*row, lookup.get(row[1])) for row in rows(events)
        )
        assert largest_task_share(joined_df) < 0.15


def test_split_points_are_bounded_and_independent_of_partitioning(spark, events):
    split_points = rows(skew.sample_split_points(events))
    assert 0 < len(split_points) <= skew.split_point_limit(spark)
    assert rows(skew.sample_split_points(events.repartition(3))) == split_points


@pytest.mark.parametrize(("limit", "broadcasts"), [(10, True), (9, False)])
def test_broadcasts_only_within_row_threshold(spark, monkeypatch, limit, broadcasts):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", limit)
    batch_df = spark.range(95, 105)
    history_df = spark.range(100)
    with settings(spark, LARGE_DATASET_CONF):
        unmatched_df = skew.anti_join_history(batch_df, history_df, ["id"])
        joined_df = history_df.join(skew.broadcast_if_small(batch_df), "id")
        assert sorted(rows(unmatched_df)) == [(row_id,) for row_id in range(100, 105)]
        assert [
            "Broadcast" in physical_plan(df) for df in (unmatched_df, joined_df)
        ] == [broadcasts] * 2
        lookup_df = batch_df.toDF("key")
        enriched_df = skew.look_up(
            history_df.withColumn("key", col("id")), lookup_df, 10, ["key"], ["id"]
        )
        assert ("SortMergeJoin" in physical_plan(enriched_df)) is not broadcasts


def test_first_and_last_per_key_preserve_nulls(spark):
    df = spark.createDataFrame(
        [(2, "a", None), (1, "a", "x"), (1, None, "y")], "n int, key string, v string"
    )
    assert to_multiset(rows(first_per_key(df, ["key"], ["n"]))) == to_multiset(
        [(1, "a", "x"), (1, None, "y")]
    )
    assert to_multiset(rows(last_per_key(df, ["key"], ["n"]))) == to_multiset(
        [(2, "a", None), (1, None, "y")]
    )


def test_rank_matches_native_window_function(events):
    df = events.select(nullif(col("id") % 3, lit(0)).alias("group"), "moment")
    expected_rank = rank().over(Window.partitionBy("group").orderBy(desc("moment")))
    assert to_multiset(rows(with_rank(df, "moment", "rank", ["group"]))) == to_multiset(
        rows(df, "*", expected_rank)
    )


def compute_bfs_distances(edges, start) -> dict:
    adjacency = defaultdict(list)
    for origin, target in edges:
        adjacency[origin].append(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = Random(1)
    edges = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 400)]
    edges += [tuple(rng.sample(range(500, 700), 2)) for _ in range(110)]
    nodes_by_component = defaultdict(set)
    labels_df = connected_components(spark.createDataFrame(edges, "one int, other int"))
    for node, component in rows(labels_df):
        nodes_by_component[component].add(node)
    undirected_edges = edges + [edge[::-1] for edge in edges]
    expected = {
        frozenset(compute_bfs_distances(undirected_edges, node)) for node, _ in edges
    }
    assert set(map(frozenset, nodes_by_component.values())) == expected


def test_connected_components_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    edges = [(0, n) for n in range(1, 200)] + [
        (199, 200),
        (200, 201),
        (300, 301),
        (400, 400),
    ]
    labels = dict(
        rows(connected_components(spark.createDataFrame(edges, "one int, other int")))
    )
    assert labels == dict.fromkeys(range(202), labels[0]) | dict.fromkeys(
        [300, 301], labels[300]
    )
    assert labels[0] != labels[300]


def test_distances_from_root_with_chains_branches_and_cycles(spark):
    rng = Random(2)
    nodes = [ROOT, *map(str, range(300))]
    graphs = {
        0: list(zip(nodes, nodes[1:])) + [("250", "20"), ("40", "40"), ("100", "180")],
        1: [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("x", "y")],
    }
    for graph_id in range(2, 20):
        graphs[graph_id] = [
            (rng.choice(nodes[:25]), rng.choice(nodes[1:25])) for _ in range(45)
        ]
    edges_df = spark.createDataFrame(
        [(graph_id, *edge, 1) for graph_id, edges in graphs.items() for edge in edges],
        "graph int, origin string, target string, length int",
    )
    assert to_multiset(rows(distances_from_root(edges_df))) == to_multiset(
        (graph_id, node, distance)
        for graph_id, edges in graphs.items()
        for node, distance in compute_bfs_distances(edges, ROOT).items()
        if node != ROOT
    )


@pytest.mark.parametrize("radius_km", [0.001, 50, 3000, 25000])
def test_sum_within_radius_matches_haversine_reference(spark, radius_km):
    rng = Random(3)
    points = [(90.0, 0.0), (90.0, 120.0), (5.0, 180.0), (5.0, -180.0)]
    for lat, lon, lon_spread in [
        (0, 0, 1),
        (5, 179, 1),
        (5, -179, 1),
        (89, 0, 180),
        (-89, 0, 180),
    ]:
        points += [
            (lat + rng.uniform(-1, 1), lon + rng.uniform(-lon_spread, lon_spread))
            for _ in range(30)
        ]
    # Place two clusters about 50 km apart so the radius boundary crosses the grid cells of both.
    points += [
        (30 + rng.uniform(0, 0.1), lon) for lon in (0.0, 0.515) for _ in range(30)
    ]

    def haversine_km(point_a, point_b) -> float:
        lat1, lon1, lat2, lon2 = map(math.radians, (*point_a, *point_b))
        lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        haversine = math.sin((lat2 - lat1) / 2) ** 2 + lon_term
        return 2 * 6371 * math.asin(min(1, math.sqrt(haversine)))

    sites = {(item, *point) for point in points for item in rng.sample(range(300), 2)}
    sites_df = spark.createDataFrame(
        sorted(sites), "item int, latitude double, longitude double"
    )
    expected = [
        (
            *center,
            sum(
                {
                    item
                    for item, *point in sites
                    if haversine_km(center, point) <= radius_km
                }
            ),
        )
        for center in points
    ]
    totals_df = sum_within_radius(
        sites_df.withColumn("weight", col("item")), ["weight"], radius_km
    )
    assert to_multiset(rows(totals_df)) == to_multiset(expected)


def test_sum_within_radius_handles_dense_cluster_without_pairwise_comparisons(spark):
    id_col, num_points = col("id"), 100_000
    sites_df = spark.range(num_points).select(
        id_col.alias("item"),
        (48 + id_col % 317 / 2000).alias("latitude"),
        (2 + id_col % 331 / 2000).alias("longitude"),
        lit(1).alias("weight"),
    )
    totals_df = sum_within_radius(sites_df, ["weight"], 50)
    assert rows(totals_df.groupBy("weight").count()) == [(num_points, num_points)]


def test_sum_within_radius_is_exact_and_subquadratic_at_radius_boundary(
    spark, monkeypatch
):
    comparison_counts = []
    original_look_up = proximity.look_up

    def look_up_spy(*args):
        joined_df = original_look_up(*args)
        comparison_counts[-1] += joined_df.count() if "item" in joined_df.columns else 0
        return joined_df

    monkeypatch.setattr(proximity, "look_up", look_up_spy)
    for num_points in (1000, 4000):
        lat, lon = np.random.default_rng(num_points).uniform(0, 0.02, (2, num_points))
        lat[::2] += math.degrees(50 / 6371)
        sites = list(
            zip(range(num_points), lat.tolist(), lon.tolist(), [1] * num_points)
        )
        sites_df = spark.createDataFrame(
            sites, "item int, latitude double, longitude double, n int"
        )
        comparison_counts.append(0)
        totals = dict(rows(sum_within_radius(sites_df, ["n"], 50), "latitude", "n"))
        lat_rad = np.radians(lat)
        lon_rad = np.radians(lon)
        lon_term = (
            np.outer(np.cos(lat_rad), np.cos(lat_rad))
            * np.sin((lon_rad[:, None] - lon_rad) / 2) ** 2
        )
        distances_km = (
            2
            * 6371
            * np.arcsin(
                np.sqrt(np.sin((lat_rad[:, None] - lat_rad) / 2) ** 2 + lon_term)
            )
        )
        assert totals == dict(zip(lat, (distances_km <= 50).sum(axis=1)))
    # The input size doubles twice; an all-pairs comparison would quadruple the work each time.
    assert comparison_counts[1] < 3.2**2 * comparison_counts[0]
