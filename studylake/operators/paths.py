"""Shortest paths in graphs that are mostly long chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, struct, when

from studylake.operators.skew import look_up
from studylake.sources.scratch import materialize, release

ROOT = ""
# Upper bound on shortest path length. Only a cycle with no incoming edges can reach it.
_MAX_PATH_LENGTH = 2**31


def distances_from_root(edges: DataFrame) -> DataFrame:
    """Return the shortest `distance` from each `graph`'s root to every other reachable `node`.

    `edges` has `graph`, `origin`, `target` and a positive `length`; node IDs are strings.

    Each iteration relaxes all edges, as in Bellman-Ford, so once no distance improves the result
    is exact, even with branches and cycles. Each iteration also bypasses nodes with in-degree 1
    (pointer jumping), which halves every chain: a chain of n edges takes about log2(n) iterations.
    """
    edges = _shortest_edges(edges)
    previous_stats = None
    while True:
        from_root = col("origin") == ROOT
        edge_count, reached_count, total_distance = edges.agg(
            count("*"),
            count_if(from_root),
            F.sum(when(from_root, col("length").cast("decimal(20,0)"))),
        ).first()
        if (
            reached_count == edge_count
            or (reached_count, total_distance) == previous_stats
        ):
            return edges.filter(from_root).select(
                "graph", col("target").alias("node"), col("length").alias("distance")
            )
        previous_stats = reached_count, total_distance
        previous_edges = edges
        edges = _shortest_edges(_extend_backwards(edges, edge_count))
        release(previous_edges)


def _shortest_edges(edges: DataFrame) -> DataFrame:
    is_valid = (col("origin") != col("target")) & (col("length") < _MAX_PATH_LENGTH)
    shortest = (
        edges.filter(is_valid)
        .groupBy("graph", "origin", "target")
        .agg(F.min(col("length").cast("bigint")).alias("length"))
    )
    return materialize(shortest, "edges")


def _extend_backwards(edges: DataFrame, edge_count: int) -> DataFrame:
    """Extend each non-root edge by an incoming edge of its origin, or drop it if there is none."""
    from_root = col("origin") == ROOT
    # ROOT sorts before all other nodes, so min() picks the edge from the root if one exists.
    incoming_edges = edges.groupBy("graph", col("target").alias("origin")).agg(
        count("*").alias("ways"), F.min(struct("origin", "length")).alias("way")
    )
    joined = look_up(
        edges.filter(~from_root),
        incoming_edges,
        edge_count,
        ["graph", "origin"],
        ["target"],
    )
    extended = struct("way.origin", (col("way.length") + col("length")).alias("length"))
    unchanged = struct("origin", "length")
    replacements = (
        when(col("ways") == 1, array(extended))
        .when(col("way.origin") == ROOT, array(extended, unchanged))
        .when(col("ways") > 1, array(unchanged))
    )
    return edges.filter(from_root).unionByName(
        joined.select("graph", "target", inline(replacements))
    )
