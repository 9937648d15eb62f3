"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from studylake.operators.skew import look_up
from studylake.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with a representative node of its `component`.

    `edges` holds undirected edges in columns `one` and `other`. Each iteration merges every node
    into the highest-degree node among itself and its neighbours, breaking ties with a reseeded
    hash. A star contracts in one iteration and a path loses a constant fraction of its nodes, so
    the graph shrinks geometrically (compare Boegeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Nodes with only self-loops are omitted.
    """
    levels = []
    edges = _distinct_edges(edges)
    while max_nodes := 2 * edges.count():
        merges = materialize(
            _choose_merges(edges, max_nodes, seed=len(levels)), "merges"
        )
        levels.append((merges, max_nodes))
        previous_edges = edges
        edges = _distinct_edges(_relabel(edges, ["one", "other"], merges, max_nodes))
        release(previous_edges)
    labels, max_labels = (
        levels.pop() if levels else (edges.toDF("node", "component"), 0)
    )
    for merges, max_nodes in reversed(levels):
        labels = _relabel(merges, ["component"], labels, max_labels)
        max_labels = max_nodes
    return labels


def _distinct_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("one") != col("other"))
    canonical_edges = non_loop_edges.select(
        least("one", "other").alias("one"), greatest("one", "other").alias("other")
    )
    return materialize(canonical_edges.distinct(), "edges")


def _choose_merges(edges: DataFrame, max_nodes: int, seed: int) -> DataFrame:
    directed_edges = edges.toDF("node", "candidate").unionByName(
        edges.toDF("candidate", "node")
    )
    degrees = directed_edges.groupBy("candidate").agg(count("*").alias("degree"))
    neighbours = look_up(directed_edges, degrees, max_nodes, ["candidate"], ["node"])
    candidates = neighbours.unionByName(degrees.withColumn("node", col("candidate")))
    priority = struct("degree", xxhash64("candidate", lit(seed)), "candidate")
    return candidates.groupBy("node").agg(
        F.max(priority)["candidate"].alias("component")
    )


def _relabel(
    df: DataFrame, columns: list[str], labels: DataFrame, max_labels: int
) -> DataFrame:
    """Replace the nodes in `columns` with their labels, if any. Expects distinct rows in `df`."""
    joined = df
    for column in columns:
        other_columns = [name for name in df.columns if name != column]
        label_lookup = labels.toDF(column, f"{column}_label")
        joined = look_up(joined, label_lookup, max_labels, [column], other_columns)
    relabelled = {column: coalesce(f"{column}_label", column) for column in columns}
    return joined.withColumns(relabelled).select(*df.columns)
