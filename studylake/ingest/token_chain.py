"""Order a run's pages by following pagination tokens rather than page numbers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lag,
    lit,
    nullif,
    row_number,
    sha2,
    struct,
    when,
)

from studylake.ingest.pages import PAGE_KEY, page_inventory
from studylake.ingest.runs import PAGES_PER_BLOCK
from studylake.operators.paths import ROOT, distances_from_root
from studylake.operators.skew import look_up
from studylake.sources.scratch import materialize


def page_positions(pages_df: DataFrame) -> DataFrame:
    """Return each page's position in its run's token chain and whether it matches `page_no`.

    Tokens are graph nodes, and each page is an edge from its request token to its next page
    token. This avoids a many-to-many join between pages that share a token.
    """
    edges_df = materialize(
        page_inventory(pages_df, "page_token").select(
            *PAGE_KEY,
            coalesce(_token_node_id("page_token"), lit(ROOT)).alias("origin"),
            _token_node_id("next_page_token").alias("target"),
        ),
        "page_links",
    )
    edge_count = edges_df.count()
    join_keys = ["run_id", "origin"]
    distances_df = distances_from_root(
        _build_contracted_edges(edges_df, edge_count)
    ).toDF(*join_keys, "distance")
    position = when(col("origin") == ROOT, 1).otherwise(col("distance") + 1).cast("int")
    return look_up(edges_df, distances_df, edge_count, join_keys, ["page_no"]).select(
        *PAGE_KEY,
        position.alias("chain_position"),
        position.eqNullSafe(col("page_no")).alias("in_order"),
    )


def _token_node_id(token_col: str) -> Column:
    """Hash a token to a fixed-length node ID, so that row count bounds the broadcast size."""
    return sha2(nullif(token_col, lit("")), 256)


def _build_contracted_edges(edges_df: DataFrame, edge_count: int) -> DataFrame:
    """Build the token graph's weighted edges, contracting each chain of in-order pages.

    Most pages are requested with a token that only the previous page returned. The only path to
    such a page runs through its whole chain, so its edge can start at the head of the chain. Page
    numbers are only used to find these shortcuts, which preserve distances and leave few
    iterations to run.
    """
    non_loop_df = edges_df.filter(col("target") != col("origin"))
    duplicate_tokens_df = (
        non_loop_df.groupBy("run_id", col("target").alias("origin"))
        .agg(count("*").alias("issuers"))
        .filter(col("issuers") > 1)
    )
    flagged_df = look_up(
        non_loop_df, duplicate_tokens_df, edge_count, ["run_id", "origin"], ["page_no"]
    )
    flagged_df = flagged_df.withColumn("block", floor(col("page_no") / PAGES_PER_BLOCK))
    block_window = Window.partitionBy("run_id", "block").orderBy("page_no")
    continues_chain = col("issuers").isNull() & lag("target").over(
        block_window
    ).eqNullSafe(col("origin"))
    steps_df = flagged_df.withColumns(
        {"follows": continues_chain, "step": row_number().over(block_window)}
    )
    chain_start = F.max(when(~col("follows"), struct("step", "origin"))).over(
        block_window
    )
    return steps_df.withColumn("start", chain_start).select(
        col("run_id").alias("graph"),
        "start.origin",
        "target",
        (col("step") - col("start.step") + 1).alias("length"),
    )
