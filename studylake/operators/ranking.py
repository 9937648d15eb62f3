"""Helpers for the first or last row per key, ranks, grand totals and row numbers."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    max_by,
    min_by,
    row_number,
    struct,
)

from studylake.operators.skew import look_up
from studylake.sources.scratch import materialize


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by `order_by`, plus any `aggregates` over the key's rows.

    This is an aggregation, so each task reduces a key to one row before the shuffle.
    """
    return _row_per_key(min_by, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order_by`; see `first_per_key`."""
    return _row_per_key(max_by, df, keys, order_by, aggregates)


def with_rank(
    df: DataFrame,
    count_column: str,
    output_column: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Rank the rows of a materialized DataFrame by descending count; ties share a rank.

    Only the distinct counts are sorted. Counts that sum to n have fewer than sqrt(2n) distinct
    values, regardless of the number of rows.
    """
    keys = [*partition_by, count_column]
    tie_counts = df.groupBy(*keys).agg(count("*").alias("_ties"))
    running_count = F.sum("_ties").over(
        Window.partitionBy(*partition_by).orderBy(desc(count_column))
    )
    rank = running_count - col("_ties") + 1
    ranks = materialize(tie_counts.select(*keys, rank.alias(output_column)), "ranks")
    non_key_columns = [column for column in df.columns if column not in keys]
    return look_up(df, ranks, ranks.count(), keys, non_key_columns)


def summary_total(column: str) -> Column:
    """Sum a column over an unpartitioned window. Use on small summaries with one row per code."""
    return F.sum(column).over(Window.partitionBy())


def summary_place(*order_by: Column) -> Column:
    """Return 1-based row numbers for a summary that has one row per code or is already limited."""
    return row_number().over(Window.orderBy(*order_by))


def desc_nulls_last_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Return a total order for reports: `measure` descending, then `tie_breakers`, nulls last."""
    return [desc_nulls_last(measure), *map(asc_nulls_last, tie_breakers)]


def _row_per_key(
    selector: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    non_key_columns = [column for column in df.columns if column not in keys]
    aggregated = df.groupBy(*keys).agg(
        selector(struct(*non_key_columns), struct(*order_by)).alias("_row"), *aggregates
    )
    original_columns = [
        column if column in keys else f"_row.{column}" for column in df.columns
    ]
    return aggregated.select(*original_columns, *aggregated.columns[len(keys) + 1 :])
