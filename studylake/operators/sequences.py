"""`lag`, `lead` and `row_number` for keys whose rows do not fit in one task.

A window partitioned by key sorts all rows of a key in a single task. Here each long sequence is
split into slices at sampled split points, and the window is partitioned by key and slice. Each
split point is included in both adjacent slices, so every row's neighbour is in the same slice and
one shuffle is enough. Row numbers are offset by the sizes of the preceding slices.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    inline,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
)

from studylake.operators.skew import split_point_limit, sample_split_points
from studylake.sources.scratch import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
# The partition ID is in the bits above them.
ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Number all rows of a materialized DataFrame from 1. Each task sorts and counts one range."""
    sorted_df = df.orderBy(*order_by).withColumn(
        output_column, monotonically_increasing_id()
    )
    sorted_df = materialize(sorted_df, "ranges")
    partition_id = shiftright(output_column, ROW_BITS)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = lit(np.fromiter(offsets, np.int64))[partition_id.cast("int")]
    return sorted_df.withColumn(
        output_column, offset + col(output_column) % 2**ROW_BITS
    )


class Sequences:
    """Window functions over a materialized DataFrame, partitioned by `keys`, sorted by `order_by`.

    These columns must be non-null and together unique. Each method takes the same set of rows,
    optionally with extra columns, so that expensive columns are computed only in the one pass that
    needs them.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        self._outline = df.select(*keys, *order_by)
        self._search_steps = split_point_limit(df.sparkSession).bit_length()
        self._cuts = broadcast(
            sample_split_points(self._outline)
            .groupBy(*keys)
            .agg(sort_array(collect_list(struct(*order_by))).alias("_cuts"))
        )
        self._window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)

    def with_previous(self, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Add values from the previous row. `columns` maps each new name to its source column."""
        lag_columns = [
            lag(source).over(self._window).alias(alias)
            for alias, source in columns.items()
        ]
        lagged = self._overlapping_slices(df).select(
            *df.columns, *lag_columns, "_opens_slice"
        )
        return lagged.filter(~col("_opens_slice")).drop("_opens_slice")

    def with_position(
        self,
        df: DataFrame,
        output_column: str,
        following: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Number each key's rows from 1, and add the `following` columns from the next row."""
        following = following or {}
        numbered = self._overlapping_slices(df).withColumns(
            {
                "_place": row_number().over(self._window),
                **{
                    alias: lead(source).over(self._window)
                    for alias, source in following.items()
                },
            }
        )
        position = col("_place") + coalesce("_offset", lit(0))
        return (
            numbered.filter(~col("_closes_slice"))
            .join(broadcast(self._offsets()), [*self._keys, "_slice"], "left")
            .select(*df.columns, position.alias(output_column), *following)
        )

    def _overlapping_slices(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Assign each row a `_slice`. A split point ends one slice and its copy starts the next."""
        sort_key = struct(*self._order)
        slice_index = col("_passed")
        indexed = df.join(self._cuts, self._keys, how).withColumn("_passed", lit(0))
        # Binary search for the number of split points before the row. It is unrolled so that it
        # stays in the join's generated code, which reads the broadcast array without copying it.
        for step in reversed(range(self._search_steps)):
            is_after_split = get("_cuts", slice_index + (2**step - 1)) < sort_key
            indexed = indexed.withColumn(
                "_passed", slice_index + when(is_after_split, 2**step).otherwise(0)
            )
        is_split_point = get("_cuts", slice_index).eqNullSafe(sort_key)

        def assign_slice(is_copy: bool) -> Column:
            return struct(
                (slice_index + int(is_copy)).alias("_slice"),
                lit(is_copy).alias("_opens_slice"),
                (is_split_point & lit(not is_copy)).alias("_closes_slice"),
            )

        original = assign_slice(is_copy=False)
        copy = assign_slice(is_copy=True)
        assignments = when(is_split_point, array(original, copy)).otherwise(
            array(original)
        )
        return indexed.select(*df.columns, inline(assignments))

    def _offsets(self) -> DataFrame:
        """Return the row offset of each slice of a split key: at most two rows per split point."""
        sizes = (
            self._overlapping_slices(self._outline, "inner")
            .groupBy(*self._keys, "_slice")
            .agg(count_if(~col("_closes_slice")).alias("_size"))
        )
        running_count = F.sum("_size").over(
            Window.partitionBy(*self._keys).orderBy("_slice")
        )
        return sizes.select(
            *self._keys, "_slice", (running_count - col("_size")).alias("_offset")
        )
