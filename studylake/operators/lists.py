"""Helpers to deduplicate, count and explode the elements of array columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    explode,
    lit,
)


def distinct_values(values: Column | str) -> Column:
    """Return the distinct non-null elements of an array, or an empty array if it is null."""
    return coalesce(array_except(values, array(lit(None))), array())


def length(values: Column | str) -> Column:
    """Return the size of an array, including nulls and duplicates, or 0 if it is null."""
    return coalesce(array_size(values), lit(0)).cast("bigint")


def explode_arrays(
    rows: DataFrame, keep: Sequence[str] = (), **arrays: Column
) -> DataFrame:
    """Explode string arrays to one row per element, with `keep`, `kind` (array name) and `value`.

    All arrays can then be counted in one scan and one aggregation, without a Cartesian product.
    """
    selected = rows.select(
        *keep, *(values.alias(name) for name, values in arrays.items())
    )
    unpivoted = selected.unpivot(list(keep), list(arrays), "kind", "values")
    return unpivoted.select(*keep, "kind", explode("values").alias("value"))
