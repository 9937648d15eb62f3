"""Deterministic, size-bounded sampling for fitting models and lookup tables."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, xxhash64

from studylake.operators.skew import broadcast_if_small
from studylake.sources.scratch import materialize


def bounded_sample(
    df: DataFrame, max_rows: int, max_bytes: int, balance_by: str | None = None
) -> DataFrame:
    """Sample up to `max_rows` distinct rows whose untruncated texts total at most `max_bytes`.

    Rows are selected in order of a hash of their values, returned in the `draw` column, so the
    sample does not depend on partitioning. `balance_by` stratifies the sample: each non-null value
    of that column contributes roughly the same number of rows, or all its rows if it has fewer.
    """
    sample_key = xxhash64(*df.columns) / 2.0**64 + 0.5
    text_bytes = coalesce(octet_length("text"), lit(0))
    if balance_by:
        class_counts = materialize(
            df.groupBy(balance_by).agg(count("*").alias("draw")), "classes"
        )
        df = df.join(broadcast_if_small(class_counts), balance_by)
        sample_key = sample_key * col("draw")
    keyed = df.filter(text_bytes <= max_bytes).withColumn("draw", sample_key)
    candidates = (
        keyed.groupBy("draw")
        .agg(F.max(text_bytes))
        .orderBy("draw")
        .limit(max_rows)
        .collect()
    )
    running_totals = accumulate(n_bytes for _, n_bytes in candidates)
    cutoff = max(
        (
            row.draw
            for row, total in zip(candidates, running_totals)
            if total <= max_bytes
        ),
        default=-1.0,
    )
    return keyed.filter(col("draw") <= cutoff).dropDuplicates(["draw"])
