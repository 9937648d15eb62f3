"""Joins and partitioning helpers for data whose size and skew are not known in advance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from studylake.sources.scratch import materialize

# Maximum number of rows to broadcast. Assumes narrow rows, such as a hash or a few numbers.
BROADCAST_ROWS = 500_000
MAX_SPLIT_POINTS = 2**16 - 1
_SPLIT_POINTS_PER_TASK = 8


def split_point_limit(spark: SparkSession) -> int:
    """Return the row limit for `sample_split_points`, based on cluster size, not data size."""
    task_count = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(2 * _SPLIT_POINTS_PER_TASK * task_count - 1, MAX_SPLIT_POINTS)


def sample_split_points(rows: DataFrame) -> DataFrame:
    """Return a small uniform sample of `rows`, which must be distinct, to use as split points.

    Split points only affect partitioning, never the result. Rows are sampled by hash, so a
    retried task selects the same ones.
    """
    limit = split_point_limit(rows.sparkSession)
    row_count = rows.agg(count("*")).scalar()
    uniform = xxhash64(*rows.columns) / 2.0**64 + 0.5
    return (
        rows.filter(uniform * row_count <= limit / 2)
        .orderBy(*rows.columns)
        .limit(limit)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on `keys` using null-safe equality, so that null keys match."""
    renamed = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def salted_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a `null_safe_join`, salting any hot keys in `rows`.

    Adaptive query execution cannot split a skewed join when one side comes straight from an
    aggregation, as per-key `facts` do. Here each hot key is spread over one salt bucket per
    split point sampled from it, and only the facts for those keys are replicated. The `row_id`
    columns identify a row within its key. `rows` is scanned more than once, so materialize it.
    """
    hot_keys = broadcast(
        sample_split_points(rows.select(*keys, *row_id))
        .groupBy(*keys)
        .agg(count("*").alias("_buckets"))
    )
    bucket_count = coalesce("_buckets", lit(1))
    salted_rows = null_safe_join(rows, hot_keys, keys, "left").select(
        *rows.columns, pmod(F.hash(*row_id), bucket_count).alias("_salt")
    )
    replicated_facts = null_safe_join(facts, hot_keys, keys, "left").select(
        *facts.columns, explode(sequence(lit(0), bucket_count - 1)).alias("_salt")
    )
    return null_safe_join(salted_rows, replicated_facts, [*keys, "_salt"], how).drop(
        "_salt"
    )


def look_up(
    rows: DataFrame,
    facts: DataFrame,
    most_facts: int,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join the narrow lookup table `facts` to `rows`, by broadcast if small, else `salted_join`.

    `most_facts` is an upper bound on the row count of `facts`.
    """
    if most_facts <= BROADCAST_ROWS:
        return null_safe_join(rows, broadcast(facts), keys, how)
    return salted_join(rows, facts, keys, row_id, how)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a narrow, materialized DataFrame can be broadcast. Triggers a count."""
    return df.count() <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table, such as a list of codes, if it is small enough."""
    return broadcast(df) if is_broadcastable(df) else df


def prefilter_history(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune the unique keys of `history` for a join, keeping at least those also in `batch`.

    A plain join shuffles the whole history however small the batch is. The keys of a small batch
    are instead broadcast to the history scan in a semi join. `batch` must be materialized.
    """
    row_count, min_key, max_key = batch.agg(
        count("*"), F.min(keys[0]), F.max(keys[0])
    ).first()
    # When keys increase over time, as IDs do, Parquet statistics skip most of the history.
    history_keys = history.select(*keys).filter(
        col(keys[0]).between(lit(min_key), lit(max_key))
    )
    if row_count > BROADCAST_ROWS:
        return history_keys
    return broadcast(
        history_keys.join(broadcast(batch.select(*keys)), list(keys), "left_semi")
    )


def anti_join_history(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of the materialized `batch` whose non-null keys are not in `history`."""
    history_keys = prefilter_history(history, batch, keys)
    return batch.join(history_keys, list(keys), "left_anti").select(*batch.columns)


def filter_new_ids(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Return the rows whose `id` is not in `history`. Rows are wide, so only IDs are compared."""
    new_ids = materialize(
        anti_join_history(rows.select("id"), history, ["id"]), "unseen"
    )
    id_count, min_id, max_id = new_ids.agg(count("*"), F.min("id"), F.max("id")).first()
    candidates = rows.filter(col("id").between(lit(min_id), lit(max_id)))
    return candidates.join(
        broadcast(new_ids) if id_count <= BROADCAST_ROWS else new_ids, "id", "left_semi"
    )


def filter_by_row_ids(
    df: DataFrame, selected_ids: DataFrame, id_count: int, id_column: str
) -> DataFrame:
    """Return the rows of a materialized DataFrame whose `id_column` is in `selected_ids`.

    The IDs come from `monotonically_increasing_id` and are packed into a bitmap, 64 consecutive IDs
    per word. The bitmap can often be broadcast when the ID list cannot, so unselected rows are
    never shuffled.
    """
    word_index = shiftright(id_column, 6).alias("_word")
    bit_mask = expr(f"shiftleft(1L, int({id_column} & 63))")
    bitmap = selected_ids.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    if id_count <= BROADCAST_ROWS or is_broadcastable(bitmap):
        bitmap = broadcast(bitmap)
    joined = df.select("*", word_index).join(bitmap, "_word")
    return joined.filter(col("_bits").bitwiseAND(bit_mask) != 0).select(*df.columns)


def use_all_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core if it has fewer; otherwise return it as is."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
