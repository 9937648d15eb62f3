"""Shared deduplication and append steps for documents that already have a key and content hash."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from studylake.ingest.store import RawStore
from studylake.operators.ranking import first_per_key
from studylake.operators.skew import (
    sample_split_points,
    prefilter_history,
    filter_by_row_ids,
)
from studylake.sources.scratch import materialize


@dataclass(frozen=True)
class LoadResult:
    """Result of a load: candidates `missing` from the store (no `raw_json`) and rows `added`."""

    missing: DataFrame
    added: DataFrame


def find_missing_documents(
    candidates_df: DataFrame, raw_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest candidate for each content hash that is not in `raw_df`.

    `candidates_df` should be materialized. Its `raw_json` column is neither read nor returned.
    """
    hashed_df = candidates_df.drop("raw_json").dropna(subset=["content_hash"])
    existing_df = prefilter_history(raw_df, hashed_df, ["content_hash"])
    deduped_df = first_per_key(hashed_df, ["content_hash"], order_by)
    return deduped_df.join(existing_df, "content_hash", "left_anti").select(
        *hashed_df.columns
    )


def load_documents(
    store: RawStore,
    candidates_df: DataFrame,
    order_by: Sequence[str],
    num_batches: int = 1,
    max_batches: int | None = None,
) -> LoadResult:
    """Append the candidates selected by `find_missing_documents`, creating the store if needed.

    `candidates_df` must have every raw column except `id`, plus the `order_by` columns. Candidates
    are materialized without repartitioning, and only the missing documents are shuffled.

    A large load can be split into `num_batches` commits so that a crash loses only the current
    batch. `max_batches` stops the load early. A rerun appends the remaining documents and needs no
    state other than the store.
    """
    first_commit = store.create().next_commit()
    indexed_df = candidates_df.withColumn("candidate", monotonically_increasing_id())
    indexed_df = materialize(indexed_df, "candidates")
    missing_df = materialize(
        find_missing_documents(indexed_df, store.read_known(), order_by), "missing"
    )
    commits: list[int] = []
    for batch_df in _split_into_ranges(missing_df, order_by, num_batches)[:max_batches]:
        if row_count := batch_df.count():
            commits.append(first_commit + len(commits))
            store.append(
                filter_by_row_ids(indexed_df, batch_df, row_count, "candidate"),
                row_count,
                order_by,
                commits[-1],
            )
    return LoadResult(missing_df, store.read_commits(commits))


def _split_into_ranges(
    df: DataFrame, order_by: Sequence[str], num_ranges: int
) -> list[DataFrame]:
    """Split `df` into at most `num_ranges` contiguous, non-empty ranges of roughly equal size."""
    if num_ranges == 1:
        return [df]
    keys_df = df.select(*order_by)
    # Collect bounds as strings to avoid the time zone conversion applied to Python datetimes.
    split_points = (
        sample_split_points(keys_df)
        .select(*(col(name).cast("string") for name in order_by))
        .collect()
    )
    indexes = sorted(
        {len(split_points) * i // num_ranges for i in range(1, num_ranges)} - {0}
    )
    bounds = [
        struct(*map(lit, split_points[index])).cast(keys_df.schema) for index in indexes
    ]
    at_or_above = [
        lit(True),
        *(struct(*order_by) >= bound for bound in bounds),
        lit(False),
    ]
    return [df.filter(lower & ~upper) for lower, upper in pairwise(at_or_above)]
