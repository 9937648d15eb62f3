"""Exact top-k maximum inner product search, using branch and bound over dimensions.

Candidates use a columnar layout. Scores are accumulated one block of dimensions at a time, and the
contribution of the remaining dimensions is bounded by the product of the two residual norms. Pairs
that can no longer reach a query's k-th best score are pruned, and the rest are compacted (based on
de Vries, Mamoulis, Nes and Kersten, "Efficient k-NN search on vertically decomposed data", 2002).

Queries and candidates are hash-partitioned into groups of bounded size, and each task processes one
group of each. Nothing is broadcast or collected, so both sides can be arbitrarily large.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from studylake.llm.arrays import Ragged, concat_ranges
from studylake.llm.tasks import Columns, map_cogroups

# Vector components per query or candidate group (16 MiB of values).
GROUP_COMPONENTS = 2**21
DIMENSION_BLOCKS = 8

_QUERY_BATCH_SIZE = 64
_CANDIDATE_BATCH_SIZE = 2048
# Sparse scoring is faster than dense once at most this fraction of the pairs remains.
_SPARSE_THRESHOLD = 1 / 16


def quantize(vector: Column, scale: float) -> Column:
    """Multiply each component by `scale` and floor it; return null if any is null or non-finite."""
    all_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    group_components: int = GROUP_COMPONENTS,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both DataFrames have a `vec_id` and an integer `vector`. A query never matches its own id, ties
    go to the smaller id, and shorter vectors are zero-padded. Rows with a null id, vector or
    component are ignored. Duplicate candidates are ranked separately. Queries are deduplicated,
    and different queries with the same id share one ranking. Scores are clamped to the int64
    range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries).distinct()
    candidates = _filter_valid_vectors(candidates)
    query_groups = _count_groups(queries, group_components)
    cores = queries.sparkSession.sparkContext.defaultParallelism
    candidate_groups = max(
        _count_groups(candidates, group_components), cores // query_groups
    )

    def assign_group(n_groups: int) -> Column:
        return pmod(xxhash64("vec_id", "vector"), lit(n_groups))

    def replicate(df: DataFrame, n_groups: int) -> DataFrame:
        replica_ids = sequence(lit(0).cast("long"), lit(n_groups - 1))
        return df.withColumn("each", explode(replica_ids))

    def search(query_table: pa.Table, candidate_table: pa.Table) -> Iterator[Columns]:
        if len(query_table) and len(candidate_table):
            yield from _search_tile(query_table, candidate_table, k)

    replica_id = col("each")
    tile_top_k = map_cogroups(
        replicate(queries, candidate_groups).select(
            (assign_group(query_groups) * candidate_groups + replica_id).alias("tile"),
            "vec_id",
            "vector",
        ),
        replicate(candidates, query_groups).select(
            (replica_id * candidate_groups + assign_group(candidate_groups)).alias(
                "tile"
            ),
            "vec_id",
            "vector",
        ),
        "tile",
        search,
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("vector").cast("array<long>").alias("vector"),
    )
    return typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _count_groups(df: DataFrame, group_components: int) -> int:
    n_components = df.agg(F.sum(size("vector") + 1)).first()[0] or 1
    return math.ceil(n_components / group_components)


@dataclass(frozen=True)
class _Vectors:
    """Components indexed by (block, dimension, vector), with residual norms after each block."""

    ids: np.ndarray
    blocks: np.ndarray
    remaining: np.ndarray

    @classmethod
    def lay_out(
        cls, ids: np.ndarray, vectors: Ragged, width: int, dtype: type
    ) -> "_Vectors":
        columns = np.zeros((DIMENSION_BLOCKS * width, len(ids)), dtype)
        columns[concat_ranges(0, vectors.sizes), vectors.owners] = vectors.values
        blocks = columns.reshape(DIMENSION_BLOCKS, width, len(ids))
        squared_norms = np.square(blocks.astype(float, copy=False)).sum(axis=1)
        residual_norms = np.zeros_like(squared_norms)
        # The margin prevents rounding errors from making a bound too tight.
        residual_norms[:-1] = np.sqrt(np.cumsum(squared_norms[:0:-1], axis=0)[::-1]) * (
            1 + 1e-9
        )
        return cls(ids, blocks, residual_norms)

    def __getitem__(self, index: slice) -> "_Vectors":
        return _Vectors(
            self.ids[index], self.blocks[:, :, index], self.remaining[:, index]
        )


def _search_tile(
    query_table: pa.Table, candidate_table: pa.Table, k: int
) -> Iterator[Columns]:
    sides = [
        (t["vec_id"].to_numpy(), Ragged.from_arrow(t["vector"]))
        for t in (query_table, candidate_table)
    ]
    width = max(
        -(-int(vectors.sizes.max()) // DIMENSION_BLOCKS) for _, vectors in sides
    )
    # Doubles add integers exactly below 2**53. Larger scores need arbitrary-precision Python ints.
    score_bound = math.prod(
        math.sqrt(v.sum(np.square(v.values, dtype=float)).max()) for _, v in sides
    )
    dtype = float if score_bound < 2**51 else object
    queries, candidates = (_Vectors.lay_out(*side, width, dtype) for side in sides)
    for start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
        yield _search_top_k(queries[start : start + _QUERY_BATCH_SIZE], candidates, k)


def _search_top_k(queries: _Vectors, candidates: _Vectors, k: int) -> Columns:
    """Scan candidates in growing batches, starting small to get good pruning thresholds early."""
    rows = ids = scores = np.zeros(0, np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    start = 0
    batch_size = min(4 * k, _CANDIDATE_BATCH_SIZE)
    while start < len(candidates.ids):
        matches = _find_pairs_above_threshold(
            queries, candidates[start : start + batch_size], thresholds
        )
        rows, ids, scores = (
            np.concatenate(parts) for parts in zip((rows, ids, scores), matches)
        )
        order = np.lexsort((ids, ~scores, rows))
        ranks = concat_ranges(1, np.bincount(rows))
        if queries.blocks.dtype != object:
            thresholds[rows[order[ranks == k]]] = scores[order[ranks == k]]
        rows, ids, scores = (
            values[order[ranks <= k]] for values in (rows, ids, scores)
        )
        start = start + batch_size
        batch_size = min(2 * batch_size, _CANDIDATE_BATCH_SIZE)
    return {"query_id": queries.ids[rows], "vec_id": ids, "score": scores}


def _find_pairs_above_threshold(
    queries: _Vectors, candidates: _Vectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query row, candidate id and score of pairs at or above their query's threshold."""
    block_iter = zip(
        queries.blocks, candidates.blocks, queries.remaining, candidates.remaining
    )
    scores = 0
    for query_block, candidate_block, query_residual, candidate_residual in block_iter:
        scores = scores + query_block.T @ candidate_block
        active = (
            scores + np.outer(query_residual, candidate_residual) >= thresholds[:, None]
        )
        if np.count_nonzero(active) <= _SPARSE_THRESHOLD * active.size:
            break
    rows, columns = np.nonzero(active & (queries.ids[:, None] != candidates.ids))
    scores = scores[rows, columns]
    for query_block, candidate_block, query_residual, candidate_residual in block_iter:
        scores += (query_block[:, rows] * candidate_block[:, columns]).sum(axis=0)
        active = (
            scores + query_residual[rows] * candidate_residual[columns]
            >= thresholds[rows]
        )
        rows = rows[active]
        columns = columns[active]
        scores = scores[active]
    return (
        rows,
        candidates.ids[columns],
        scores.clip(-(2**63), 2**63 - 1).astype(np.int64),
    )
