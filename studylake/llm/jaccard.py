"""Exact Jaccard self-join on word shingles, using prefix filtering.

Each set is sorted by ascending document frequency. Two sets can only meet the threshold if their
prefixes share a shingle, so only the prefixes are joined. Length, positional and suffix filters
(based on Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008)
run inside the join, and each remaining candidate pair is verified once.

Texts are split into words on ASCII whitespace, with A to Z lowercased. A text shorter than the
shingle size yields a single shingle of all its words. A text that is null or has no words yields
the empty set and matches nothing. Every input row is treated as a document, even if its `doc_id`
is null or duplicated.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from studylake.llm.arrays import (
    Ragged,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    struct_lists,
)
from studylake.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from studylake.llm.tasks import Columns
from studylake.llm.texts import NON_SPACE, shingle_sets
from studylake.llm.verdicts import (
    ROW_KEY,
    select_keyed_texts,
    select_distinct_rows,
    exclude_rows,
)
from studylake.operators.components import connected_components
from studylake.operators.skew import look_up, salted_join
from studylake.sources.scratch import materialize, materialize_job

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Target number of a shingle's prefix entries per tile (salt bucket) in the candidate join.
TILE_ENTRIES = 256

# A suffix signature stores the parity of the shingle count in each of 4 * 64 hash buckets.
_PARITY_COLUMNS = [f"parity_{word}" for word in range(4)]
_RECORD_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, digest_a long, digest_b long, "
    "centrality double, shared array<long>, prefix array<struct<shingle long, position long, "
    f"{', '.join(f'{name} long' for name in _PARITY_COLUMNS)}>>"
)
_SET_KEY = ["n_shingles", "digest_a", "digest_b"]


class SimilarPairs(NamedTuple):
    """All similar pairs in a corpus. Identical sets are grouped into a class rather than paired."""

    members: DataFrame
    links: DataFrame


def similarity_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id` (its component's minimum `doc_id`).

    A cluster of near duplicates is never expanded into all its pairs. Each set is first compared
    with one hub, the most central set that shares a prefix shingle with it. Sets that match the
    same hub are already connected, so the join skips exactly those pairs.
    """
    bound = _as_fraction(threshold)

    def build_components() -> DataFrame:
        members = _find_components(docs, shingle_words, bound, block_bytes)
        return members.select("doc_id", "n_shingles", "component_id")

    return materialize_job(docs.sparkSession, build_components, "components")


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> SimilarPairs:
    """Find all similar pairs of distinct sets. The output can be quadratic in the cluster size.

    `members` has `doc_id`, `n_shingles` and `class_id`, the minimum `doc_id` with the same
    non-empty set. `links` has two class IDs, `one` and the larger `other`, and their `jaccard`.
    """
    bound = _as_fraction(threshold)
    members, sets = _build_equivalence_classes(docs, shingle_words, bound, block_bytes)
    singletons = sets.withColumns({"crowd": col("node"), "hub": col("node")})
    edges = _verify(_find_candidate_pairs(singletons, bound), sets, bound).filter(
        "linked"
    )
    class_ids = array_sort(array("one_class", "other_class"))
    return SimilarPairs(
        members.select("doc_id", "n_shingles", "class_id"),
        edges.select(class_ids[0].alias("one"), class_ids[1].alias("other"), "jaccard"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep exactly one row per component, the one with the minimum `doc_id`, with all its columns.

    Null IDs sort last, and ties are broken by text hash. A row is not dropped just because it
    shares an ID with a duplicate. Rows without words are deduplicated on ID and text.
    """
    bound = _as_fraction(threshold)

    def find_duplicates() -> DataFrame:
        return _find_duplicate_keys(
            _find_components(docs, shingle_words, bound, BLOCK_BYTES)
        )

    dup_keys = materialize_job(docs.sparkSession, find_duplicates, "surplus")
    return exclude_rows(docs, dup_keys).union(
        select_distinct_rows(docs, dup_keys.filter("is_first"))
    )


def _find_components(
    docs: DataFrame, shingle_words: int, bound: Fraction, block_bytes: int
) -> DataFrame:
    members, sets = _build_equivalence_classes(docs, shingle_words, bound, block_bytes)
    hub_pairs = materialize(_verify(_hub_pairs(sets), sets, bound), "trials")
    other_pairs = _verify(
        _find_candidate_pairs(_assign_hub_clusters(sets, hub_pairs), bound), sets, bound
    )
    edges = hub_pairs.unionByName(other_pairs).filter("linked").select("one", "other")
    return _label_components(members, connected_components(edges))


def _find_duplicate_keys(members: DataFrame) -> DataFrame:
    """Return the row keys that are not first in their component or that occur more than once."""
    keys = materialize(
        members.groupBy(*ROW_KEY).agg(
            F.min("component").alias("group"), count("*").alias("n")
        ),
        "keys",
    )
    sort_key = struct(col("doc_id").isNull().alias("nameless"), *ROW_KEY)
    groups = keys.groupBy("group").agg(
        F.min(sort_key).alias("first"), count("*").alias("size")
    )
    groups = materialize(groups.filter(col("size") > 1), "groups")
    return (
        look_up(keys, groups, groups.count(), ["group"], ROW_KEY)
        .withColumn("is_first", col("first").isNull() | (col("first") == sort_key))
        .filter(~col("is_first") | (col("n") > 1))
        .select(*ROW_KEY, "is_first")
    )


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_shingle_records(
    docs: DataFrame, shingle_words: int, bound: Fraction, block_bytes: int
) -> DataFrame:
    """Build one record per document, with a `node` ID and its set sorted by document frequency."""
    corpus = BlockedCorpus(select_keyed_texts(docs), block_bytes)
    space = corpus.key_space()

    def shingle_block(block: Block) -> Ragged:
        return shingle_sets(block.texts.words(NON_SPACE), shingle_words)

    def build_records(block: Block, responses: pa.Table) -> Iterator[Columns]:
        sets = shingle_block(block)
        yield {
            "doc_id": block.rows["doc_id"],
            "text_hash": block.rows["text_hash"],
            "n_shingles": sets.sizes,
            "digest_a": sets.sum(sets.values).view(np.int64),
            "digest_b": sets.sum(mix64(sets.values)).view(np.int64),
            **_order_by_rarity(sets, space.reader(responses)(sets.values), bound),
        }

    block_counts = corpus.map(
        lambda block: [space.report(block, shingle_block(block).values)], space.schema
    )
    frequencies = materialize(space.answer(block_counts, least=2), "frequencies")
    records = corpus.map_with(frequencies, build_records, _RECORD_SCHEMA)
    return records.withColumn("node", monotonically_increasing_id())


def _order_by_rarity(sets: Ragged, frequencies: np.ndarray, bound: Fraction) -> Columns:
    """Sort each set by ascending document frequency and extract its prefix.

    `frequencies` is 0 for shingles unique to one document. These sort first and cannot match, so
    they are counted but not emitted. Most prefixes contain only unique shingles, in which case
    the set emits no shingles at all.
    """
    n_unique = sets.sum(frequencies == 0)
    prefix_sizes = sets.sizes + 1 + (-sets.sizes * bound.numerator // bound.denominator)
    n_emitted = np.maximum(np.minimum(prefix_sizes, sets.sizes) - n_unique, 0)
    keep_mask = (frequencies > 0) & np.repeat(n_emitted > 0, sets.sizes)
    shared = sets.keep(keep_mask)
    frequencies = frequencies[keep_mask]
    # The sets are sorted by hash, and this stable sort keeps that order among equal frequencies.
    order = np.lexsort((frequencies, shared.owners))
    shared = Ragged(shared.values[order], shared.offsets)
    frequencies = frequencies[order]
    prefix_idx = Ragged(
        concat_ranges(shared.offsets[:-1], n_emitted), sizes_to_offsets(n_emitted)
    )
    parities = _running_parities(shared.values)
    suffix_parities = (
        parities[:, np.repeat(shared.offsets[1:], n_emitted)]
        ^ parities[:, prefix_idx.values + 1]
    )
    return {
        "centrality": prefix_idx.sum(np.log(frequencies[prefix_idx.values]))
        / prefix_sizes,
        "shared": shared.to_arrow(),
        "prefix": struct_lists(
            prefix_idx.offsets,
            shingle=shared.values[prefix_idx.values].view(np.int64),
            position=concat_ranges(n_unique, n_emitted),
            **dict(zip(_PARITY_COLUMNS, suffix_parities.view(np.int64))),
        ),
    }


def _running_parities(shingles: np.ndarray) -> np.ndarray:
    """Return a bitmap per position with the parity of the preceding shingles per hash bucket."""
    bits = np.zeros((len(_PARITY_COLUMNS), len(shingles) + 1), np.uint64)
    word_idx = (shingles >> np.uint64(6)) % np.uint64(len(_PARITY_COLUMNS))
    bits[word_idx, np.arange(1, len(shingles) + 1)] = np.uint64(1) << (
        shingles & np.uint64(63)
    )
    return np.bitwise_xor.accumulate(bits, axis=1)


def _build_equivalence_classes(
    docs: DataFrame, shingle_words: int, bound: Fraction, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document with its representative `node`, and the distinct sets that may match."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    records = materialize_job(
        docs.sparkSession,
        lambda: _build_shingle_records(docs, shingle_words, bound, block_bytes),
        "records",
    )
    duplicate_sets = materialize(
        records.filter(col("n_shingles") > 0)
        .groupBy(*_SET_KEY)
        .agg(
            F.min("node").alias("first"),
            F.min("doc_id").alias("least"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1),
        "copies",
    )
    record_keys = records.select("node", *ROW_KEY, *_SET_KEY)
    members = materialize(
        look_up(
            record_keys, duplicate_sets, duplicate_sets.count(), _SET_KEY, ["node"]
        ).select(
            *ROW_KEY,
            "n_shingles",
            coalesce("least", "doc_id").alias("class_id"),
            coalesce("first", "node").alias("node"),
            (coalesce("first", "node") == col("node")).alias("stands_for_class"),
        ),
        "members",
    )
    sets = records.filter(col("centrality") > 0).join(
        members.filter("stands_for_class")
        .select("node", "class_id")
        .hint("shuffle_hash"),
        "node",
    )
    return members, materialize(sets.drop(*ROW_KEY, "digest_a", "digest_b"), "sets")


def _hub_pairs(sets: DataFrame) -> DataFrame:
    """Pair each set with the most central one that shares a prefix shingle with it."""
    entries = sets.select(
        "node", "centrality", explode("prefix.shingle").alias("shingle")
    )
    hubs = (
        entries.groupBy("shingle")
        .agg(F.max(struct("centrality", "node")).alias("hub"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    return (
        salted_join(entries.drop("centrality"), hubs, ["shingle"], ["node"])
        .groupBy(col("node").alias("one"))
        .agg(F.max("hub")["node"].alias("other"))
        .filter(col("one") != col("other"))
    )


def _assign_hub_clusters(sets: DataFrame, hub_pairs: DataFrame) -> DataFrame:
    """Add each set's `hub` and cluster ID (`crowd`): the hub if they match, else its own node."""
    node_hubs = hub_pairs.select(col("one").alias("node"), "other", "linked")
    return sets.join(node_hubs.hint("shuffle_hash"), "node", "left").withColumns(
        {
            "hub": coalesce("other", "node"),
            "crowd": when(col("linked"), col("other")).otherwise(col("node")),
        }
    )


def _find_candidate_pairs(sets: DataFrame, bound: Fraction) -> DataFrame:
    """Find unverified cross-cluster pairs that share a prefix shingle and pass the filters.

    Only entries outside a shingle's largest cluster probe for matches. Frequent shingles are
    salted into tiles to spread their entries across tasks.
    """
    entries = materialize(
        sets.select("node", "n_shingles", "hub", "crowd", inline("prefix")), "entries"
    )
    cross_cluster = (
        entries.groupBy("shingle", "crowd")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(struct("count", "crowd"))["crowd"].alias("largest"),
            ceil(F.sum("count") / TILE_ENTRIES).alias("tiles"),
            count("*").alias("crowds"),
        )
        .filter(col("crowds") > 1)
    )
    entries = materialize(
        salted_join(entries, cross_cluster, ["shingle"], ["node"]), "contested"
    )
    probe_entries = entries.filter(col("crowd") != col("largest")).withColumn(
        "tile", explode(sequence(lit(0), col("tiles") - 1))
    )
    salted_entries = entries.withColumn("tile", pmod(xxhash64("node"), col("tiles")))
    node_x, node_y = col("x.node"), col("y.node")
    return (
        probe_entries.alias("x")
        .join(salted_entries.alias("y"), ["shingle", "tile"])
        .filter(
            (col("y.crowd") == col("y.largest")) | (col("x.crowd") < col("y.crowd"))
        )
        .filter(
            (col("x.hub") != node_y) & (col("y.hub") != node_x) & _passes_filters(bound)
        )
        .select(
            least(node_x, node_y).alias("one"), greatest(node_x, node_y).alias("other")
        )
        .distinct()
    )


def _passes_filters(bound: Fraction) -> Column:
    """Check whether entries `x` and `y` can be the first common shingle of two similar sets."""
    size_x = col("x.n_shingles")
    size_y = col("y.n_shingles")
    position_x = col("x.position")
    position_y = col("y.position")
    # Each hash bucket where the suffix parities differ holds a shingle that only one suffix has.
    min_mismatches = sum(
        bit_count(col(f"x.{name}").bitwiseXOR(col(f"y.{name}")))
        for name in _PARITY_COLUMNS
    )
    length_limit = least(size_x, size_y)
    position_limit = least(size_x - position_x, size_y - position_y)
    suffix_limit = shiftright(
        size_x - position_x + size_y - position_y - min_mismatches, 1
    )
    return (
        _meets_threshold(length_limit, size_x + size_y, bound)
        & _meets_threshold(position_limit, size_x + size_y, bound)
        & _meets_threshold(suffix_limit, size_x + size_y, bound)
    )


def _meets_threshold(overlap: Column, total_size: Column, bound: Fraction) -> Column:
    return (
        overlap * (bound.numerator + bound.denominator) >= total_size * bound.numerator
    )


def _verify(pairs: DataFrame, sets: DataFrame, bound: Fraction) -> DataFrame:
    """Compute each pair's exact Jaccard similarity. AQE handles join skew from high-degree hubs."""
    for side in ("one", "other"):
        lookup = sets.select("node", "class_id", "n_shingles", "shared")
        pairs = pairs.join(
            lookup.toDF(side, f"{side}_class", f"{side}_size", f"{side}_set"), side
        )
    overlap = col("overlap")
    total_size = col("one_size") + col("other_size")
    return pairs.withColumn(
        "overlap", size(array_intersect("one_set", "other_set"))
    ).select(
        "one",
        "other",
        "one_class",
        "other_class",
        (overlap / (total_size - overlap)).alias("jaccard"),
        _meets_threshold(overlap.cast("long"), total_size, bound).alias("linked"),
    )


def _label_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Label each document with the minimum `doc_id` in its connected component."""
    classes = materialize(
        components.join(
            members.filter("stands_for_class").select("node", "class_id"), "node"
        ),
        "linked",
    )
    n_classes = classes.count()
    labels = classes.groupBy("component").agg(F.min("class_id").alias("name"))
    labeled_nodes = look_up(
        classes.drop("class_id"), labels, n_classes, ["component"], ["node"]
    )
    return look_up(members, labeled_nodes, n_classes, ["node"], ROW_KEY).select(
        *ROW_KEY,
        "n_shingles",
        coalesce("component", "node").alias("component"),
        coalesce("name", "class_id").alias("component_id"),
    )
