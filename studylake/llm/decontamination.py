"""Detect benchmark contamination in training documents using winnowing.

Each window of words is fingerprinted by its minimum k-gram hash (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Identical windows select the same k-gram, so joining on fingerprints finds
every shared window. Each candidate match is then extended word by word in both directions, and
is kept if it spans a full window.

Words are runs of ASCII letters, digits and non-ASCII characters, with only A to Z lowercased.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    zip_with,
)

from studylake.llm.arrays import (
    Ragged,
    is_run_start,
    sizes_to_offsets,
    concat_ranges,
    struct_lists,
    sliding_argmin,
)
from studylake.llm.tasks import Columns, map_texts
from studylake.llm.texts import ALPHANUMERIC, Texts, sliding_ngrams
from studylake.llm.verdicts import ROW_KEY, select_keyed_texts, exclude_rows
from studylake.operators.skew import salted_join
from studylake.sources.scratch import materialize

WINDOW_WORDS = 13
# A document is contaminated if matched spans cover at least one in this many of its words.
WORDS_PER_HIT = 20
# Broadcast join threshold. Each fingerprint takes about 250 bytes, including its context.
MAX_BROADCAST_FINGERPRINTS = 200_000

# Caps the bitmap that filters out most document fingerprints before the join at 16 MiB.
_MAX_BITMAP_WORDS = 2**21
_FINGERPRINT_SCHEMA = (
    "fingerprint long, start long, k long, before array<long>, after array<long>"
)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    broadcast_fingerprints: int = MAX_BROADCAST_FINGERPRINTS,
) -> DataFrame:
    """Find where each document shares `window_words` consecutive words with a benchmark item.

    Shorter items must match in full. Returns `doc_id`, `n_words`, the merged `spans` of matched
    words (zero-based, end exclusive), their total length `n_hit`, the distinct `item_ids` as sorted
    strings, and `contaminated`. Null or empty texts have no words and never match. Items with a
    null ID can match but are not listed. Duplicate rows in `docs_df` each produce a result row.
    """
    result_df = _compute_contamination(
        docs_df, benchmark_df, window_words, words_per_hit, broadcast_fingerprints
    )
    return result_df.drop("text_hash")


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop contaminated rows, keeping all columns. Rows sharing an ID are checked separately."""
    result_df = _compute_contamination(
        docs_df, benchmark_df, window_words, WORDS_PER_HIT, MAX_BROADCAST_FINGERPRINTS
    )
    return exclude_rows(
        docs_df,
        materialize(result_df.filter("contaminated").select(*ROW_KEY), "rejected"),
    )


def _compute_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int,
    words_per_hit: int,
    broadcast_fingerprints: int,
) -> DataFrame:
    """Compute the result of `find_contamination`, including each row's `text_hash`."""
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    items_df = _item_fingerprints(benchmark_df, window_words)
    n_fingerprints, window_sizes = items_df.agg(
        count("*"), collect_set("guarantee")
    ).first()
    scanned_df = _scan(
        docs_df,
        sorted(window_sizes),
        window_words,
        _build_bitmap(items_df, n_fingerprints),
    )
    probes_df = scanned_df.select("row", inline("probes"))
    if n_fingerprints <= broadcast_fingerprints:
        candidates_df = probes_df.join(broadcast(items_df), "fingerprint")
    else:
        candidates_df = salted_join(
            probes_df, items_df, ["fingerprint"], ["row", "start"]
        )
    passages_df = candidates_df.select(
        "row",
        "item_id",
        "needed",
        (col("start") - _common_prefix_length("before", "item_before")).alias("start"),
        (col("start") + col("k") + _common_prefix_length("after", "item_after")).alias(
            "end"
        ),
    ).filter(col("end") - col("start") >= col("needed"))
    matches_df = passages_df.groupBy("row").agg(
        collect_set(struct("start", "end")).alias("passages"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    spans = coalesce("spans", array())
    n_hit = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return (
        scanned_df.drop("probes")
        .join(_with_merged_spans(matches_df), "row", "left")
        .select(
            *ROW_KEY,
            "n_words",
            spans.alias("spans"),
            n_hit.alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & (n_hit * words_per_hit >= col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def _item_fingerprints(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Fingerprint the benchmark items, storing each item's minimum match length in `needed`.

    For short items, the window size (`guarantee`) is rounded down to a power of two, so documents
    need only a few passes regardless of the number of distinct item lengths.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        words = Texts.from_arrow(batch["text"]).words(ALPHANUMERIC)
        min_lengths = np.clip(words.sizes, 1, window_words)
        window_sizes = np.where(
            min_lengths == window_words,
            min_lengths,
            2 ** np.log2(min_lengths).astype(int),
        )
        fingerprints = _winnow(
            words,
            np.unique(window_sizes).tolist(),
            window_words,
            lambda size, rows, _: window_sizes[rows] == size,
        )
        return {
            "item_id": batch["item_id"],
            "needed": min_lengths,
            "guarantee": window_sizes,
            "prints": fingerprints,
        }

    items_df = benchmark_df.select(
        col("item_id").cast("string"), col("text").cast("string")
    )
    schema = f"item_id string, needed long, guarantee long, prints array<struct<{_FINGERPRINT_SCHEMA}>>"
    fingerprints_df = map_texts(items_df, fingerprint_batch, schema).select(
        "*", inline("prints")
    )
    renamed_df = fingerprints_df.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    return materialize(renamed_df.drop("prints", "start", "k").distinct(), "items")


def _build_bitmap(items_df: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a prefilter bitmap of item fingerprints. False positives only add input to the join."""
    n_words = min(2 ** (16 * n_fingerprints).bit_length(), _MAX_BITMAP_WORDS)
    word_index = shiftright("fingerprint", 6).bitwiseAND(n_words - 1)
    bits = bit_or(expr("shiftleft(1L, int(fingerprint & 63))"))
    nonzero_words = (
        items_df.groupBy(word_index.alias("word")).agg(bits.alias("bits")).toArrow()
    )
    bitmap = np.zeros(n_words, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _scan(
    docs_df: DataFrame,
    window_sizes: Sequence[int],
    window_words: int,
    bitmap: np.ndarray,
) -> DataFrame:
    """Return each document's word count and, as `probes`, its fingerprints that pass the bitmap."""
    bitmap_bc = docs_df.sparkSession.sparkContext.broadcast(bitmap)

    def might_match(
        _size: int, _rows: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        return (
            bitmap_bc.value[(fingerprints >> 6) & (len(bitmap_bc.value) - 1)]
            >> (fingerprints & 63)
        ) & 1 == 1

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        words = Texts.from_arrow(batch["text"]).words(ALPHANUMERIC)
        probes = _winnow(
            words, window_sizes or [window_words], window_words, might_match
        )
        return {name: batch[name] for name in ROW_KEY} | {
            "n_words": words.sizes,
            "probes": probes,
        }

    schema = f"doc_id long, text_hash long, n_words long, probes array<struct<{_FINGERPRINT_SCHEMA}>>"
    scanned_df = map_texts(select_keyed_texts(docs_df), scan_batch, schema)
    return materialize(
        scanned_df.withColumn("row", monotonically_increasing_id()), "probes"
    )


def _winnow(
    words: Ragged,
    window_sizes: Sequence[int],
    window_words: int,
    predicate: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
) -> pa.Array:
    """Return each text's fingerprints, with enough context words to extend them to a full window.

    For each window size, every window of that many words contains a fingerprint. `predicate` then
    filters the fingerprints, given the window size, their row indices and their hash values.
    """
    parts = []
    for window_size in window_sizes:
        k = (window_size + 1) // 2
        ngrams = sliding_ngrams(words.values, k)
        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.sizes - window_size + 1, 0)
        )
        positions = sliding_argmin(ngrams, window_size - k + 1)[window_starts]
        positions = positions[is_run_start(positions)]
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        fingerprints = ngrams[positions].view(np.int64)
        fields = np.stack([rows, positions, fingerprints, np.full(len(positions), k)])
        parts.append(fields[:, predicate(window_size, rows, fingerprints)])
    fields = np.concatenate(parts, axis=1)
    rows, positions, fingerprints, k = fields[:, np.argsort(fields[0], kind="stable")]
    starts = positions - words.offsets[rows]
    n_before = np.minimum(window_words - k, starts)
    n_after = np.minimum(window_words - k, words.offsets[rows + 1] - positions - k)
    return struct_lists(
        np.searchsorted(rows, np.arange(len(words) + 1)),
        fingerprint=fingerprints,
        start=starts,
        k=k,
        before=Ragged(
            words.values[-concat_ranges(1 - positions, n_before)],
            sizes_to_offsets(n_before),
        ).to_arrow(),
        after=Ragged(
            words.values[concat_ranges(positions + k, n_after)],
            sizes_to_offsets(n_after),
        ).to_arrow(),
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = zip_with(left_col, right_col, lambda left, right: left.eqNullSafe(right))
    return array_position(array_append(is_equal, False), False) - 1


def _with_merged_spans(matches_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent `passages` into `spans`."""
    bounds_df = matches_df.withColumns(
        {"starts": sort_array("passages.start"), "ends": sort_array("passages.end")}
    )
    # With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    span_starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > get("ends", i - 1))
    )
    span_ends = F.filter(
        "ends", lambda end, i: coalesce(get("starts", i + 1) > end, lit(True))
    )
    spans = zip_with(
        span_starts, span_ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
    )
    return bounds_df.select("row", "item_ids", spans.alias("spans"))
