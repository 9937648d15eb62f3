"""Exact substring deduplication with suffix arrays, keeping each long passage's first occurrence.

A window is the first `min_bytes` bytes of a suffix. Its anchor (minimizer) is its half-length
substring with the smallest hash. Equal windows have equal anchors, so suffixes can be bucketed by
anchor and each bucket sorted independently. Adjacent suffixes usually share an anchor and are
shuffled together as a single piece of text.

1. Count anchors across the corpus. A suffix with a unique anchor cannot match any other, so it is
   not shuffled.
2. Deduplicate the remaining pieces within each block and shuffle them to their buckets. Windows of
   a skewed anchor, one too frequent for a single bucket, are partitioned by their own hash instead.
   If even one copy per block could be too many, a salted deduplication pass reduces them first.
3. Build each bucket's suffix array blockwise with a difference cover, making equal windows
   adjacent. Send all but the earliest occurrence back to their blocks for removal.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    substring,
    when,
    xxhash64,
)

from studylake.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    struct_lists,
    sliding_argmin,
)
from studylake.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from studylake.llm.suffix_array import SuffixSorter
from studylake.llm.tasks import Columns, select_id_and_text, map_groups
from studylake.llm.texts import Texts, sliding_uint64
from studylake.sources.scratch import materialize, materialize_job

MIN_BYTES = 100
# Maximum pieces that one anchor may contribute to a bucket. Each is up to 1.5 windows long.
PIECES_PER_ANCHOR = 2**16

_TEXT_BYTES_PER_BUCKET = 2**20
_WINDOWS_PER_BATCH = 2**15
_PIECE_BYTES_PER_BATCH = 2**23
_MAX_DOC_ID = 2**63 - 1
_PIECE_SCHEMA = "anchor long, crowded boolean, doc_id long, block long, start long, end long, piece binary"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int = BLOCK_BYTES,
    pieces_per_anchor: int = PIECES_PER_ANCHOR,
) -> DataFrame:
    """Remove from each text every substring of at least `min_bytes` bytes that also starts earlier.

    Earlier means in a document with a smaller `doc_id`, or at a smaller offset in the same
    document, and is evaluated on the original input. Returns `doc_id`, `n_bytes`, the maximal
    removed `spans` (byte offsets, end exclusive) and the `kept` bytes, which may split a multi-byte
    character. Null text is treated as empty. Rows with a null id sort last. Rows that share an id
    are ordered arbitrarily, so one of several identical rows keeps its text.
    """
    if min_bytes < 1:
        raise ValueError("A repeat needs at least one byte")
    corpus = BlockedCorpus(select_id_and_text(docs), block_bytes)
    repeats = materialize_job(
        docs.sparkSession,
        lambda: _find_repeated_spans(corpus, min_bytes, pieces_per_anchor),
        "repeats",
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
    return corpus.map_with(repeats, _remove_spans, schema)


@dataclass(frozen=True)
class _AnchorRuns:
    """Runs of consecutive windows in a block that share the same anchor position."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def _find_repeated_spans(
    corpus: BlockedCorpus, window: int, pieces_per_anchor: int
) -> DataFrame:
    """Return the `block`, `start` and `end` of each span to remove. Spans may overlap."""
    key_space = corpus.key_space(keys_per_word=25 / window)

    def emit_anchors(block: Block) -> Iterator[Columns]:
        yield key_space.report(block, _find_anchor_runs(block.texts, window).anchors)

    def emit_pieces(block: Block, anchor_counts: pa.Table) -> Iterator[Columns]:
        runs = _find_anchor_runs(block.texts, window)
        counts = key_space.reader(anchor_counts)(runs.anchors)
        candidates = np.flatnonzero(counts)
        batch_size = max(_PIECE_BYTES_PER_BATCH // window, 1)
        for offset in range(0, len(candidates), batch_size):
            run_idx = candidates[offset : offset + batch_size]
            yield from _extract_pieces(block, runs, run_idx, counts > pieces_per_anchor)

    anchor_counts = materialize(
        key_space.answer(corpus.map(emit_anchors, key_space.schema), least=2), "anchors"
    )
    pieces = _split_skewed_pieces(
        corpus.map_with(anchor_counts, emit_pieces, _PIECE_SCHEMA), window
    )
    if corpus.n_blocks > pieces_per_anchor:
        pieces = _prune_frequent_windows(
            materialize(pieces, "pieces"), math.isqrt(corpus.n_blocks)
        )
    n_buckets = max(corpus.n_bytes // _TEXT_BYTES_PER_BUCKET, 2**key_space.bucket_bits)
    return map_groups(
        _deal(pieces, n_buckets),
        "bucket",
        lambda bucket: _find_duplicate_spans(bucket, window),
        "block long, start long, end long",
    )


def _find_anchor_runs(texts: Texts, window: int) -> _AnchorRuns:
    anchor_bytes = (window + 1) // 2
    n_windows = np.maximum(texts.sizes - window + 1, 0)
    is_window_start = np.repeat(
        np.tile([True, False], len(n_windows)),
        np.stack([n_windows, texts.sizes - n_windows], axis=1).ravel(),
    )
    packed_bytes = sliding_uint64(texts.data, window)
    parts = [np.zeros((3, 0), np.int64)]
    for offset in range(0, len(is_window_start), _WINDOWS_PER_BATCH):
        is_valid = is_window_start[offset : offset + _WINDOWS_PER_BATCH]
        hashes = _substring_hashes(
            packed_bytes[offset : offset + len(is_valid) + window], anchor_bytes
        )
        anchor_pos = sliding_argmin(hashes, window - anchor_bytes + 1)[: len(is_valid)]
        boundaries = (
            np.flatnonzero(
                (anchor_pos[1:] != anchor_pos[:-1]) | (is_valid[1:] != is_valid[:-1])
            )
            + 1
        )
        starts = np.append(0, boundaries)
        stops = np.append(boundaries, len(is_valid))
        anchors = hashes[anchor_pos[starts]].view(np.int64)
        runs = np.stack([offset + starts, offset + stops + window - 1, anchors])
        parts.append(runs[:, is_valid[starts]])
    starts, ends, anchors = np.concatenate(parts, axis=1)
    return _AnchorRuns(starts, ends, mix64(anchors.view(np.uint64)))


def _substring_hashes(packed_bytes: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes starting at each position, using prefix doubling."""
    prefix_len = min(length, 8)
    hashes = (packed_bytes << np.uint64(64 - 8 * prefix_len)) * GOLDEN_RATIO_64
    while prefix_len < length:
        step = min(prefix_len, length - prefix_len)
        prefix = hashes[:-step]
        hashes = (
            (prefix ^ (prefix >> np.uint64(32))) * GOLDEN_RATIO_64 + hashes[step:]
        ) * GOLDEN_RATIO_64
        prefix_len += step
    return hashes


def _extract_pieces(
    block: Block, runs: _AnchorRuns, run_idx: np.ndarray, crowded: np.ndarray
) -> Iterator[Columns]:
    """Yield the first occurrence of each distinct `piece` of text in the selected runs.

    Later occurrences are confirmed duplicates, emitted as spans with an `end` and no text.
    """
    doc_ids = block.rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
    doc_ids = doc_ids[
        np.searchsorted(block.texts.offsets, runs.starts[run_idx], "right") - 1
    ]
    order = np.argsort(doc_ids, kind="stable")
    run_idx, doc_ids = run_idx[order], doc_ids[order]
    spans = zip(runs.starts[run_idx].tolist(), runs.ends[run_idx].tolist())
    pieces = pa.array(
        [block.texts.data[start:end] for start, end in spans], pa.binary()
    )
    is_first = _is_first_occurrence(pieces)
    first_idx = run_idx[is_first]
    duplicate_idx = run_idx[~is_first]
    yield {
        "anchor": runs.anchors[first_idx].view(np.int64),
        "crowded": crowded[first_idx],
        "doc_id": doc_ids[is_first],
        "block": np.full(len(first_idx), block.number),
        "start": runs.starts[first_idx],
        "end": pa.nulls(len(first_idx)),
        "piece": pieces.filter(is_first),
    }
    starts, ends, _ = _merge_intervals(
        runs.starts[duplicate_idx], runs.ends[duplicate_idx], block.texts
    )
    null_cols = dict.fromkeys(
        ("anchor", "crowded", "doc_id", "piece"), pa.nulls(len(starts))
    )
    yield {
        **null_cols,
        "block": np.full(len(starts), block.number),
        "start": starts,
        "end": ends,
    }


def _is_first_occurrence(pieces: pa.Array) -> np.ndarray:
    """Flag first occurrences. Relies on dictionary codes being assigned in order of appearance."""
    codes = pieces.dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _split_skewed_pieces(pieces: DataFrame, window: int) -> DataFrame:
    """Explode pieces with a skewed anchor into one row per window."""
    is_skewed = col("crowded")
    shift = col("shift")
    max_shift = when(is_skewed, F.length("piece") - window).otherwise(0)
    piece = when(is_skewed, substring("piece", shift + 1, window)).otherwise(
        col("piece")
    )
    exploded = pieces.withColumn("shift", explode(sequence(lit(0), max_shift)))
    return exploded.withColumns({"start": col("start") + shift, "piece": piece}).drop(
        "shift"
    )


def _prune_frequent_windows(pieces: DataFrame, n_salts: int) -> DataFrame:
    """Keep each skewed window's earliest copy per salt; mark the rest as confirmed duplicates."""
    salt = pmod(xxhash64("block"), lit(n_salts))
    is_first = col("is_first")
    window_spec = Window.partitionBy("piece", salt).orderBy("doc_id", "block", "start")
    skewed = pieces.filter("crowded").withColumn(
        "is_first", row_number().over(window_spec) == 1
    )
    updates = {
        name: when(is_first, col(name)) for name in ("anchor", "crowded", "piece")
    }
    updates["end"] = when(~is_first, col("start") + F.length("piece"))
    non_skewed = pieces.filter(~col("crowded").eqNullSafe(True))
    return non_skewed.unionByName(skewed.withColumns(updates).drop("is_first"))


def _deal(pieces: DataFrame, n_buckets: int) -> DataFrame:
    """Assign each piece a `bucket` by anchor, or by a hash of its text if the anchor is skewed."""
    key = coalesce(when(col("crowded"), xxhash64("piece")), "anchor", xxhash64("block"))
    return pieces.withColumn("bucket", pmod(key, lit(n_buckets))).drop(
        "anchor", "crowded"
    )


def _find_duplicate_spans(bucket: pa.Table, window: int) -> Columns:
    """Return a bucket's spans whose windows all occur earlier, plus its confirmed duplicates."""
    confirmed = bucket.filter(bucket["piece"].is_null())
    bucket = bucket.filter(bucket["piece"].is_valid())
    bucket = bucket.sort_by(
        [(name, "ascending") for name in ("doc_id", "block", "start")]
    )
    pieces = bucket["piece"].combine_chunks()
    is_first = _is_first_occurrence(pieces)
    piece_idx, offsets, lengths = _repeated_stretches(
        Texts.from_arrow(pieces.filter(is_first)), window
    )
    duplicate_idx = np.flatnonzero(~is_first)
    row_idx = np.append(np.flatnonzero(is_first)[piece_idx], duplicate_idx)
    starts = bucket["start"].to_numpy()[row_idx] + np.append(
        offsets, np.zeros_like(duplicate_idx)
    )
    ends = starts + np.append(
        lengths, pc.binary_length(pieces).to_numpy()[duplicate_idx]
    )
    spans = {"block": bucket["block"].to_numpy()[row_idx], "start": starts, "end": ends}
    return {
        name: np.append(values, confirmed[name].to_numpy())
        for name, values in spans.items()
    }


def _repeated_stretches(
    pieces: Texts, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the piece index, offset and length of each run of windows that also occur earlier."""
    sorter = SuffixSorter(pieces.data)
    positions = concat_ranges(pieces.offsets[:-1], pieces.sizes - window + 1)
    is_duplicate = np.zeros(len(pieces.data), bool)
    # Equal windows may span two chunks of the suffix array, so carry the earliest one forward.
    earliest = positions[:0]
    for chunk in sorter.sorted_buckets(positions):
        suffixes = np.concatenate([earliest[-1:], chunk])
        is_group_start = np.ones(len(suffixes), bool)
        is_group_start[1:] = ~sorter.agree(suffixes[:-1], suffixes[1:], window)
        earliest = np.minimum.reduceat(suffixes, np.flatnonzero(is_group_start))
        is_duplicate[suffixes] = True
        is_duplicate[earliest] = False
    continues_run = np.append(False, is_duplicate) & np.append(is_duplicate, False)
    continues_run[pieces.offsets] = False
    first_pos = np.flatnonzero(is_duplicate & ~continues_run[:-1])
    last_pos = np.flatnonzero(is_duplicate & ~continues_run[1:])
    piece_idx = np.searchsorted(pieces.offsets, first_pos, "right") - 1
    return (
        piece_idx,
        first_pos - pieces.offsets[piece_idx],
        last_pos + window - first_pos,
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray, texts: Texts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals per text. Return starts, ends and text indices."""
    starts, ends = np.sort(starts), np.sort(ends)
    text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    # With starts and ends sorted independently, a start beyond the previous end marks a gap.
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = (starts[1:] > ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    return (
        starts[is_group_start],
        ends[np.roll(is_group_start, -1)],
        text_idx[is_group_start],
    )


def _remove_spans(block: Block, repeats: pa.Table) -> Iterator[Columns]:
    texts = block.texts
    starts, ends, text_idx = _merge_intervals(
        repeats["start"].to_numpy(), repeats["end"].to_numpy(), texts
    )
    spans = Ragged(starts, np.searchsorted(text_idx, np.arange(len(texts.offsets))))
    kept_ranges = zip([0, *ends.tolist()], [*starts.tolist(), len(texts.data)])
    kept_bytes = b"".join(texts.data[start:end] for start, end in kept_ranges)
    text_offsets = texts.offsets[text_idx]
    yield {
        "doc_id": block.rows["doc_id"],
        "n_bytes": texts.sizes,
        "spans": struct_lists(
            spans.offsets, start=starts - text_offsets, end=ends - text_offsets
        ),
        "kept": Texts(
            kept_bytes, sizes_to_offsets(texts.sizes - spans.sum(ends - starts))
        ).to_arrow(),
    }
