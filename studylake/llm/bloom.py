"""A log-frequency Bloom filter that stores approximate counts in a few bytes per key.

Based on Talbot and Osborne, "Smoothed Bloom filter language models", 2007. Each count is quantized
to its bit length, and the key is inserted once per level up to that value. A lookup probes
successive levels until the first miss. Levels are never underestimated, and are overestimated
for about 1% of keys.

The filter consists of shards that are built and sized independently. All bits of an entry are in
the same 64-bit word, so each probe needs a single memory access.
"""

import numpy as np

from studylake.llm.arrays import GOLDEN_RATIO_64, Ragged, mix64

BITS_PER_ENTRY = 12
NUM_HASHES = 5

_MASKS = np.bitwise_or.reduce(
    np.uint64(1)
    << mix64(np.arange(NUM_HASHES * 2**16, dtype=np.uint64)).reshape(NUM_HASHES, -1)
    % 64
)


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to their bit length: 0 -> 0, 1 -> 1, 2-3 -> 2, 4-7 -> 3 and so on."""
    return np.frexp(counts)[1]


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Estimate each level's count as the geometric mean of its minimum and maximum counts."""
    max_counts = 2.0 ** np.arange(levels.max(initial=0) + 1) - 1
    return np.sqrt(max_counts * (max_counts + 1) / 2)[levels]


def max_filter_bytes(total_count: int, n_shards: int) -> int:
    """Return the worst-case filter size for `total_count` occurrences (all keys unique)."""
    return 8 * (total_count * BITS_PER_ENTRY // 64 + n_shards)


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a shard, as an array of 64-bit words, from distinct 32-bit keys and their counts."""
    levels = quantize_counts(counts)
    words = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(
            words, *_word_indices_and_masks(keys, level, np.uint64(len(words)))
        )
    return words


def probe_levels(shards: Ragged, shard_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up the quantized count of each key in its shard."""
    levels = np.zeros(len(keys), np.int64)
    active = np.arange(len(keys))
    starts = shards.offsets[shard_ids]
    sizes = shards.sizes.view(np.uint64)[shard_ids]
    for level in range(1, 64):
        word_indices, masks = _word_indices_and_masks(keys, level, sizes)
        hits = np.flatnonzero(shards.values[starts + word_indices] & masks == masks)
        if not len(hits):
            break
        active = active[hits]
        keys = keys[hits]
        starts = starts[hits]
        sizes = sizes[hits]
        levels[active] = level
    return levels


def _word_indices_and_masks(
    keys: np.ndarray, level: int, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask of each key at the given level."""
    shift = np.uint64(32)
    hashes = mix64(
        (keys.astype(np.uint32) | np.uint64(level) << shift) * GOLDEN_RATIO_64
    )
    return ((hashes >> shift) * n_words >> shift).view(np.int64), _MASKS[
        hashes.astype(np.uint16)
    ]
