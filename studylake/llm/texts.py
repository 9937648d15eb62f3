"""Vectorized 64-bit hashing of words and n-grams over batches of texts.

Two different words or n-grams collide with a probability of about 2**-64.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from studylake.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

# Alphabets are lookup tables of the byte values that belong to a word. Non-ASCII bytes always do.
NON_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts in one contiguous buffer: text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, strings: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow string or binary column, treating nulls as empty texts."""
        filled = strings.cast(pa.large_binary()).fill_null(b"")
        if isinstance(filled, pa.ChunkedArray):
            filled = filled.combine_chunks()
        if not len(filled):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        return cls(
            bytes(memoryview(data)[offsets[0] : offsets[-1]]), offsets - offsets[0]
        )

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def words(self, alphabet: bytes) -> Ragged:
        """Return the word hashes of each text, lowercasing ASCII letters first."""
        starts, lengths = self.spans(alphabet)
        return Ragged(
            hash_spans(self.data.lower(), starts.values, lengths), starts.offsets
        )

    def spans(
        self, alphabet: bytes, split_mask: np.ndarray | None = None
    ) -> tuple[Ragged, np.ndarray]:
        """Return the start offsets in `data` and the lengths of each text's words.

        `split_mask` optionally flags each pair of adjacent bytes to force a word boundary there.
        """
        in_word = np.frombuffer(self.data.translate(alphabet), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        if split_mask is not None:
            continues_word[1:-1] &= ~split_mask
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        return Ragged(starts, np.searchsorted(starts, self.offsets)), lengths


def sliding_uint64(data: bytes, padding: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(
        len(data) + padding, "<u8", data + bytes(padding + 8), strides=(1,)
    )


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans of any length, eight bytes at a time."""
    windows = sliding_uint64(data)
    hashes = mix64(windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, n_extra_chunks)
    shifts = 8 * concat_ranges(1, n_extra_chunks)
    chunks = (
        windows[starts[spans] + shifts]
        & _PREFIX_MASKS[np.minimum(lengths[spans] - shifts, 8)]
    )
    chunks = mix64(mix64(chunks) + shifts.view(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_spans] += np.add.reduceat(chunks, sizes_to_offsets(n_extra_chunks)[:-1])
    return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64


def sliding_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash every window of `n` consecutive words."""
    count = max(len(words) - n + 1, 0)
    hashes = words[:count].copy()
    for shift in range(1, n):
        hashes ^= hashes >> np.uint64(29)
        hashes *= GOLDEN_RATIO_64
        hashes += words[shift : shift + count]
    return mix64(hashes)


def shingle_sets(words: Ragged, n: int) -> Ragged:
    """Return each text's distinct `n`-word shingles. A text of 1 to `n - 1` words yields one."""
    sizes, starts = words.sizes, words.offsets[:-1]
    counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    hashes = np.concatenate([sliding_ngrams(words.values, n), np.zeros(n, np.uint64)])
    for size in np.unique(sizes[(sizes > 0) & (sizes < n)]).tolist():
        short_starts = starts[sizes == size]
        word_hashes = words.values[
            concat_ranges(short_starts, np.full(len(short_starts), size))
        ]
        hashes[short_starts] = sliding_ngrams(word_hashes, size)[::size]
    return Ragged(
        hashes[concat_ranges(starts, counts)], sizes_to_offsets(counts)
    ).distinct()
