"""Blockwise suffix sorting with a difference cover.

Based on Karkkainen, "Fast BWT in small space by blockwise suffix sorting", 2007. The suffixes at a
periodic sample of positions are ranked first. For any two positions, there is a small common shift
that moves both into the sample. Suffixes are then sorted one bucket at a time on at most their
first `PERIOD` bytes. Any remaining tie is broken by a single rank comparison, however long the
common prefix is. Only the text, the sample ranks and one bucket are held in memory.
"""

from collections.abc import Callable, Iterator

import numpy as np

from studylake.llm.arrays import is_run_start
from studylake.llm.texts import sliding_uint64

PERIOD = 64
# A minimum difference cover modulo 64: every residue is the difference of two of its members.
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
BUCKET_SUFFIXES = 2**16

_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))
# For each difference, a cover member `a` such that `(a + difference) % PERIOD` is also a member.
_COVER_MEMBER_BY_DIFFERENCE = np.array(
    [
        next(a for a in COVER if (a + difference) % PERIOD in COVER)
        for difference in range(PERIOD)
    ]
)


class SuffixSorter:
    """Sorts selected suffixes of a single text, which must be smaller than 2 GiB."""

    def __init__(self, text: bytes):
        self._size = len(text)
        self._eights = sliding_uint64(text, PERIOD).view(">u8")
        self._ranks = self._rank_sample()

    def sorted_buckets(
        self, positions: np.ndarray, bucket_suffixes: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of distinct `positions` in consecutive, size-bounded chunks."""
        stack, rng = [positions], np.random.default_rng(0)
        while stack:
            bucket = stack.pop()
            if len(bucket) <= max(bucket_suffixes, 2):
                yield self._sort(bucket)
                continue
            sample = self._sort(rng.choice(bucket, min(len(bucket), 31), replace=False))
            is_before = self._precede(bucket, sample[len(sample) // 2])
            stack += [bucket[~is_before], bucket[is_before]]

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Flag suffix pairs whose first `length` bytes match. Both must be at least that long."""
        matching = np.arange(len(left))
        for depth in range(0, length, 8):
            n_bytes = min(length - depth, 8)
            left_keys, right_keys = (
                self._read(side[matching] + depth, n_bytes) for side in (left, right)
            )
            matching = matching[left_keys == right_keys]
        return np.bincount(matching, minlength=len(left)) > 0

    def _read(self, positions: np.ndarray, n_bytes: int) -> np.ndarray:
        return self._eights[positions] >> np.uint64(64 - 8 * n_bytes)

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by their first `PERIOD` bytes, then by prefix doubling.

        The sample extends past the end of the text, with sentinel ranks that make shorter suffixes
        sort first.
        """
        period_starts = np.arange(0, self._size + 2 * PERIOD, PERIOD)
        sample = (period_starts[:, None] + np.array(COVER)).ravel()
        ranks = self._size - 1 - sample
        order = _Order(np.count_nonzero(ranks >= 0))
        self._sort_by_period(order, sample)
        ranks[order.items] = order.ranks(np.arange(len(order.items)))
        step = len(COVER)
        while len(tied := order.tied):
            next_ranks = ranks.take(order.items[tied] + step, mode="clip") - ranks[-1]
            order.refine(next_ranks.view(np.uint64), 32)
            ranks[order.items[tied]] = order.ranks(tied)
            step *= 2
        return ranks

    def _sort_by_period(self, order: "_Order", positions: np.ndarray) -> None:
        depth = 0
        while len(order.tied) and depth < PERIOD:
            n_bytes = min(order.free_bits // 8, PERIOD - depth)
            order.refine(
                self._read(positions[order.items[order.tied]] + depth, n_bytes),
                8 * n_bytes,
            )
            depth += n_bytes

    def _sort(self, positions: np.ndarray) -> np.ndarray:
        order = _Order(len(positions))
        self._sort_by_period(order, positions)
        order.quicksort(
            lambda left, right: self._by_rank(positions[left], positions[right])
        )
        return positions[order.items]

    def _by_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes sharing a `PERIOD`-byte prefix: -1 if `left` is first, 1 if `right` is."""
        shift = (_COVER_MEMBER_BY_DIFFERENCE[(right - left) % PERIOD] - left) % PERIOD
        ranks = [
            self._ranks[shifted // PERIOD * len(COVER) + _COVER_INDEX[shifted % PERIOD]]
            for shifted in (left + shift, right + shift)
        ]
        return np.sign(ranks[0] - ranks[1])

    def _precede(self, positions: np.ndarray, pivot: np.int64) -> np.ndarray:
        is_before = np.zeros(len(positions), bool)
        tied = np.arange(len(positions))
        for depth in range(0, PERIOD, 8):
            keys = self._read(positions[tied] + depth, 8)
            pivot_key = self._read(pivot + depth, 8)
            is_before[tied] = keys < pivot_key
            tied = tied[keys == pivot_key]
        is_before[tied] = self._by_rank(positions[tied], pivot) < 0
        return is_before


class _Order:
    """A partially sorted permutation of `items`. Only entries at the `tied` indices can move."""

    def __init__(self, size: int):
        self.items = np.arange(size)
        self.tied = np.arange(size if size > 1 else 0)
        self._heads = np.arange(size + 1) % max(size, 1) == 0

    @property
    def free_bits(self) -> int:
        """Maximum key width for `refine`, which packs the key and tie group id into 64 bits."""
        return 63 - int(np.count_nonzero(self._heads[self.tied])).bit_length()

    def ranks(self, indices: np.ndarray) -> np.ndarray:
        """Return the start of each index's tie group. `indices` must contain complete groups."""
        return np.maximum.accumulate(indices * self._heads[indices])

    def refine(self, keys: np.ndarray, key_bits: int) -> None:
        """Sort within each tie group, given one `key_bits`-wide key per `tied` index."""
        keys = (
            np.cumsum(self._heads[self.tied], dtype=np.uint64) << np.uint64(key_bits)
            | keys
        )
        order = np.argsort(keys)
        self.items[self.tied] = self.items[self.tied[order]]
        self._heads[self.tied] = is_run_start(keys[order])
        self.tied = self.tied[~(self._heads[self.tied] & self._heads[self.tied + 1])]

    def quicksort(
        self, compare: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> None:
        """Partition all tie groups at once around random pivots until no ties remain."""
        rng = np.random.default_rng(0)
        while len(self.tied):
            starts = np.flatnonzero(self._heads[self.tied])
            sizes = np.diff(starts, append=len(self.tied))
            pivots = np.repeat(
                self.items[self.tied[starts + rng.integers(sizes)]], sizes
            )
            self.refine((compare(self.items[self.tied], pivots) + 1).view(np.uint64), 2)
