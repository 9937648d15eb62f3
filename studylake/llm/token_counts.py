"""Exact token counting, with caching to avoid re-encoding repeated pre-tokens.

A BPE tokenizer never merges across pre-tokens, so a text's token count is the sum over its
pre-tokens. Each task splits its texts into pre-tokens and looks up their counts in two tiers: a
broadcast table of frequent pre-tokens, then a worker-local cache. The tokenizer only encodes those
that miss both. Pre-tokens are never shuffled.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from studylake.llm.arrays import Ragged
from studylake.llm.sampling import bounded_sample
from studylake.llm.tasks import Columns, select_id_and_text, map_texts
from studylake.llm.texts import Texts, hash_spans
from studylake.llm.vocabularies import Vocabulary, read_vocabulary

# The sample only selects the pre-tokens in the broadcast table; it never affects the counts.
SAMPLE_ROWS = 20_000
SAMPLE_BYTES = 2**25
# A slot takes 12 bytes.
TABLE_SLOTS = 2**19
CACHE_SLOTS = 2**21


class TokenCountCache:
    """Direct-mapped cache of token counts by pre-token hash. Collisions evict the older entry."""

    def __init__(self, n_slots: int):
        self._hashes = np.zeros(n_slots, np.uint64)
        self._lengths = np.full(n_slots, -1, np.int32)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token, or -1 on a cache miss."""
        slots = self._slots(hashes)
        return np.where(self._hashes[slots] == hashes, self._lengths[slots], -1)

    def put(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        """Insert token counts in order, keeping the last entry for each slot."""
        slots, last = np.unique(self._slots(hashes)[::-1], return_index=True)
        self._hashes[slots], self._lengths[slots] = (
            hashes[::-1][last],
            lengths[::-1][last],
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        shift = np.uint64(32)
        return ((hashes >> shift) * np.uint64(len(self._hashes)) >> shift).view(
            np.int64
        )


@dataclass(frozen=True)
class _Pretokens:
    data: bytes
    starts: Ragged
    sizes: np.ndarray
    hashes: np.ndarray

    def strings(self, indices: np.ndarray) -> list[str]:
        spans = zip(self.starts.values[indices].tolist(), self.sizes[indices].tolist())
        return [
            self.data[start : start + size].decode(errors="replace")
            for start, size in spans
        ]


class _TokenCounter:
    """Broadcast token counter. Each worker reuses its copy, and its cached state, across tasks."""

    def __init__(
        self, vocabulary: Vocabulary, frequent: TokenCountCache, cache_slots: int
    ):
        self._vocabulary = vocabulary
        self._frequent = frequent
        self._cache_slots = cache_slots

    @cached_property
    def _cache(self) -> TokenCountCache:
        return TokenCountCache(self._cache_slots)

    def cut(self, texts: Texts) -> _Pretokens:
        texts = self._vocabulary.prepared(texts)
        pairs = np.ndarray(max(len(texts.data) - 1, 0), ">u2", texts.data, strides=(1,))
        starts, sizes = texts.spans(
            self._vocabulary.alphabet, self._vocabulary.cuts.ravel()[pairs]
        )
        return _Pretokens(
            texts.data, starts, sizes, hash_spans(texts.data, starts.values, sizes)
        )

    def lengths(self, pretokens: _Pretokens) -> np.ndarray:
        lengths = self._frequent.get(pretokens.hashes)
        rare = np.flatnonzero(lengths < 0)
        hashes, first, inverse = np.unique(pretokens.hashes[rare], True, True)
        cached = self._cache.get(hashes)
        misses = np.flatnonzero(cached < 0)
        cached[misses] = list(
            map(self._vocabulary.length, pretokens.strings(rare[first[misses]]))
        )
        self._cache.put(hashes[misses], cached[misses])
        lengths[rare] = cached[inverse]
        return lengths


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    table_slots: int = TABLE_SLOTS,
    cache_slots: int = CACHE_SLOTS,
) -> DataFrame:
    """Return each document's UTF-8 size `n_bytes` and its `n_tokens`; both are 0 for null text.

    `tokenizer_path` is a `tokenizers` JSON file or a SentencePiece `.model`, and is read only on
    the driver. Counts match the library's output without added special tokens, truncation or
    padding. Every row is counted, including those with a null or duplicate `doc_id`. Raises
    ValueError if the tokenizer's pre-token boundaries cannot be determined safely.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    text_df = select_id_and_text(docs)
    sc = docs.sparkSession.sparkContext
    cold_counter = _TokenCounter(vocabulary, TokenCountCache(1), table_slots)
    sample = bounded_sample(text_df.select("text"), sample_rows, sample_bytes)
    frequent = _build_pretoken_cache(sample, cold_counter, table_slots)
    counter = sc.broadcast(_TokenCounter(vocabulary, frequent, cache_slots))

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        texts = Texts.from_arrow(batch["text"])
        pretokens = counter.value.cut(texts)
        n_tokens = pretokens.starts.sum(counter.value.lengths(pretokens))
        return {"doc_id": batch["doc_id"], "n_bytes": texts.sizes, "n_tokens": n_tokens}

    return map_texts(
        text_df, count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def _build_pretoken_cache(
    sample: DataFrame, cold_counter: _TokenCounter, n_slots: int
) -> TokenCountCache:
    """Build a cache of the sample's pre-tokens, keeping the most frequent one in each slot."""
    counter = sample.sparkSession.sparkContext.broadcast(cold_counter)

    def count_pretokens(batch: pa.RecordBatch) -> Columns:
        pretokens = counter.value.cut(Texts.from_arrow(batch["text"]))
        hashes, first, counts = np.unique(
            pretokens.hashes, return_index=True, return_counts=True
        )
        lengths = counter.value.lengths(pretokens)[first]
        return {"hash": hashes.view(np.int64), "length": lengths, "count": counts}

    stats = map_texts(
        sample, count_pretokens, "hash long, length int, count int"
    ).toArrow()
    counter.unpersist()
    hashes, first, inverse = np.unique(
        stats["hash"].to_numpy().view(np.uint64), True, True
    )
    frequency_order = np.argsort(np.bincount(inverse, stats["count"].to_numpy()))
    cache = TokenCountCache(n_slots)
    cache.put(
        hashes[frequency_order], stats["length"].to_numpy()[first][frequency_order]
    )
    return cache
