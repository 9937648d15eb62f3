"""Block-based corpus storage and corpus-wide counts of the keys in each block.

Joining every word or n-gram to its count would shuffle one row per occurrence and skew the join
on hot keys. Instead, each block pre-aggregates its keys into one array per hash bucket. The
buckets sum the partial counts and return the totals to each block. However frequent a key is, its
bucket receives one entry per block rather than per occurrence. If that is still too much for one
task, the `messages` module adds intermediate aggregation.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id

from studylake.llm.arrays import Ragged, is_run_start
from studylake.llm.messages import Post, sum_by_key
from studylake.llm.tasks import (
    ROW_BYTES,
    Columns,
    map_batches,
    map_cogroups,
    map_groups,
    map_texts,
)
from studylake.llm.texts import Texts
from studylake.sources.scratch import materialize

BLOCK_BYTES = 2**21
# Target text size per hash bucket. At one key per word, this is about a million keys.
_TEXT_BYTES_PER_BUCKET = 2**23


@dataclass(frozen=True)
class Block:
    """A batch of complete documents that are processed together."""

    number: int
    rows: pa.RecordBatch
    texts: Texts


class BlockedCorpus:
    """Rows with a `text` column, stored as compressed blocks that are stable across retries."""

    def __init__(self, rows: DataFrame, block_bytes: int = BLOCK_BYTES):
        blocks_df = map_texts(
            rows, _serialize_block, "n_bytes long, payload binary", block_bytes
        )
        self._table = materialize(
            blocks_df.withColumn("block", monotonically_increasing_id()), "blocks"
        )
        n_blocks, n_bytes = self._table.agg(count("*"), F.sum("n_bytes")).first()
        self.n_blocks: int = n_blocks
        self.n_bytes: int = n_bytes or 0

    def map(self, func: Callable[[Block], Iterable[Columns]], schema: str) -> DataFrame:
        """Apply `func` to each block."""

        def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            for block in _deserialize_blocks(batch):
                yield from func(block)

        return map_batches(self._table, process_batch, schema)

    def map_with(
        self,
        side_df: DataFrame,
        func: Callable[[Block, pa.Table], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Cogroup with `side_df` on `block`, applying `func` to each block and its side rows."""

        def process_cogroup(
            serialized: pa.Table, side_rows: pa.Table
        ) -> Iterator[Columns]:
            for block in _deserialize_blocks(serialized):
                yield from func(block, side_rows)

        return map_cogroups(self._table, side_df, "block", process_cogroup, schema)

    def key_space(self, keys_per_word: float = 1, exact: bool = False) -> "KeySpace":
        """Create a key space whose bucket count scales with the corpus to bound bucket size."""
        parallelism = self._table.sparkSession.sparkContext.defaultParallelism
        n_buckets = max(
            self.n_bytes * keys_per_word / _TEXT_BYTES_PER_BUCKET, 2 * parallelism
        )
        return KeySpace(math.ceil(math.log2(n_buckets)), exact, self.n_blocks)


@dataclass(frozen=True)
class KeySpace:
    """Partitions 64-bit hashes into buckets by their leading bits.

    Unless `exact` is set, only the next 32 bits are shuffled. This halves the shuffle size, but
    collisions inflate a few counts in ten thousand. Counts are never underestimated, and all
    blocks get the same count for the same hash.
    """

    bucket_bits: int
    exact: bool
    n_blocks: int

    @property
    def schema(self) -> str:
        """The schema of the messages exchanged between blocks and buckets."""
        key_type = "long" if self.exact else "int"
        return f"block long, bucket int, keys array<{key_type}>, counts array<long>"

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the slot of each hash: the full hash if `exact`, otherwise its prefix."""
        return hashes if self.exact else hashes >> np.uint64(32 - self.bucket_bits)

    def buckets(self, slots: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each slot."""
        return (slots >> np.uint64(64 - self.bucket_bits if self.exact else 32)).view(
            np.int64
        )

    def report(self, block: Block, hashes: np.ndarray) -> Columns:
        """Build per-bucket messages with a block's distinct keys and their partial counts."""
        return self._messages(block, *np.unique(self.slots(hashes), return_counts=True))

    def ask(self, block: Block, hashes: np.ndarray, counted: np.ndarray) -> Columns:
        """Build lookup requests for all of a block's keys, counting only `counted` occurrences.

        Responses must cover every key in request order. They can then omit the keys, because
        `match` recomputes them.
        """
        slots, counts, _ = self._questions(hashes, counted)
        return self._messages(block, slots, counts)

    def match(
        self, responses: pa.Table, column: str, hashes: np.ndarray, counted: np.ndarray
    ) -> np.ndarray:
        """Return the response value in `column` for each hash that a block passed to `ask`."""
        responses = responses.filter(responses[column].is_valid()).sort_by("bucket")
        _, _, inverse = self._questions(hashes, counted)
        return Ragged.from_arrow(responses[column]).values[inverse]

    def answer(self, counts_df: DataFrame, least: int) -> DataFrame:
        """Return each block's keys with a corpus-wide count of `least` or more, with those counts.

        The `n_keys` column sums to the number of such distinct keys, excluding any with a count
        of 0. The `n_counted` column sums to the total of all counts.
        """

        def aggregate_bucket(messages: pa.Table) -> Columns:
            keys = Ragged.from_arrow(messages["keys"])
            _, totals, inverse = sum_by_key(messages)
            counts = Ragged(totals[inverse], keys.offsets)
            is_frequent = counts.values >= least
            is_first_row = np.arange(len(keys)) == 0
            return {
                "block": messages["block"],
                "bucket": messages["bucket"],
                "keys": keys.keep(is_frequent).to_arrow(),
                "counts": counts.keep(is_frequent).to_arrow(),
                "n_keys": is_first_row * np.count_nonzero(totals >= max(least, 1)),
                "n_counted": is_first_row * totals.sum(),
            }

        router = Post(counts_df, self.n_blocks)
        schema = f"{self.schema}, n_keys long, n_counted long"
        return router.hand_back(
            map_groups(router.messages, "bucket", aggregate_bucket, schema)
        )

    def slots_in(self, messages: pa.Table) -> Ragged:
        """Reconstruct the slots of each message from its bucket and keys."""
        keys = Ragged.from_arrow(messages["keys"])
        if self.exact:
            return Ragged(keys.values.view(np.uint64), keys.offsets)
        buckets = np.repeat(messages["bucket"].to_numpy().astype(np.uint64), keys.sizes)
        return Ragged(
            buckets << np.uint64(32) | keys.values.view(np.uint32), keys.offsets
        )

    def reader(self, responses: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
        """Build a hash-to-count lookup function from a block's responses, defaulting to 0."""
        responses = responses.sort_by("bucket")
        sorted_slots = np.append(self.slots_in(responses).values, np.uint64(2**64 - 1))
        counts = np.append(Ragged.from_arrow(responses["counts"]).values, 0)

        def lookup_counts(hashes: np.ndarray) -> np.ndarray:
            slots = self.slots(hashes)
            indices = np.searchsorted(sorted_slots, slots)
            return np.where(sorted_slots[indices] == slots, counts[indices], 0)

        return lookup_counts

    def _questions(
        self, hashes: np.ndarray, counted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct slots in request order, their counts and each hash's slot index."""
        slots, inverse = np.unique(self.slots(hashes), return_inverse=True)
        counts = np.bincount(inverse[counted], minlength=len(slots))
        # Sort by count within each bucket, since runs of equal counts compress very well.
        order = np.argsort(self.buckets(slots) << 32 | counts, kind="stable")
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        return slots[order], counts[order], ranks[inverse]

    def _messages(self, block: Block, slots: np.ndarray, counts: np.ndarray) -> Columns:
        buckets = self.buckets(slots)
        starts = np.flatnonzero(is_run_start(buckets))
        offsets = np.append(starts, len(slots))
        return {
            "block": np.full(len(starts), block.number),
            "bucket": buckets[starts],
            "keys": Ragged(
                slots if self.exact else slots.astype(np.uint32), offsets
            ).to_arrow(),
            "counts": Ragged(counts, offsets).to_arrow(),
        }


def _serialize_block(rows: pa.RecordBatch) -> Columns:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    n_bytes = rows["text"].nbytes + ROW_BYTES * len(rows)
    return {"n_bytes": [n_bytes], "payload": [sink.getvalue().to_pybytes()]}


def _deserialize_blocks(serialized: pa.RecordBatch | pa.Table) -> Iterator[Block]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for block_id, payload in zip(
        serialized["block"].to_pylist(), serialized["payload"]
    ):
        rows = pa.ipc.open_stream(
            payload.as_buffer(), options=options
        ).read_next_batch()
        yield Block(block_id, rows, Texts.from_arrow(rows["text"]))
