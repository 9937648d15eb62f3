"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are tokenized on ASCII whitespace, with A to Z lowercased. An end token is appended to each
text and also serves as the start-of-text context. A null text consists of only that token.

Every training n-gram is counted and inserted into the filter, with no frequency cutoff. A training
text therefore scores higher than a similar unseen text. With r as the count read from the filter
and N as the number of training tokens:

    P(w)     = (r(w) + 1) / (N + 1)
    P(w | h) = (1 - t(h)) P(w | h without its first word) + t(h) r(hw) / r(h)
    t(h)     = TRUST r(h) / (r(h) + DOUBT)
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from studylake.llm import bloom
from studylake.llm.arrays import GOLDEN_RATIO_64, Ragged, mix64, sizes_to_offsets
from studylake.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, KeySpace
from studylake.llm.messages import Post, sum_by_key
from studylake.llm.tasks import Columns, map_groups
from studylake.llm.texts import NON_SPACE
from studylake.sources.scratch import materialize

ORDER = 3
# Maximum interpolation weight of a longer history, and the count at which half of it is reached.
TRUST = 0.3
DOUBT = 20.0
# A filter that may exceed this size is probed where its shards are built, with identical scores.
MAX_BROADCAST_BYTES = 96 * 2**20

_END_TOKEN = np.uint64(1)
_WORDS_PER_FETCH = 2**21
# A non-broadcast filter is built in passes, so shuffle files hold one pass's n-grams at a time.
_NUM_PASSES = 2


def score_texts(
    docs: DataFrame,
    is_training: Column,
    order: int = ORDER,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents where `is_training` is true, then score all documents.

    `score` is the model's log10 probability of the text. `base_score` is a unigram baseline using
    exact counts, add-0.5 smoothing and a single class for out-of-vocabulary tokens. The other
    columns are `doc_id`, `n_tokens`, `n_known` (the tokens seen in training) and `train_tokens`.
    Both scores are 0 if there are no training texts. Duplicate rows are counted each time.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    rows = docs.select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        coalesce(is_training, lit(False)).alias("is_training"),
    )
    corpus = BlockedCorpus(rows, block_bytes)
    token_space = corpus.key_space(0.5, exact=True)
    ngram_space = corpus.key_space(order / 2)
    token_counts = materialize(_token_counts(corpus, token_space), "tokens")
    vocab_size, n_training = token_counts.agg(
        F.sum("n_keys"), F.sum("n_counted")
    ).first()
    vocab_size, n_training = vocab_size or 0, n_training or 0

    lookups, broadcast_filter = token_counts.select("block", "bucket", "counts"), None
    if (
        bloom.max_filter_bytes(order * n_training, 2**ngram_space.bucket_bits)
        <= broadcast_bytes
    ):
        shards = materialize(_build_filter(corpus, ngram_space, order), "filter")
        broadcast_filter = docs.sparkSession.sparkContext.broadcast(
            _collect_filter(shards, ngram_space)
        )
    else:
        for pass_idx in range(_NUM_PASSES):
            probed = materialize(
                _build_and_probe(corpus, ngram_space, order, pass_idx), "levels"
            )
            lookups = lookups.unionByName(probed, allowMissingColumns=True)

    def score_block(block: Block, responses: pa.Table) -> Iterator[Columns]:
        tokens = _tokenize_block(block)
        counts = token_space.match(
            responses, "counts", tokens.values, _training_mask(block, tokens)
        )
        if broadcast_filter:
            levels = map(
                _make_filter_probe(broadcast_filter.value, ngram_space),
                _ngram_hashes(tokens, order),
            )
        else:
            probed = ngram_space.match(
                responses, "levels", *_all_ngram_hashes(block, tokens, order)
            )
            levels = iter(probed.reshape(order, -1))
        unigram_probs = (counts + 0.5) / (n_training + 0.5 * (vocab_size + 1))
        yield {
            "doc_id": block.rows["doc_id"],
            "n_tokens": tokens.sizes,
            "n_known": tokens.sum(counts > 0),
            "train_tokens": np.full(len(tokens), n_training),
            "base_score": tokens.sum(np.log10(unigram_probs)),
            "score": tokens.sum(
                np.log10(_token_probabilities(tokens, levels, n_training))
            ),
        }

    schema = (
        "doc_id long, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double"
    )
    return corpus.map_with(lookups, score_block, schema)


def _tokenize_block(block: Block) -> Ragged:
    words = block.texts.words(NON_SPACE)
    return Ragged(
        np.insert(words.values, words.offsets[1:], _END_TOKEN),
        sizes_to_offsets(words.sizes + 1),
    )


def _training_mask(block: Block, tokens: Ragged) -> np.ndarray:
    return np.repeat(
        block.rows["is_training"].to_numpy(zero_copy_only=False), tokens.sizes
    )


def _lag_values(
    values: np.ndarray, tokens: Ragged, fill_value: np.generic
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[tokens.offsets[:-1]] = fill_value
    return shifted


def _ngram_hashes(tokens: Ragged, order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for each length up to `order`."""
    ngrams = tokens.values
    yield ngrams
    for length in range(2, order + 1):
        ngrams = mix64(
            (_lag_values(ngrams, tokens, _END_TOKEN) + np.uint64(length))
            * GOLDEN_RATIO_64
            + tokens.values
        )
        yield ngrams


def _all_ngram_hashes(
    block: Block, tokens: Ragged, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-gram hashes, shortest first, and a mask of those from training texts."""
    return np.concatenate(list(_ngram_hashes(tokens, order))), np.tile(
        _training_mask(block, tokens), order
    )


def _token_probabilities(
    tokens: Ragged, levels_by_order: Iterator[np.ndarray], n_training: int
) -> np.ndarray:
    """Compute each token's probability from its quantized n-gram counts, lowest order first."""
    levels = next(levels_by_order)
    end_level = levels[-1]
    probs = (bloom.dequantize_levels(levels).clip(max=n_training) + 1) / (
        n_training + 1
    )
    for next_levels in levels_by_order:
        history_levels = _lag_values(levels, tokens, end_level)
        # An n-gram cannot be more frequent than its sub-n-grams; this removes most false positives.
        levels = np.minimum(np.minimum(levels, history_levels), next_levels)
        history_counts = bloom.dequantize_levels(history_levels)
        probs += (
            TRUST
            * (bloom.dequantize_levels(levels) - history_counts * probs)
            / (history_counts + DOUBT)
        )
    return probs


def _token_counts(corpus: BlockedCorpus, space: KeySpace) -> DataFrame:
    def build_requests(block: Block) -> Iterator[Columns]:
        tokens = _tokenize_block(block)
        yield space.ask(block, tokens.values, _training_mask(block, tokens))

    return space.answer(corpus.map(build_requests, space.schema), least=0).drop("keys")


def _build_filter(corpus: BlockedCorpus, space: KeySpace, order: int) -> DataFrame:
    """Count the training n-grams and build one filter shard of 64-bit `words` per `bucket`."""

    def count_ngrams(block: Block) -> Iterator[Columns]:
        tokens = _tokenize_block(block)
        is_training = _training_mask(block, tokens)
        yield space.report(
            block,
            np.concatenate([g[is_training] for g in _ngram_hashes(tokens, order)]),
        )

    def build_shard(messages: pa.Table) -> Columns:
        keys, totals, _ = sum_by_key(messages)
        words = bloom.build_shard(keys, totals)
        bucket = messages["bucket"][:1]
        return {"bucket": bucket, "n_words": [len(words)], "words": [words.tobytes()]}

    router = Post(corpus.map(count_ngrams, space.schema), corpus.n_blocks)
    return map_groups(
        router.messages, "bucket", build_shard, "bucket int, n_words long, words binary"
    )


def _collect_filter(shards: DataFrame, space: KeySpace) -> Ragged:
    """Collect the shards into one driver-side array, in batches. The caller checks that it fits."""
    sizes = np.ones(2**space.bucket_bits, np.int64)
    for bucket, n_words in shards.select("bucket", "n_words").collect():
        sizes[bucket] = n_words
    offsets = sizes_to_offsets(sizes)
    words = np.zeros(offsets[-1], np.uint64)
    n_batches = int(offsets[-1]) // _WORDS_PER_FETCH + 1
    for batch_idx in range(n_batches):
        for bucket, _, shard in shards.filter(
            col("bucket") % n_batches == batch_idx
        ).collect():
            words[offsets[bucket] : offsets[bucket + 1]] = np.frombuffer(
                shard, np.uint64
            )
    return Ragged(words, offsets)


def _make_filter_probe(
    shards: Ragged, space: KeySpace
) -> Callable[[np.ndarray], np.ndarray]:
    def probe(hashes: np.ndarray) -> np.ndarray:
        slots, inverse = np.unique(space.slots(hashes), return_inverse=True)
        return bloom.probe_levels(shards, space.buckets(slots), slots)[inverse]

    return probe


def _build_and_probe(
    corpus: BlockedCorpus, space: KeySpace, order: int, pass_idx: int
) -> DataFrame:
    """Build and probe the shards for one pass, returning each block's `levels` in request order.

    A block sends each n-gram once, for both counting and lookup. Each bucket therefore has all of
    its shard's entries and queries, so shards never need to be stored or transferred.
    """

    def build_requests(block: Block) -> Iterator[Columns]:
        ngrams, is_training = _all_ngram_hashes(block, _tokenize_block(block), order)
        selected = np.flatnonzero(
            space.buckets(space.slots(ngrams)) % _NUM_PASSES == pass_idx
        )
        yield space.ask(block, ngrams[selected], is_training[selected])

    def probe_bucket(requests: pa.Table) -> Columns:
        keys, totals, inverse = sum_by_key(requests)
        words = bloom.build_shard(keys, totals)
        shard = Ragged(words, np.array([0, len(words)]))
        levels = bloom.probe_levels(shard, np.zeros(len(keys), int), keys).astype(
            np.int8
        )
        requested = Ragged.from_arrow(requests["keys"])
        from_relay = np.repeat(requests["block"].to_numpy() < 0, requested.sizes)
        return {
            "block": requests["block"],
            "bucket": requests["bucket"],
            "keys": requested.keep(from_relay).to_arrow(),
            "counts": Ragged(levels[inverse], requested.offsets).to_arrow(),
        }

    router = Post(corpus.map(build_requests, space.schema), corpus.n_blocks)
    schema = "block long, bucket int, keys array<int>, counts array<tinyint>"
    responses = router.hand_back(
        map_groups(router.messages, "bucket", probe_bucket, schema)
    )
    return responses.select("block", "bucket", col("counts").alias("levels"))
