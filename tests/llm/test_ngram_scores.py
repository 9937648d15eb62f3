"""Test Bloom filter guarantees, and check baseline and n-gram scores against exact counts."""

import math
import random
import zlib
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from studylake.llm import bloom, ngram_scores, queries
from studylake.llm.arrays import Ragged
from studylake.llm.messages import Post
from studylake.llm.ngram_scores import MAX_BROADCAST_BYTES, DOUBT, TRUST, score_texts
from studylake.sources.scratch import scratch_path, scratch_scope
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    sorted_rows,
    random_text,
    read_rows,
    split_words,
)

END_TOKEN = None


def expected_base_scores(rows, training_texts):
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), END_TOKEN]
    )
    total, results = counts.total(), {}
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), END_TOKEN]]
        score = sum(
            math.log10((c + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for c in token_counts
        )
        results[doc_id] = (
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
            pytest.approx(score),
        )
    return results


def base_scores_by_id(rows):
    return {
        r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows
    }


def trigrams(text):
    tokens = [END_TOKEN, END_TOKEN, *split_words(text), END_TOKEN]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def expected_scores(rows, training_texts):
    counts = Counter(
        ngram[i:]
        for text in training_texts
        for ngram in trigrams(text)
        for i in range(3)
    )
    total = sum(len(trigrams(text)) for text in training_texts)

    def quantized_count(ngram):
        upper_bound = 2 ** counts[ngram].bit_length() - 1
        return math.sqrt(upper_bound * (upper_bound + 1) / 2)

    def probability(ngram):
        p = (quantized_count(ngram[2:]) + 1) / (total + 1)
        for suffix in (ngram[1:], ngram):
            context_count = quantized_count(
                (END_TOKEN,) if ngram[1] is END_TOKEN else suffix[:-1]
            )
            weight = TRUST * context_count / (context_count + DOUBT)
            p = (1 - weight) * p + (
                weight * quantized_count(suffix) / context_count if context_count else 0
            )
        return p

    return {
        i: sum(math.log10(probability(ngram)) for ngram in trigrams(text))
        for i, text in rows
    }


def phrases(seed):
    rng = random.Random(seed)
    return " ".join(random_text(rng.randrange(25), 4, vocabulary=60) for _ in range(5))


def test_bloom_levels_never_underestimate_and_rarely_overestimate():
    keys = (
        np.random.default_rng(0).choice(2**32, 60_000, replace=False).astype(np.uint32)
    )
    counts = np.append(10**9 // np.arange(1, 30_001) ** 2, np.zeros(30_000, int))
    shard = bloom.build_shard(keys, counts)
    actual = bloom.probe_levels(
        Ragged(shard, np.array([0, len(shard)])), np.zeros(60_000, int), keys
    )
    expected = np.array([int(count).bit_length() for count in counts])
    assert (actual >= expected).all() and (actual > expected).mean() < 0.02


def test_scores_match_exact_count_reference_except_for_false_positives(spark):
    rows = list(
        enumerate(
            [
                *map(phrases, range(400)),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                random_text(1, 9),
            ]
        )
    )
    training_texts = [text for doc_id, text in rows if doc_id % 3]
    results = score_texts(
        make_docs_df(spark, rows), col("doc_id") % 3 > 0, block_bytes=4000
    ).collect()
    expected = expected_scores(rows, training_texts)
    errors = [abs(row.score - expected[row.doc_id]) / row.n_tokens for row in results]
    assert base_scores_by_id(results) == expected_base_scores(rows, training_texts)
    assert np.quantile(errors, 0.1) < 1e-9 and np.mean(errors) < 0.01


@pytest.mark.parametrize("broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_singleton_training_ngrams_affect_scores_of_other_texts(spark, broadcast_bytes):
    rows = list(enumerate(["a b c d e f", "a b c d e f", "f e d c b a", "u v w x y z"]))
    scores_df = score_texts(
        make_docs_df(spark, rows), col("doc_id") == 0, broadcast_bytes=broadcast_bytes
    )
    scores = {row.doc_id: row.score for row in scores_df.collect()}
    assert scores[1] > scores[2] > scores[3]
    assert scores == pytest.approx(expected_scores(rows, [rows[0][1]]))


def test_word_order_affects_ngram_score_but_not_base_score(spark):
    text = phrases(1000)
    rows = [
        *enumerate(map(phrases, range(300))),
        (-1, text),
        (-2, " ".join(text.split()[::-1])),
    ]
    results = {
        r.doc_id: r
        for r in score_texts(make_docs_df(spark, rows), col("doc_id") >= 0).collect()
    }
    assert results[-1].base_score == pytest.approx(results[-2].base_score)
    assert results[-1].score > max(results[-1].base_score, results[-2].score) + 10


def test_sharded_and_broadcast_filters_give_same_scores(spark):
    docs_df = make_docs_df(spark, enumerate(map(phrases, range(200))))
    is_training = col("doc_id") > 20
    sharded_df = score_texts(docs_df, is_training, broadcast_bytes=0, block_bytes=2000)
    assert sorted_rows(sharded_df.collect()) == sorted_rows(
        score_texts(docs_df, is_training).collect()
    )


@pytest.mark.parametrize("order, n_training", [(1, 30), (4, 30), (3, 0)])
def test_sharded_lookup_handles_edge_cases_and_blocks_without_training_data(
    spark, order, n_training
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *map(phrases, range(40)), *EDGE_CASE_TEXTS]),
        (None, "a"),
        (1, "a"),
    ]
    docs_df = make_docs_df(spark, rows)
    is_training = col("doc_id") < n_training
    sharded_df = score_texts(
        docs_df, is_training, order, broadcast_bytes=0, block_bytes=16
    )
    broadcast_df = score_texts(docs_df, is_training, order, block_bytes=16)
    assert sorted_rows(sharded_df.collect()) == sorted_rows(broadcast_df.collect())


def test_ngrams_are_shuffled_once_each_over_multiple_rounds(spark, monkeypatch):
    rows = [(i, random_text(i, 50)) for i in range(40)]
    keys_per_round = []

    def post_spy(reports_df, n_blocks):
        keys_per_round.append(reports_df.agg(F.sum(size("keys"))).first()[0])
        return Post(reports_df, n_blocks)

    monkeypatch.setattr(ngram_scores, "Post", post_spy)
    score_texts(
        make_docs_df(spark, rows).coalesce(1), col("doc_id") % 5 > 0, broadcast_bytes=0
    )
    distinct_ngrams = {
        ngram[i:] for _, text in rows for ngram in trigrams(text) for i in range(3)
    }
    assert sum(keys_per_round) == len(distinct_ngrams)
    assert max(keys_per_round) < 0.6 * len(distinct_ngrams)


def test_scratch_tables_are_smaller_than_input_texts(spark):
    rows = [(i, random_text(i, 500, vocabulary=100_000)) for i in range(400)]
    with scratch_scope(spark):
        score_texts(make_docs_df(spark, rows), col("doc_id") % 5 > 0, broadcast_bytes=0)
        scratch_dir = Path(urlparse(scratch_path(spark, "unused")).path).parent
        scratch_bytes = sum(
            file.stat().st_size for file in scratch_dir.rglob("*.parquet")
        )
    assert 0 < scratch_bytes < sum(len(text) for _, text in rows)


def test_filter_size_stays_within_upper_bound():
    keys = np.arange(1000, dtype=np.uint32)
    for counts in (np.zeros(1000, int), np.ones(1000, int), np.arange(1000) % 5):
        shards = [bloom.build_shard(keys[i::4], counts[i::4]) for i in range(4)]
        assert sum(shard.nbytes for shard in shards) <= bloom.max_filter_bytes(
            counts.sum(), 4
        )


def test_handles_null_ids_duplicate_rows_and_very_long_texts(spark):
    rows = [(1, random_text(1, 400_000)), (2, "a b"), (2, "a b"), (None, "a c")]
    results = score_texts(make_docs_df(spark, rows), col("doc_id") > 0).collect()
    assert len(results) == 4
    assert base_scores_by_id(results) == expected_base_scores(
        rows, [text for _, text in rows[:3]]
    )


def test_handles_empty_training_set(spark):
    assert score_texts(make_docs_df(spark, []), lit(True)).collect() == []
    scores_df = score_texts(make_docs_df(spark, [(1, "two words")]), lit(False))
    assert sorted_rows(scores_df.collect()) == [(1, 3, 0, 0, 0.0, 0.0)]


def test_language_model_scores_query_on_sample_data(spark, sample_data):
    rows = read_rows(sample_data, "documents", "doc_id", "text")
    held_out = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    results = queries.language_model_scores(spark, sample_data).collect()
    assert {row.doc_id for row in results if row.held_out} == held_out
    assert base_scores_by_id(results) == expected_base_scores(
        rows, [text for i, text in rows if i not in held_out]
    )
    assert sum(row.score - row.base_score for row in results if row.held_out) > 0
