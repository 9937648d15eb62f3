"""Test that relays limit per-task message fan-in from blocks without changing results."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from studylake.llm import messages, repeats
from studylake.llm.blocks import BlockedCorpus
from studylake.llm.ngram_scores import score_texts
from studylake.llm.tasks import select_id_and_text
from studylake.llm.texts import NON_SPACE
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs_df, sorted_rows, random_text

FOOTER = random_text(0, 22)
TEXTS = [f"{random_text(i, 3)} {i}|{FOOTER}" for i in range(1, 101)]


def test_fan_in_per_bucket_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(messages, "MESSAGES_PER_TASK", 30)
    corpus = BlockedCorpus(
        select_id_and_text(make_docs_df(spark, enumerate(TEXTS))), block_bytes=100
    )
    key_space = corpus.key_space()
    reports_df = corpus.map(
        lambda block: [key_space.report(block, block.texts.words(NON_SPACE).values)],
        key_space.schema,
    )
    received = messages.Post(reports_df, corpus.n_blocks).messages.collect()
    assert corpus.n_blocks == 100
    assert max(Counter(message.bucket for message in received).values()) <= 30
    assert sum(sum(message.counts) for message in received) == len(
        " ".join(TEXTS).split()
    )


def test_relayed_ngram_scores_match_direct_scores(spark, monkeypatch):
    docs_df = make_docs_df(spark, enumerate(TEXTS + EDGE_CASE_TEXTS))
    is_training = col("doc_id") % 5 != 1
    expected = sorted_rows(score_texts(docs_df, is_training, block_bytes=100).collect())
    monkeypatch.setattr(messages, "MESSAGES_PER_TASK", 30)
    relayed_df = score_texts(docs_df, is_training, broadcast_bytes=0, block_bytes=100)
    assert sorted_rows(relayed_df.collect()) == [pytest.approx(row) for row in expected]


def test_passage_in_every_block_is_partially_deduplicated_before_bucketing(
    spark, monkeypatch
):
    docs_df = make_docs_df(spark, enumerate(TEXTS))
    piece_counts = Counter()
    original_deal = repeats._deal
    expected = sorted_rows(repeats.remove_repeats(docs_df).collect())

    def deal_spy(pieces_df, n_buckets):
        piece_counts.update(
            bytes(row.piece) for row in pieces_df.filter("crowded").collect()
        )
        return original_deal(pieces_df, n_buckets)

    monkeypatch.setattr(repeats, "_deal", deal_spy)
    result_df = repeats.remove_repeats(docs_df, block_bytes=100, pieces_per_anchor=30)
    assert sorted_rows(result_df.collect()) == expected
    assert 1 < max(piece_counts.values()) <= 10
