"""Test winnowing-based decontamination against a brute-force lookup of every window."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from studylake.llm import queries
from studylake.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    sorted_rows,
    random_text,
    read_rows,
    split_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def expected_hits(rows, items, window_size=13):
    window_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text, WORD_PATTERN)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            window_index[tuple(words[start : start + window_size])].add(item_id)
    results, lengths = [], set(map(len, window_index))
    for doc_id, text in rows:
        words = split_words(text, WORD_PATTERN)
        matched_ids = set()
        hit_mask = bytearray(len(words))
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := window_index.get(tuple(words[start : start + length])):
                    hit_mask[start : start + length] = b"\1" * length
                    matched_ids |= item_ids
        spans = [match.span() for match in re.finditer(b"\1+", hit_mask)]
        n_hit = sum(hit_mask)
        sorted_ids = sorted(map(str, matched_ids - {None}))
        results.append(
            (doc_id, len(words), spans, n_hit, sorted_ids, 20 * n_hit >= len(words) > 0)
        )
    return sorted_rows(results)


def make_benchmark_df(spark, items):
    return make_docs_df(spark, items).withColumnRenamed("doc_id", "item_id")


def collect_hits(spark, rows, items, **options):
    results = find_contamination(
        make_docs_df(spark, rows), make_benchmark_df(spark, items), **options
    ).collect()
    return sorted_rows(
        (*row[:2], list(map(tuple, row.spans)), *row[3:]) for row in results
    )


@pytest.mark.parametrize(("size", "broadcast"), [(13, 10_000), (13, 0), (4, 10_000)])
def test_finds_all_matching_windows(spark, size, broadcast):
    rng = random.Random(size)
    items = [(i, random_text(i, i, vocabulary=40)) for i in range(30)]
    items += [
        (30, "ha " * 30),
        (31, random_text(31, 40, vocabulary=2)),
        (None, random_text(32, 20)),
        items[20],
    ]
    items += list(enumerate(EDGE_CASE_TEXTS, start=40))

    def sample_excerpt():
        words = (rng.choice(items)[1] or "").split()
        return ", ".join(words[rng.choice([0, 0, 1, 5]) : rng.randrange(30)]).upper()

    rows = [
        (i, f"{sample_excerpt()} {random_text(i, i % 9, 40)}\n{sample_excerpt()}")
        for i in range(300)
    ]
    rows += [
        (None, "ha " * 500),
        (301, random_text(9, 3000, 2)),
        rows[7],
        *enumerate(EDGE_CASE_TEXTS, 400),
    ]
    actual = collect_hits(
        spark, rows, items, window_words=size, broadcast_fingerprints=broadcast
    )
    assert actual == expected_hits(rows, items, size)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = random_text(1, 13)
    rows = [
        (1, f"{random_text(2, 247)} {item}"),
        (2, f"{random_text(2, 248)} {item}"),
        (3, None),
    ]
    docs_df = make_docs_df(spark, rows)
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(0, item)]))
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3]


def test_finds_match_at_end_of_very_long_text(spark):
    rows = [(1, f"{random_text(2, 400_000)} {random_text(1, 13)}")]
    items = [(0, random_text(1, 13))]
    assert collect_hits(spark, rows, items) == [
        (1, 400_013, [(400_000, 400_013)], 13, ["0"], False)
    ]


def test_handles_empty_tables(spark):
    assert collect_hits(spark, [], [(1, "an item")]) == []
    assert collect_hits(spark, [(1, "a text")], []) == [(1, 2, [], 0, [], False)]


def test_benchmark_contamination_query_on_sample_data(spark, sample_data):
    rows = read_rows(sample_data, "documents", "doc_id", "text")
    expected = expected_hits(
        rows, read_rows(sample_data, "benchmark", "item_id", "text")
    )
    assert sorted_rows(
        queries.benchmark_contamination(spark, sample_data).collect()
    ) == sorted_rows(
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, _, n_hit, ids, is_contaminated in expected
    )
