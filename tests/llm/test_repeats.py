"""Test suffix sorting and repeated substring removal against brute-force references."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studylake.llm import queries, repeats
from studylake.llm.repeats import remove_repeats
from studylake.llm.suffix_array import COVER, PERIOD, SuffixSorter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    sorted_rows,
    random_text,
    read_rows,
)


def expected_removals(rows, window):
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(substring)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, removed in zip(data, removal_mask) if not removed),
            )
        )
    return sorted_rows(results)


def cuts(spark, rows, *args, **kwargs):
    results = remove_repeats(make_docs_df(spark, rows), *args, **kwargs).collect()
    return sorted_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in results
    )


def make_overlapping_docs(seed):
    rng = random.Random(seed)
    source = random_text(seed, 600, vocabulary=40).replace("e", "é")

    def sample_fragment():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(220)] * rng.choice([1, 1, 1, 3])

    texts = [
        "".join(sample_fragment() for _ in range(rng.randrange(5))) for _ in range(80)
    ]
    texts += [*texts[:5], *EDGE_CASE_TEXTS, "a" * 400, "ab" * 150, "\x00" * 130]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_difference_cover_includes_every_residue():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([b"\0", b"a", b"ab", b"aab\xff"]), st.integers(1, 90))
    ),
    st.sampled_from([50, 10_000]),
)
def test_concatenated_buckets_equal_suffix_array(parts, max_bucket_size):
    text = b"".join(part * count for part, count in parts)
    buckets = list(
        SuffixSorter(text).sorted_buckets(np.arange(len(text)), max_bucket_size)
    )
    assert max(map(len, buckets)) <= max_bucket_size
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@pytest.mark.parametrize("window", [1, 7, 33, 100])
def test_removal_matches_brute_force(spark, window):
    rows = make_overlapping_docs(window)
    assert cuts(spark, rows, window, block_bytes=3000) == expected_removals(
        rows, window
    )


def test_splitting_skewed_anchors_preserves_results(spark):
    rows = make_overlapping_docs(5)
    assert cuts(
        spark, rows, block_bytes=3000, pieces_per_anchor=3
    ) == expected_removals(rows, 100)


def test_frequent_duplicates_are_sent_to_a_bucket_once_per_block(spark, monkeypatch):
    rows = [(i, random_text(1, 30)) for i in range(3000)]
    row_counts = []
    original_deal = repeats._deal

    def record_row_count(*args):
        bucketed_df = original_deal(*args)
        row_counts.append(bucketed_df.count())
        return bucketed_df

    monkeypatch.setattr(repeats, "_deal", record_row_count)
    assert cuts(spark, rows, pieces_per_anchor=100) == expected_removals(rows, 100)
    assert row_counts[0] < 1.2 * len(rows)


def test_repeat_requires_full_window_within_one_document(spark):
    text = random_text(1, 100)
    rows = [(1, text), (2, text[:99]), (3, text[99:198]), (4, "#" + text[50:150] + "#")]
    assert [spans for _, _, spans, _ in cuts(spark, rows)] == [[], [], [], [(1, 101)]]


def test_handles_null_ids_duplicate_rows_and_very_long_texts(spark):
    long_text = random_text(2, 60_000)
    rows = [
        (None, long_text[:500]),
        (4, long_text),
        (4, long_text),
        (9, "z" * 200_000),
        (10, long_text[::-1] * 2),
    ]
    assert cuts(spark, rows) == expected_removals(rows, 100)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert cuts(spark, rows) == expected_removals(rows, 100)


def test_repeated_passages_query_matches_brute_force(spark, sample_data):
    expected = expected_removals(
        read_rows(sample_data, "documents", "doc_id", "text"), 100
    )
    assert sorted_rows(
        queries.repeated_passages(spark, sample_data).collect()
    ) == sorted_rows(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected
    )
