"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from studylake.llm import jaccard, queries
from studylake.llm.jaccard import (
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    sorted_rows,
    random_text,
    read_rows,
    split_words,
)


def shingles(text, n):
    words = split_words(text)
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def brute_force_pairs(rows, n, threshold):
    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in rows}
    min_similarity = Fraction(str(threshold))
    return shingle_sets, [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(sorted(shingle_sets.items()), 2)
        if (overlap := len(set_a & set_b))
        and overlap >= min_similarity * (len(set_a) + len(set_b) - overlap)
    ]


def expected_components(rows, n, threshold):
    shingle_sets, edges = brute_force_pairs(rows, n, threshold)
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return sorted_rows(
        (doc_id, len(shingle_sets[doc_id]), label) for doc_id, label in labels.items()
    )


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [f"e{rng.randrange(9)}"] * rng.randrange(
            2
        )
    return " ".join(words)


def make_near_duplicates(seed):
    """Generate texts by successive random edits, so that many pairs lie near any threshold."""
    rng = random.Random(seed)
    texts = [
        random_text(seed + i, size, vocabulary=30)
        for i, size in enumerate((2, 6, 20, 60, 60, 200))
    ]
    while len(texts) < 250:
        texts.append(apply_random_edits(rng.choice(texts), rng, rng.randrange(4)))
    texts += EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(("n", "threshold"), [(4, 0.85), (5, 0.8), (1, 0.7), (2, 1.0)])
def test_components_match_brute_force(spark, n, threshold):
    rows = make_near_duplicates(n)
    components_df = similarity_components(
        make_docs_df(spark, rows), n, threshold, block_bytes=5000
    )
    assert sorted_rows(components_df.collect()) == expected_components(
        rows, n, threshold
    )


def test_returns_each_similar_pair_of_distinct_sets_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_ENTRIES", 4)
    rows = make_near_duplicates(7)
    sets, edges = brute_force_pairs(rows, 3, 0.6)
    class_ids = {
        a: min(b for b in sets if sets[b] == set_a) if set_a else a
        for a, set_a in sets.items()
    }
    result = similar_pairs(make_docs_df(spark, rows), 3, 0.6)
    assert {row.doc_id: row.class_id for row in result.members.collect()} == class_ids
    assert sorted_rows(result.links.collect()) == sorted_rows(
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in edges
        if (class_ids[a], class_ids[b]) == (a, b)
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = [f"w{i}" for i in range(23)]
    rows = [
        (1, " ".join(words)),
        (2, "\n".join(words[:20]).upper()),
        (3, " ".join(words[4:])),
    ]
    rows += [(4, "Été"), (5, "été")]
    components_df = similarity_components(make_docs_df(spark, rows), 4, 0.85)
    assert sorted_rows(components_df.collect()) == [
        (1, 20, 1),
        (2, 17, 1),
        (3, 16, 3),
        (4, 1, 4),
        (5, 1, 5),
    ]


def test_large_near_duplicate_cluster_needs_few_comparisons_and_repeats_none(
    spark, monkeypatch
):
    words = random_text(1, 300).split()
    compared_pairs = []
    original_verify = jaccard._verify
    rows = [
        (i, " ".join([*words[: i % 300], f"x{i}", *words[i % 300 + 1 :]]))
        for i in range(900)
    ]

    def verify_spy(pairs_df, *args):
        compared_pairs.extend(map(frozenset, pairs_df.collect()))
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    assert {
        row.component_id
        for row in similarity_components(make_docs_df(spark, rows)).collect()
    } == {0}
    assert len(set(compared_pairs)) == len(compared_pairs) < 5 * len(rows)


def test_handles_null_ids_duplicate_rows_and_very_long_texts(spark):
    long_text = random_text(2, 300_000)
    rows = [
        (5, long_text),
        (5, long_text),
        (None, long_text + " end"),
        (3, "start " + long_text),
        (None, "alone"),
    ]
    components_df = similarity_components(make_docs_df(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert sorted_rows(components_df.collect()) == [
        (3, 3),
        (5, 3),
        (5, 3),
        (None, 3),
        (None, None),
    ]


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    text = random_text(3, 100)
    docs_df = make_docs_df(
        spark, [(2, text), (2, text), (7, text + " more"), (8, None), (9, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 8, 9]


def test_empty_input_returns_no_rows(spark):
    assert similarity_components(make_docs_df(spark, [])).collect() == []


def test_jaccard_components_query_on_sample_data(spark, sample_data):
    expected = expected_components(
        read_rows(sample_data, "documents", "doc_id", "text"), 4, 0.85
    )
    assert (
        sorted_rows(queries.jaccard_components(spark, sample_data).collect())
        == expected
    )
