"""Test source mixing: per-source targets, exact word budgets and output texts."""

from collections import Counter

import pytest

from studylake.llm import queries
from studylake.llm.mixing import mix_sources, mixing_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    sorted_rows,
    random_text,
    read_rows,
    split_words,
)


def taken_by_source(plan):
    totals = Counter()
    for row in plan:
        totals[row.source] += row.taken
    return totals


def make_skewed_rows():
    sources = ["hot"] * 4 + ["b", "a", None, "\U0001f600", "～", "B"]
    rows = [(i, random_text(i, i % 37), sources[i % 10]) for i in range(600)]
    return rows + [(None, text, "a") for text in EDGE_CASE_TEXTS] + rows[:30]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 1000, "é": 200, None: 400}
    rows = [
        (i, random_text(i, size), source)
        for i, (source, size) in enumerate(sizes.items())
    ]
    plan = mixing_plan(
        make_docs_df(spark, rows, "source"), (3, 1, 2), volume=1.5
    ).collect()
    assert {row.source: row.target for row in plan} == {
        "B": 20,
        "a": 1195,
        "é": 400,
        None: 800,
    }


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "～", "\U0001f600", None]
    rows = [(i, random_text(i, 150), source) for i, source in enumerate(sources)]
    plan = mixing_plan(
        make_docs_df(spark, rows, "source"), (1, 2, 3, 4, 5), volume=0.2
    ).collect()
    assert [taken_by_source(plan)[source] for source in sources] == [10, 20, 30, 40, 50]


def test_truncates_each_source_at_its_budget_in_key_order(spark):
    plan = mixing_plan(
        make_docs_df(spark, make_skewed_rows(), "source"), (3, 1, 2), volume=1.2
    ).collect()
    assert len(plan) == len(make_skewed_rows())
    for source, n_taken in taken_by_source(plan).items():
        source_rows = sorted(
            (r for r in plan if r.source == source), key=lambda r: (r.key, -r.taken)
        )
        assert abs(n_taken - source_rows[0].target) <= 0.5
        word_to_row = [
            i for i, row in enumerate(source_rows) for _ in range(row.size)
        ] * 2
        assert Counter(word_to_row[:n_taken]) == +Counter(
            dict(enumerate(row.taken for row in source_rows))
        )


def test_plan_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_docs_df(spark, make_skewed_rows(), "source")
    baseline, repartitioned, reseeded = (
        sorted_rows(mixing_plan(df, (1,), volume=0.5, seed=seed).drop("key").collect())
        for df, seed in ((docs_df, 0), (docs_df.repartition(7), 0), (docs_df, 1))
    )
    assert baseline == repartitioned != reseeded


def test_output_contains_exactly_the_planned_words(spark):
    rows = [*make_skewed_rows(), (900, "\n" + random_text(1, 200_000), "long")]
    docs_df = make_docs_df(spark, rows, "source")
    weights = {"hot": 1, "a": 0.3, None: 9, "long": 20}
    mixed_rows = mix_sources(docs_df, weights, volume=0.7).collect()
    word_counts = Counter()
    for row in mixed_rows:
        assert (
            len(split_words(row.text)) == row.n_words
            and row.epoch in (1, 2)
            and row.key == "clash"
        )
        assert any(
            doc_id == row.doc_id and (text or "").startswith(row.text)
            for doc_id, text, _ in rows
        )
        word_counts[row.source] += row.n_words
    assert word_counts == +taken_by_source(
        mixing_plan(docs_df, weights, volume=0.7).collect()
    )
    assert set(word_counts) == set(weights)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_handles_corpus_without_words(spark, rows):
    plan = mixing_plan(make_docs_df(spark, rows, "source"), (3, 1, 2)).collect()
    assert [(row.target, row.taken) for row in plan] == [(0, 0)] * len(rows)


def test_source_mix_query_on_sample_data(spark, sample_data):
    plan = queries.source_mix(spark, sample_data).collect()
    rows = read_rows(sample_data, "documents", "doc_id", "text")
    sizes = {doc_id: len(split_words(text)) for doc_id, text in rows}
    targets = {row.source: row.target for row in plan}
    assert {row.doc_id: row.size for row in plan} == sizes
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert dict(taken_by_source(plan)) == pytest.approx(targets, abs=0.5)
    assert all(row.taken <= 2 * row.size for row in plan)
