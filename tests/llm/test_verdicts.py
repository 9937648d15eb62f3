"""Test that filtering, redaction and mixing affect the right rows without unnecessary text shuffles."""

import re
from collections import Counter

import pytest

from studylake.llm.decontamination import drop_contaminated
from studylake.llm.jaccard import drop_near_duplicates
from studylake.llm.mixing import mix_sources, mixing_plan
from studylake.llm.personal_data import redact_personal_data
from studylake.operators import skew
from studylake.sources.scratch import materialize
from tests.llm.corpora import make_docs_df, sorted_rows, random_text
from tests.support import physical_plan


@pytest.fixture(params=["broadcast", "shuffled"])
def broadcasts(request, monkeypatch) -> bool:
    """Run a test with the default broadcast threshold and again with broadcasting disabled."""
    if request.param == "shuffled":
        monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    return request.param == "broadcast"


def table(spark, rows, *extra_columns):
    return materialize(make_docs_df(spark, rows, *extra_columns), "docs")


def collect_ids_and_texts(docs_df):
    return sorted_rows(docs_df.select("doc_id", "text").collect())


def has_shuffle(df) -> bool:
    return bool(
        re.search(r"Exchange (hash|range|Single|RoundRobin)", physical_plan(df))
    )


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(
    spark, broadcasts
):
    first_text = random_text(1, 100)
    second_text = random_text(2, 100)
    unique_text = random_text(3, 100)
    expected = [
        (1, first_text),
        (2, unique_text),
        (None, second_text),
        (None, random_text(4, 100)),
        (5, None),
        (5, ""),
    ]
    duplicates = [
        (2, first_text),
        (None, first_text + " more"),
        (None, second_text),
        (1, first_text),
        (5, None),
    ]
    docs_df = table(spark, expected + duplicates)
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert collect_ids_and_texts(result_df) == sorted_rows(expected)


def test_drops_near_duplicates_with_same_id_without_shuffling_text(spark):
    text = random_text(1, 100)
    result_df = drop_near_duplicates(
        table(spark, [(7, text), (7, text + " more"), (8, text)])
    )
    assert [row.doc_id for row in result_df.collect()] == [7]
    assert not has_shuffle(result_df)


def test_drops_only_contaminated_rows(spark, broadcasts):
    benchmark_text = random_text(1, 20)
    clean_rows = [(1, random_text(2, 20)), (None, random_text(3, 20)), (None, None)]
    benchmark_df = spark.createDataFrame(
        [(0, benchmark_text)], "item_id long, text string"
    )
    result_df = drop_contaminated(
        table(spark, [*clean_rows, (1, benchmark_text), (None, benchmark_text)]),
        benchmark_df,
    )
    assert collect_ids_and_texts(result_df) == sorted_rows(clean_rows)
    assert has_shuffle(result_df) != broadcasts


def test_redacts_each_row_using_its_own_spans(spark, broadcasts):
    # The email addresses are fictional.
    cases = [
        (1, "to a@example.com", "to [EMAIL]"),
        (1, "to nobody at all", "to nobody at all"),
    ]
    cases += [
        (None, "b@example.org wrote", "[EMAIL] wrote"),
        (None, None, None),
        cases[0],
    ]
    result_df = redact_personal_data(table(spark, [case[:2] for case in cases]))
    assert collect_ids_and_texts(result_df) == sorted_rows(case[::2] for case in cases)
    assert has_shuffle(result_df) != broadcasts


def test_mixing_matches_plan_when_budget_runs_out_within_duplicate_rows(
    spark, broadcasts
):
    rows = [(1, random_text(1, 10), "repeats")] * 9 + [
        (i, random_text(i, i), None) for i in range(2, 14)
    ]
    docs_df = table(spark, rows, "source")
    planned_word_counts = Counter()
    mixed_rows = mix_sources(docs_df, (1,), volume=1.5).collect()
    for row in mixing_plan(docs_df, (1,), volume=1.5).collect():
        planned_word_counts[row.doc_id] += row.taken
    assert (
        Counter(row.doc_id for row in mixed_rows for _ in row.text.split())
        == planned_word_counts
    )
    duplicate_counts = Counter(
        (row.epoch, row.n_words) for row in mixed_rows if row.doc_id == 1
    )
    assert duplicate_counts == {(1, 10): 9, (2, 10): 4, (2, 5): 1}
