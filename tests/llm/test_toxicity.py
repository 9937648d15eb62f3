"""Test the factorization machine toxicity classifier. All insults and group names are fictional."""

import numpy as np
import pytest

from studylake.llm import queries
from studylake.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs_df, random_text, read_rows


def fit(spark, texts, labels, **kwargs):
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    return fit_toxicity_model(
        make_docs_df(spark, enumerate(texts)), labels_df, **kwargs
    )


def predict_toxic(spark, model, texts):
    scores = (
        score_toxicity(make_docs_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert all(0 <= row.score <= 1 for row in scores)
    return [row.score >= 0.5 for row in scores]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        random_text(i, 40) + " Grumpfish!" * (i % 5 == 0) for i in range(300)
    ] + EDGE_CASE_TEXTS
    labels = [(i, int(i % 5 == 0 and i < 300)) for i in range(len(texts))]
    return fit(spark, texts, [*labels, (None, 1), (1, None), (0, 0), (9999, 1)])


def test_learns_pairwise_interactions_that_a_linear_model_cannot(spark):
    cases = {
        "snork blorgs": 1,
        "wump zibs": 1,
        "snork zibs": 0,
        "wump blorgs": 0,
        "snork": 0,
    }
    cases |= {f"hello{i}": 0 for i in range(5)}
    train_cases = list(cases) * 100
    texts = [f"{random_text(i, 10)} {case}" for i, case in enumerate(train_cases)]
    labels = [(i, cases[case]) for i, case in enumerate(train_cases)]
    expected = list(cases.values())
    assert predict_toxic(spark, fit(spark, texts, labels), cases) == expected
    assert (
        predict_toxic(spark, fit(spark, texts, labels, n_factors=0), cases) != expected
    )


def test_learns_interaction_between_insult_and_class_balanced_group_term(spark):
    cases = {"snork zibs": 1, "wump": 1, "snork": 0, "zibs": 0, "hello": 0}
    train_cases = [*cases, *["zibs"] * 3, *["hello"] * 2] * 50
    for label in (0, 1):
        assert (
            np.mean(["zibs" in case for case in train_cases if cases[case] == label])
            == 0.5
        )
    texts = [f"{random_text(i, 10)} {case}" for i, case in enumerate(train_cases)]
    labels = [(i, cases[case]) for i, case in enumerate(train_cases)]
    assert predict_toxic(spark, fit(spark, texts, labels), cases) == list(
        cases.values()
    )


def test_learns_rare_insult_from_three_examples(spark):
    train_cases = ["grumpfish"] * 3 + ["snork"] * 57 + ["hello"] * 240
    texts = [f"{random_text(i, 10)} {case}" for i, case in enumerate(train_cases)]
    model = fit(
        spark, texts, [(i, int(case != "hello")) for i, case in enumerate(train_cases)]
    )
    assert predict_toxic(spark, model, ["grumpfish", random_text(1000, 10)]) == [
        True,
        False,
    ]


def test_classifies_very_long_texts_correctly(spark, model):
    long_text = random_text(1000, 300_000)
    assert predict_toxic(spark, model, [long_text, long_text + " grumpfish"]) == [
        False,
        True,
    ]


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark, model):
    docs_df = make_docs_df(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (None, "GRUMPFISH"), (0, None)],
    )
    filtered_df = drop_toxic(docs_df, model)
    assert [row.text for row in docs_df.exceptAll(filtered_df).collect()] == [
        "GRUMPFISH"
    ]


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], False), ([(0, 0)], False), ([(0, 1)], True)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, verdict):
    assert (
        predict_toxic(spark, fit(spark, ["a text"], labels), ["other", None])
        == [verdict] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert predict_toxic(spark, fit(spark, [], []), []) == []


def test_toxicity_query_has_high_auc_and_few_false_positives_on_holdout(
    spark, sample_data
):
    label_by_id = dict(read_rows(sample_data, "labels", "doc_id", "toxic"))
    holdout_rows = [
        r for r in queries.toxicity_scores(spark, sample_data).collect() if r.held_out
    ]
    toxic_scores, clean_scores = (
        np.array([r.score for r in holdout_rows if label_by_id.get(r.doc_id) == y])
        for y in (1, 0)
    )
    assert np.mean(np.sign(toxic_scores[:, None] - clean_scores)) / 2 + 0.5 > 0.8
    assert np.mean(clean_scores >= 0.5) < 0.05
