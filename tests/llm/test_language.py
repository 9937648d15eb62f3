"""Test language identification: gradients, held-out accuracy and undetermined texts."""

import random
from dataclasses import replace

import numpy as np
import pytest

from studylake.llm import language, queries
from studylake.llm.language import fit_language_network, identify_language
from studylake.llm.sampling import bounded_sample
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs_df, sorted_rows, read_rows

# Synthetic languages. The first two have the same letter frequencies but different letter order.
SYLLABLES = {
    "open": ["ka", "ti", "mo"],
    "closed": ["ik", "ot", "am"],
    "other": ["жу", "ли", "до"],
}


def make_language_text(lang, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def network(spark):
    rows = [
        (i, make_language_text(lang, 30, i), lang)
        for i, lang in enumerate([*SYLLABLES] * 20)
    ]
    rows += [(None, text, "none") for text in (None, "", "12")] + [
        (99, "unlabelled", None)
    ]
    return fit_language_network(make_docs_df(spark, rows, "lang"), steps=120)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net = language._init_network(("a", "b", "c"), rng)
    net = replace(
        net, **{k: v.astype(float) for k, v in vars(net).items() if k != "languages"}
    )
    windows = rng.integers(0, 257, (4, language.WINDOW_BYTES + 4))
    labels = np.array([0, 1, 2, 1])

    def compute_loss():
        probabilities = net._classify(net._convolve(windows)[1].max(axis=0))[1]
        return -np.log(probabilities[np.arange(4), labels]).mean()

    for param, gradient in zip(net.parameters, net.gradients(windows, labels)):
        step = 1e-7 * rng.standard_normal(param.shape) * (gradient != 0)
        loss_before = compute_loss()
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_prediction_uses_byte_order_and_full_text(spark, network):
    rows = [
        (i, make_language_text(lang, 8, seed=500).upper())
        for i, lang in enumerate(["open", "closed"])
    ]
    rows += [
        (
            2,
            make_language_text("open", 50_000)
            + " "
            + make_language_text("other", 70_000),
        )
    ]
    predictions = (
        identify_language(make_docs_df(spark, rows), network)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == ["open", "closed", "other"]
    assert predictions[0].score > 0.9 and 0.6 < predictions[2].score < 0.8


def test_texts_without_letters_are_undetermined(spark, network):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "12 \U0001f600"), (0, None)]
    predictions = identify_language(make_docs_df(spark, rows), network).collect()
    assert network.languages == ("closed", "open", "other")
    assert sorted_rows(
        (r.doc_id, r.lang_pred == "und", r.score == 0) for r in predictions
    ) == sorted_rows(
        (i, *[not any(map(str.isalpha, text or ""))] * 2) for i, text in rows
    )


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0)), ([(1, "ka", "one")], ("one", 1))]
)
def test_handles_fewer_than_two_languages(spark, rows, answer):
    model = fit_language_network(make_docs_df(spark, rows, "lang"))
    predictions_df = identify_language(make_docs_df(spark, [(1, "ti")]), model)
    assert sorted_rows(predictions_df.collect()) == [(1, *answer)]
    assert identify_language(make_docs_df(spark, []), model).collect() == []


def test_sample_is_bounded_balanced_and_deterministic(spark):
    rows = [(i, f"text {i:05}", "rare" if i < 30 else "common") for i in range(3000)]
    docs_df = make_docs_df(spark, rows + rows[::10], "lang").select("text", "lang")
    sample = bounded_sample(docs_df, 100, 400, balance_by="lang").collect()
    assert len({row.text for row in sample}) == len(sample) == 40
    assert sum(row.lang == "rare" for row in sample) > 10
    row_limited_df = bounded_sample(docs_df.coalesce(1), 40, 10**6, balance_by="lang")
    assert sorted_rows(row_limited_df.collect()) == sorted_rows(sample)


def test_query_is_accurate_on_held_out_documents(spark, sample_data):
    labels = dict(read_rows(sample_data, "documents", "doc_id", "lang"))
    predictions = queries.language_predictions(spark, sample_data).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.95
    )
