"""Test each pipeline stage on synthetic documents. The toxic word and email are fictitious."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from studylake.llm.inputs import BENCHMARK, DOCUMENTS, LABELS
from studylake.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs_df, random_text, split_words


def write_input_tables(spark, data_dir, labels=(), items=()):
    for table, rows in ((DOCUMENTS, []), (LABELS, labels), (BENCHMARK, items)):
        spark.createDataFrame(list(rows), table.schema).write.parquet(
            table.path(str(data_dir))
        )
    return str(data_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    texts = {i: random_text(i, 120) + " grumpfish" * (i % 5 == 0) for i in range(100)}
    texts |= {
        100: texts[1],
        101: texts[2] + " more",
        102: f"{random_text(102, 50)} {random_text(999, 20)}",
    }
    texts |= {
        103: "write to a@example.com",
        104: random_text(104, 50_000),
        None: "no id",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, start=200))
    rows = [
        (i, text, None, None if i is None else f"s{i % 2}") for i, text in texts.items()
    ]
    docs_df = make_docs_df(spark, [*rows, rows[3]], "lang", "source").withColumn(
        "n_chars", length("text")
    )
    labels = [(i, None, int(i % 5 == 0)) for i in range(80)]
    data_dir = write_input_tables(spark, tmp_path, labels, [(1, random_text(999, 20))])
    stage_dfs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))
    assert all(df.columns == docs_df.columns for df in stage_dfs[:-1])

    *filtered, redacted, mixed = (df.collect() for df in stage_dfs)
    ids_by_stage = [
        {row.doc_id for row in stage_rows} for stage_rows in (*filtered, redacted)
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [set(range(0, 100, 5)), {100, 101}, {102}, set()]
    assert len(redacted) == len(ids_by_stage[-1])
    changed = [
        (row.text, row.n_chars) for row in redacted if row.text != texts[row.doc_id]
    ]
    assert changed == [("write to [EMAIL]", 16)]
    n_clean, n_mixed = (
        sum(len(split_words(row.text)) for row in stage_rows)
        for stage_rows in (redacted, mixed)
    )
    assert n_mixed == pytest.approx(1.5 * n_clean, abs=2)


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_input_tables(spark, tmp_path))
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "epoch",
        "n_words",
    ]
    assert mixed_df.collect() == []
