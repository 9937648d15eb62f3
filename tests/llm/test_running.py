"""Test running jobs by name and determinism under task retries."""

import random
from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from studylake.llm.__main__ import main
from studylake.llm.jaccard import similarity_components
from studylake.llm.mixing import mixing_plan
from studylake.llm.ngram_scores import score_texts
from studylake.llm.repeats import remove_repeats
from tests.llm.corpora import make_docs_df, sorted_rows, random_text, read_rows

OPERATORS = {
    "jaccard": partial(similarity_components, block_bytes=2000),
    "repeats": partial(remove_repeats, block_bytes=2000),
    "mixing": partial(mixing_plan, weights=(1, 2), volume=0.8),
    "scores": lambda docs_df: score_texts(docs_df, col("doc_id") > 9, block_bytes=2000),
}


def with_flaky_tasks(docs_df):
    """Make each task fail mid-batch on its first attempt and randomize row order on every attempt."""

    def fail_first_attempt(batches):
        for batch in batches:
            shuffled = batch.take(random.Random().sample(range(len(batch)), len(batch)))
            yield shuffled.slice(0, len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("simulated loss")
            yield shuffled.slice(len(batch) // 2)

    return docs_df.mapInArrow(fail_first_attempt, docs_df.schema)


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, name):
    rows = [
        (i, f"{random_text(i % 20, 60)} {random_text(-i, i % 7)}", f"s{i % 3}")
        for i in range(90)
    ]
    docs_df = make_docs_df(spark, rows, "source")
    operator = OPERATORS[name]
    assert sorted_rows(operator(with_flaky_tasks(docs_df)).collect()) == sorted_rows(
        operator(docs_df).collect()
    )


def test_runs_job_by_name(spark, sample_data, tmp_path):
    main(
        [
            "token_counts",
            "--data",
            sample_data,
            "--output",
            f"{tmp_path}/counts.parquet",
        ],
        spark,
    )
    expected = read_rows(sample_data, "documents", "doc_id")
    assert sorted_rows(read_rows(tmp_path, "counts", "doc_id")) == sorted_rows(expected)
