"""Test branch-and-bound top-k inner product search against brute force."""

import math
import operator
import random

import pytest
from pyspark.sql.functions import col, lit

from studylake.llm import queries
from studylake.llm.vector_search import quantize, top_inner_products
from tests.llm.corpora import sorted_rows, read_rows


def expected_top_k(query_rows, candidate_rows, k):
    results = []
    for query_id, query in query_rows:
        scores = (
            (sum(map(operator.mul, query, v)), i)
            for i, v in candidate_rows
            if i != query_id
        )
        top_k = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), i) for score, i in scores
        )[:k]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(top_k, start=1)
        ]
    return sorted_rows(results)


def collect_top_k(spark, query_rows, candidate_rows, k, **kwargs):
    input_dfs = (
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
        for rows in (query_rows, candidate_rows)
    )
    dfs_with_name_collisions = (
        df.withColumns({"tile": lit("x"), "score": lit("x")}) for df in input_dfs
    )
    return sorted_rows(
        top_inner_products(*dfs_with_name_collisions, k, **kwargs).collect()
    )


@pytest.mark.parametrize(
    ("dimensions", "largest", "group"),
    [((32,), 1000, 2**21), ((3,), 1, 200), ((0, 5, 21), 50, 900), ((9,), 2**32, 2**21)],
    ids=["dense", "ties in many tiles", "uneven lengths", "scores beyond 64 bits"],
)
def test_results_match_brute_force(spark, dimensions, largest, group):
    rng = random.Random(largest)
    rows = [
        (i, [rng.randint(-largest, largest) for _ in range(rng.choice(dimensions))])
        for i in rng.sample(range(-5000, 5000), 3000)
    ]
    actual = collect_top_k(spark, rows[:100], rows, 7, group_components=group)
    assert actual == expected_top_k(rows[:100], rows, 7)


def test_handles_nulls_duplicates_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [1, 2]),
        (2, [-3, 1]),
        (2, [-3, 1]),
        (3, None),
        (4, [1, None]),
        (None, [9, 9]),
    ]
    assert collect_top_k(spark, rows[:1] + rows[3:], rows, 10) == [
        (1, 1, 2, -1),
        (1, 2, 2, -1),
    ]
    assert (
        collect_top_k(spark, [], rows, 10) == collect_top_k(spark, rows, [], 10) == []
    )
    assert collect_top_k(spark, rows[:1], rows[:1], 10) == []


def test_duplicate_queries_return_each_neighbour_once(spark):
    rows = [(i, [i, 1]) for i in range(1, 7)]
    assert collect_top_k(spark, rows[:1] * 3, rows, 4) == expected_top_k(
        rows[:1], rows, 4
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf, 1.0]]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "v array<float>"
    )
    actual = [row[0] for row in vectors_df.select(quantize(col("v"), 1024)).collect()]
    assert actual == [[512, -1], [], None, None, None, None]


def test_nearest_embeddings_query_matches_brute_force(spark, sample_data):
    embeddings = read_rows(sample_data, "embeddings", "vec_id", "embedding")
    rows = [(i, [math.floor(1024 * x) for x in vector]) for i, vector in embeddings]
    expected = expected_top_k([row for row in rows if row[0] % 100 == 0], rows, 10)
    assert (
        sorted_rows(queries.nearest_embeddings(spark, sample_data).collect())
        == expected
    )
