"""Tests that approximate aggregates stay within their error bounds."""

from collections import defaultdict
from statistics import fmean

import pytest

from studylake.analytics import queries
from studylake.analytics.estimates import (
    QUANTILES,
    StudySketches,
    approx_frequent_conditions,
)
from studylake.sources.inputs import RAW_STUDIES
from tests.support import run_sql_definition, rows, study


def close_to(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2) if exact else 0


def test_approx_overview(spark, data_dir):
    source_columns = [
        ("parsed_versions", "nct_id"),
        ("version_conditions", "condition_name"),
        ("parsed_versions", "sponsor_name"),
        ("version_locations", "facility"),
        ("version_locations", "country"),
    ]
    exact = [
        run_sql_definition(name, data_dir, f"count(DISTINCT {column})")[0][0]
        for name, column in source_columns
    ]
    [(version_count,)] = run_sql_definition("raw_counts", data_dir, "raw_count")
    assert rows(queries.approx_overview(spark, data_dir)) == [
        (version_count, *map(close_to, exact))
    ]


def assert_frequency_estimates(estimates, exact: dict[str, int]) -> None:
    total = sum(exact.values())
    required_names = {name for name, count in exact.items() if count >= 0.005 * total}
    assert required_names <= {row[0] for row in estimates}
    for name, estimate, total_mentions in estimates:
        assert exact[name] >= 0.004 * total
        assert (estimate, total_mentions) == (
            pytest.approx(exact[name], abs=0.001 * total),
            total,
        )


def test_approx_frequent_conditions(spark, data_dir):
    exact = defaultdict(int)
    for _, name in run_sql_definition(
        "version_conditions", data_dir, "DISTINCT id, condition_name"
    ):
        exact[name] += 1
    exact.pop(None, None)
    assert_frequency_estimates(
        rows(queries.approx_frequent_conditions(spark, data_dir)), exact
    )


def test_approx_frequent_conditions_when_cardinality_exceeds_sketch_capacity(raw_of):
    frequent_counts = {"common": 600, "just enough": 305, "too rare": 240, "": 400}
    condition_lists = [
        [f"tail {i}.{n}" for n in range(99)]
        + [name for name in frequent_counts if i < frequent_counts[name]]
        for i in range(600)
    ]
    exact = {name: 1 for names in condition_lists for name in names} | frequent_counts
    raw_df = raw_of(
        *(study(str(i), conditions=names) for i, names in enumerate(condition_lists))
    )
    estimates = rows(approx_frequent_conditions(raw_df.repartition(3)))
    assert len(estimates) == 3
    assert_frequency_estimates(estimates, exact)


def test_approx_duration_quantiles(spark, data_dir):
    durations_by_group = defaultdict(list)
    columns = "study_type, phase, duration_months"
    for *group_key, months in run_sql_definition("current_versions", data_dir, columns):
        if months is not None:
            durations_by_group[tuple(group_key)].append(months)
    result = rows(queries.approx_duration_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in result} == {
        group_key: len(values) for group_key, values in durations_by_group.items()
    }
    for row in result:
        durations = durations_by_group[row[:2]]
        for quantile, estimate in zip(QUANTILES.values(), row[3:], strict=True):
            assert estimate in durations
            assert fmean(months < estimate for months in durations) <= quantile + 0.01
            assert fmean(months <= estimate for months in durations) >= quantile - 0.01


def expected_cumulative_study_counts(data_dir) -> list[tuple]:
    versions = run_sql_definition(
        "parsed_versions",
        data_dir,
        "source, date_trunc('month', ingested_at)::DATE, nct_id",
    )
    expected = []
    for source, month in sorted({row[:2] for row in versions}):
        monthly_ids = [
            nct_id for *group_key, nct_id in versions if group_key == [source, month]
        ]
        cumulative_ids = {
            row[2] for row in versions if row[0] == source and row[1] <= month
        }
        expected.append(
            (
                source,
                month,
                len(monthly_ids),
                close_to(len(set(monthly_ids))),
                close_to(len(cumulative_ids)),
            )
        )
    return expected


def test_approx_studies_to_date(spark, data_dir):
    estimates = rows(queries.approx_studies_to_date(spark, data_dir))
    assert sorted(estimates) == expected_cumulative_study_counts(data_dir)


def test_sketches_merge_across_batches_and_retries_are_idempotent(
    spark, messy_data, tmp_path
):
    raw_df = RAW_STUDIES.read(spark, messy_data)
    sketches = StudySketches(spark, tmp_path)
    for batch_id, predicate in [(1, "id < 400"), (2, "id >= 400"), (2, "id >= 400")]:
        sketches.add(raw_df.filter(predicate), batch_id)
    assert sorted(
        rows(StudySketches(spark, tmp_path).estimates())
    ) == expected_cumulative_study_counts(messy_data)
