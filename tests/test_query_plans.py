"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from studylake.catalog import JOBS
from studylake.history.versions import versions_of
from studylake.ingest.loading import find_missing_documents
from studylake.operators.skew import filter_by_row_ids
from studylake.sources.inputs import RAW_STUDIES
from studylake.sources.scratch import materialize
from tests.support import physical_plan, rows

SINGLE_PARSE_QUERIES = [
    "stg_studies",
    "stg_locations",
    "trials_by_phase",
    "top_conditions",
    "interventions_completion_rate",
    "trials_by_country",
    "study_duration",
    "overview_metrics",
    "sponsor_portfolio",
    "study_history",
    "version_changes",
    "site_changes",
    "key_mismatches",
    "json_extract",
    "page_scan",
]


@pytest.mark.parametrize("name", SINGLE_PARSE_QUERIES)
def test_documents_are_parsed_once_in_jvm(spark, sample_data, name):
    plan = physical_plan(JOBS[name](spark, sample_data))
    # All other `from_json` calls are in one fallback branch that runs only for irregular documents.
    common_path, _ = plan.split(" WHEN exists(array(from_json(")
    assert (
        common_path.count("from_json(")
        == common_path.count("transform(array(from_json(")
        == 1
    )
    assert sum("from_json(" in line for line in plan.splitlines()) == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_report_prunes_unused_columns_and_json_fields(spark, sample_data):
    plan = physical_plan(JOBS["trials_by_phase"](spark, sample_data))
    assert "ReadSchema: struct<raw_json:string>" in plan
    assert "studyType" in plan and "briefTitle" not in plan


def test_counts_prune_raw_json_and_lookup_pushes_down_filter(spark, sample_data):
    assert "raw_json" not in physical_plan(JOBS["raw_counts"](spark, sample_data))
    assert "EqualTo(nct_id,X)" in physical_plan(
        JOBS["latest_study"](spark, sample_data, "X")
    )


def test_hash_filter_does_not_evaluate_udf_twice(spark, sample_data):
    assert (
        physical_plan(JOBS["batch_dedup"](spark, sample_data)).count("ArrowEvalPython")
        == 1
    )


def test_top_n_per_country_is_applied_before_shuffle(spark, sample_data):
    plan = physical_plan(JOBS["top_conditions_by_country"](spark, sample_data))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_shares_avoid_single_partition_shuffle(spark, sample_data):
    plan = physical_plan(JOBS["trials_by_country"](spark, sample_data))
    assert plan.index("Window") < plan.index("TakeOrderedAndProject(limit=21")
    assert "Exchange SinglePartition" not in plan
    assert "Window" not in physical_plan(
        JOBS["current_trials_by_phase"](spark, sample_data)
    )


def test_lookup_scans_raw_table_once_without_window(spark, sample_data):
    scanned_rows = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            scanned_rows.add(len(batch))
            yield batch

    raw_df = RAW_STUDIES.read(spark, sample_data)
    versions_df = versions_of(
        raw_df.mapInArrow(count_scanned_rows, raw_df.schema), "NCT20000000"
    )
    assert rows(versions_df, "recency") == [
        (i + 1,) for i in range(versions_df.count())
    ]
    assert scanned_rows.value == raw_df.count() and "Window" not in physical_plan(
        versions_df
    )


def test_load_selects_new_documents_without_shuffling_payloads(spark, sample_data):
    raw_df = RAW_STUDIES.read(spark, sample_data)
    missing_df = find_missing_documents(raw_df, raw_df.filter("id % 2 = 0"), ["id"])
    assert "raw_json" not in physical_plan(missing_df)
    selected_df = filter_by_row_ids(
        raw_df, materialize(missing_df, "missing"), 10**9, "id"
    )
    assert "BroadcastHashJoin" in physical_plan(selected_df)
    assert sorted(rows(selected_df)) == sorted(rows(raw_df.filter("id % 2 = 1")))
