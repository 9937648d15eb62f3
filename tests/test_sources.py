"""Tests for commit tables, scratch storage and landing data readers."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when
from studylake.sources.inputs import RAW_STUDIES, MissingTable
from studylake.sources.page_files import DEFAULT_SOURCE, read_page_files, infer_runs
from studylake.sources.scratch import (
    materialize,
    materialize_job,
    release,
    scratch_path,
    scratch_scope,
)
from studylake.sources.tables import CommitTable, KeyedTable
from tests.support import rows


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = CommitTable(spark, tmp_path, "id bigint")
    table.write(spark.range(2), 0)
    failing_df = spark.range(100).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("boom")).alias("id")
    )
    with pytest.raises(Exception, match="boom"):
        table.write(failing_df, 1)
    assert table.commits() == [0]
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_write_rejects_duplicate_commit_number(spark, tmp_path):
    table = CommitTable(spark, tmp_path, "id bigint")
    table.write(spark.range(1), 0)
    with pytest.raises(FileExistsError):
        table.write(spark.range(5), 0)
    assert rows(table.read()) == [(0,)]


def test_snapshots_ignore_retries_and_reject_out_of_order_commits(spark, tmp_path):
    table = CommitTable(spark, tmp_path, "id bigint")
    for commit in (9, 10, 10, 9):
        table.revise(commit, lambda snapshot_df: snapshot_df.union(spark.range(1)))
    assert table.read_last().count() == 2
    with pytest.raises(ValueError, match="too late"):
        table.revise(8, lambda snapshot_df: snapshot_df)


def test_upserts_write_only_changes_between_rewrites(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "id bigint, step int", ["id"], rewrite_every=3)
    expected = {}
    for step in range(5):
        table.upsert(spark.range(step, step + 2).withColumn("step", lit(step)), step)
        expected |= {step: step, step + 1: step}
        assert sorted(rows(table.read())) == sorted(expected.items())
    table.upsert(spark.range(9).withColumn("step", lit(-1)), 4)
    assert [table.log.read([commit]).count() for commit in range(5)] == [2, 2, 2, 5, 2]


def test_small_commits_are_read_from_compacted_bundles(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("studylake.sources.tables.BUNDLE_SIZE", 3)
    log = CommitTable(spark, tmp_path, "id bigint")
    for commit in range(13):
        log.append(spark.range(commit, commit + 1), commit, {"last": commit})
    input_dirs = {Path(file).parent.name for file in log.read().inputFiles()}
    assert input_dirs == {
        "bundle=0-8",
        "bundle=9-11",
        "commit=12",
    } and log.last_note() == {"last": 12}
    for commits in (range(13), range(2, 10)):
        assert sorted(rows(log.read(commits))) == [(commit,) for commit in commits]
    assert spark.read.parquet(str(tmp_path)).count() == 13


def test_materialize_job_deletes_intermediates_and_release_deletes_result(spark):
    with scratch_scope(spark):
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        result_df = materialize_job(
            spark, lambda: materialize(spark.range(2), "halfway"), "outcome"
        )
        assert result_df.count() == 2 and not list(checkpoint_dir.rglob("halfway-*"))
        release(result_df)
        assert not list(checkpoint_dir.rglob("outcome-*"))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3), "lasting")
    with scratch_scope(spark):
        scope_dir = Path(scratch_path(spark, "unused")).parent
        assert materialize(spark.range(2), "passing").count() == 2
        assert scope_dir.exists() and scope_dir.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scope_dir.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "table")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTable, match="no raw_studies table"):
        RAW_STUDIES.read(spark, tmp_path)
