"""Tests that ingestion stores each document once across replays, caps, failures and crashes."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext

from studylake.history.versions import count_versions, latest_versions, versions_of
from studylake.ingest import queries, rehash
from studylake.ingest.deliveries import load_deliveries
from studylake.ingest.store import RawStore
from studylake.sources.inputs import (
    API_PAGES,
    INGEST_RUNS,
    RAW_STUDIES,
    STUDY_FEED,
    MissingTable,
)
from studylake.sources.schemas import RAW_COLUMNS
from tests.support import (
    timestamp_at,
    to_multiset,
    run_sql_definition,
    make_study_feed_row,
    compute_content_hash,
    make_api_page_row,
    physical_plan,
    rows,
    run,
    study,
    make_raw_study_row,
)


@pytest.fixture
def store(spark, tmp_path) -> RawStore:
    return RawStore(spark, tmp_path / "store")


def test_new_store_has_raw_schema_and_is_readable_as_parquet(spark, store, tmp_path):
    with pytest.raises(MissingTable, match="ingest first"):
        store.read()
    empty_df = store.create().create().read()
    assert (empty_df.columns, empty_df.count()) == (list(RAW_COLUMNS), 0)
    assert spark.read.parquet(str(tmp_path / "store")).dtypes == empty_df.dtypes


def test_versioning_deduplication_and_lookups(spark, data, store, tmp_path):
    original = study("A", status="RECRUITING")
    revised = study("A", status="COMPLETED")
    unknown_fields = {"data": ["é", 1.0, None]}
    feed = [
        make_study_feed_row(1, original),
        make_study_feed_row(
            2, json.dumps(original, indent=2, sort_keys=True), source="mirror"
        ),
        make_study_feed_row(3, revised),
        make_study_feed_row(4, original),
        make_study_feed_row(5, unknown_fields),
        make_study_feed_row(6, unknown_fields, key="B", source="partner"),
    ]
    feed = STUDY_FEED.read(spark, data.add(study_feed=feed + feed[:1]))
    assert rows(load_deliveries(store, feed).totals()) == [(3, 3)]
    files_before_replay = set(tmp_path.rglob("*"))
    assert rows(load_deliveries(store, feed).totals()) == [(0, 6)]
    assert set(tmp_path.rglob("*")) == files_before_replay

    raw_df = store.read()
    assert rows(count_versions(raw_df)) == [(3, 2)]
    assert [json.loads(row.raw_json) for row in versions_of(raw_df, "A").collect()] == [
        revised,
        original,
    ]
    [partner_row] = latest_versions(raw_df, "B").collect()
    assert (partner_row.source, json.loads(partner_row.raw_json)) == (
        "partner",
        unknown_fields,
    )
    assert rows(versions_of(raw_df, "a")) == rows(latest_versions(raw_df, "a")) == []
    assert spark.read.parquet(str(tmp_path / "store")).count() == 3


def test_double_encoded_json_is_not_parsed_as_record(spark, data):
    path = data.add(
        api_pages=[make_api_page_row(1, 1, [json.dumps(study("A")), study("B")])]
    )
    records = sorted(
        rows(queries.page_records(spark, path), "pos", "nct_id", "raw_json")
    )
    assert records[0] == (0, None, None)
    assert (records[1][1], json.loads(records[1][2])) == ("B", study("B"))


def test_long_token_chains_in_forward_and_reverse_page_order(spark, data):
    def make_page_chain(run_id, page_numbers):
        return [
            make_api_page_row(
                run_id,
                page_number,
                asked=f"t{step}" if step else None,
                then=f"t{step + 1}",
            )
            for step, page_number in enumerate(page_numbers)
        ]

    path = data.add(
        api_pages=make_page_chain(1, range(1, 3001))
        + make_page_chain(2, range(40, 0, -1))
    )
    expected = [(1, n, n, True) for n in range(1, 3001)]
    expected += [(2, n, 41 - n, False) for n in range(1, 41)]
    assert sorted(rows(queries.page_token_chain(spark, path))) == expected


def test_ids_increase_in_arrival_order_across_tasks(spark, data, store):
    feed = [
        make_study_feed_row(n, study(f"{n:04}"), received=timestamp_at(minutes=-n))
        for n in range(4000)
    ]
    added_df = load_deliveries(
        store, STUDY_FEED.read(spark, data.add(study_feed=feed))
    ).added
    assert len({Path(file).name[:10] for file in added_df.inputFiles()}) > 1
    assert [
        int(nct_id) for (nct_id,) in rows(added_df.orderBy("id"), "nct_id")
    ] == list(range(3999, -1, -1))


def test_task_retries_do_not_duplicate_rows(spark, messy_data, store):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated loss of an executor")

    feed_df = STUDY_FEED.read(spark, messy_data).repartition(4)
    load_deliveries(store, feed_df.mapInArrow(fail_on_first_attempt, feed_df.schema))
    expected = sorted(
        run_sql_definition("added_deliveries", messy_data, "id, content_hash")
    )
    existing_hashes = {
        row[0]
        for row in run_sql_definition("parsed_versions", messy_data, "content_hash")
    }
    stored_hashes = [row[0] for row in rows(store.read().orderBy("id"), "content_hash")]
    assert len(set(stored_hashes)) == len(stored_hashes)
    assert [digest for digest in stored_hashes if digest not in existing_hashes] == [
        row[1] for row in expected
    ]


def test_copy_rows_is_idempotent_and_date_filter_prunes_partitions(
    spark, messy_data, store
):
    raw_df = RAW_STUDIES.read(spark, messy_data)
    assert (store.create().copy_rows(raw_df), store.copy_rows(raw_df)) == ([0], [])
    assert to_multiset(rows(store.read())) == to_multiset(rows(raw_df))
    day_df = store.read(date(2025, 3, 9))
    assert to_multiset(rows(day_df)) == to_multiset(
        row for row in rows(raw_df) if row[-1].date() == date(2025, 3, 9)
    )
    assert "PartitionFilters: [isnotnull(ingest_date" in physical_plan(day_df)


def test_copy_rows_rejects_conflicting_ids(spark, store):
    store.create().copy_rows(
        spark.createDataFrame(
            [make_raw_study_row(1, "A", study("A"))], RAW_STUDIES.schema
        )
    )
    with pytest.raises(ValueError, match="ids to other documents"):
        store.copy_rows(
            spark.createDataFrame(
                [make_raw_study_row(1, "B", study("B"))], RAW_STUDIES.schema
            )
        )


def test_concurrent_writer_with_stale_snapshot_commits_nothing(spark, store, tmp_path):
    def make_feed_df(*nct_ids):
        deliveries = [
            make_study_feed_row(i, study(nct_id)) for i, nct_id in enumerate(nct_ids)
        ]
        return spark.createDataFrame(deliveries, STUDY_FEED.schema)

    class StaleSnapshotStore(RawStore):
        def read(self, day=None):
            snapshot_df = super().read(day)
            load_deliveries(store, make_feed_df("A"))
            return snapshot_df

    with pytest.raises(FileExistsError):
        load_deliveries(
            StaleSnapshotStore(spark, tmp_path / "store"), make_feed_df("A", "B")
        )
    assert rows(store.read(), "nct_id") == [("A",)]


def test_imported_table_needs_no_further_corrections(spark, data, store):
    study_a, study_b = study("A"), study("B")
    source_rows = [
        make_raw_study_row(1, "A", study_a, timestamp_at(days=2)),
        make_raw_study_row(
            2, "a", study_a, timestamp_at(days=1), content_hash="other method"
        ),
        make_raw_study_row(3, "B", study_b),
        make_raw_study_row(4, "C", "[]", content_hash="no document"),
    ]
    corrections_df = rehash.import_table(
        RAW_STUDIES.read(spark, data.add(raw_studies=source_rows)), store
    )
    assert rows(rehash.count_corrections(corrections_df)) == [(1, 2)]
    assert sorted(rows(store.read())) == [
        make_raw_study_row(2, "a", study_a, timestamp_at(days=1)),
        source_rows[2],
    ]
    assert sorted(rows(corrections_df))[0] == (
        1,
        compute_content_hash(study_a),
        True,
        2,
    )
    assert rehash.find_corrections(store.read()).isEmpty()
