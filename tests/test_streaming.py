"""Tests that streaming results do not depend on batch boundaries or on where a crash occurs."""

from random import Random
from unittest.mock import patch

import pytest

from studylake.ingest.deliveries import load_deliveries
from studylake.ingest.store import RawStore
from studylake.operators import skew
from studylake.sources.filesystem import Folder
from studylake.sources.inputs import API_PAGES, INGEST_RUNS, RAW_STUDIES, STUDY_FEED
from studylake.streaming import monitors, queries
from studylake.streaming.ingestion import quarantine
from tests.support import (
    TABLES,
    assert_matches_sql_definition,
    timestamp_at,
    to_multiset,
    run_sql_definition,
    make_study_feed_row,
    make_api_page_row,
    rows,
    run,
    run_sql,
    study,
)


@pytest.fixture
def bumpy_run(spark, messy_data, data, tmp_path):
    """Return a function that runs a stream on randomly ordered input split into three batches.

    The second batch crashes right after its first commit and must be replayed.
    """

    def run_stream(job_name: str, source_table: str):
        tables = {
            table.name: run_sql(f"FROM {table.name}", messy_data)[1] for table in TABLES
        }
        input_rows = tables.pop(source_table)
        Random(6).shuffle(input_rows)
        job = getattr(queries, job_name)
        stream_dir = str(tmp_path / "stream")
        original_move_to = Folder.move_to

        def move_and_crash(source: Folder, target: Folder) -> None:
            original_move_to(source, target)
            raise RuntimeError("simulated crash")

        job(spark, data.add(**tables, **{source_table: input_rows[0::3]}), stream_dir)
        with patch.object(Folder, "move_to", move_and_crash):
            with pytest.raises(Exception, match="simulated crash"):
                job(spark, data.add(**{source_table: input_rows[1::3]}), stream_dir)
        return job(spark, data.add(**{source_table: input_rows[2::3]}), stream_dir)

    return run_stream


@pytest.mark.parametrize(
    ("name", "streamed"),
    [
        ("stream_current_studies", "study_feed"),
        ("stream_delivery_rate", "study_feed"),
        ("stream_staging_tables", "raw_studies"),
        ("stream_trials_by_country", "raw_studies"),
        ("stream_error_bursts", "api_pages"),
    ],
)
def test_streaming_result_matches_batch_result(bumpy_run, messy_data, name, streamed):
    assert_matches_sql_definition(bumpy_run(name, streamed), name, messy_data)


@pytest.mark.parametrize("limit", [skew.BROADCAST_ROWS, 0])
def test_each_document_is_ingested_exactly_once(
    bumpy_run, messy_data, monkeypatch, limit
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", limit)
    inserted_rows = rows(
        bumpy_run("incremental_ingest", "api_pages"), "id", "content_hash"
    )
    incoming_hashes = set(
        run_sql_definition("hashed_records", messy_data, "content_hash")
    ) - {(None,)}
    existing_hashes = set(
        run_sql_definition("parsed_versions", messy_data, "content_hash")
    )
    assert to_multiset(row[1:] for row in inserted_rows) == to_multiset(
        incoming_hashes - existing_hashes
    )
    assert len({row[0] for row in inserted_rows}) == len(inserted_rows)


def test_each_delivery_is_stored_or_quarantined_once(
    spark, bumpy_run, messy_data, tmp_path
):
    inserted_df = bumpy_run("stream_feed_ingest", "study_feed")
    assert to_multiset(rows(inserted_df, "content_hash")) == to_multiset(
        run_sql_definition("new_deliveries", messy_data, "content_hash")
    )
    ids = rows(RawStore(spark, tmp_path / "stream/store").read(), "id")
    assert len(set(ids)) == len(ids)
    verdicts = run_sql_definition("require_key", messy_data, "delivery_id, verdict")
    quarantined = rows(
        quarantine(spark, tmp_path / "stream").read(), "delivery_id", "reason"
    )
    assert to_multiset(quarantined) == to_multiset(
        row for row in verdicts if row[1] in ("unreadable", "no_key")
    )


def test_raw_store_can_be_streamed_across_appends_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("studylake.sources.tables.BUNDLE_SIZE", 2)
    store = RawStore(spark, RAW_STUDIES.path(tmp_path))
    for n in (1, 2):
        feed = [
            make_study_feed_row(
                n, study("A", title=str(n), locations=[{"country": "FR"}])
            )
        ]
        load_deliveries(store, spark.createDataFrame(feed, STUDY_FEED.schema))
        counts_df = queries.stream_trials_by_country(
            spark, tmp_path, tmp_path / "counts"
        )
        assert rows(counts_df) == [("FR", 1, n, timestamp_at(minutes=n))]
    assert store.read().count() == 2 and all(
        "bundle=" in f for f in store.read().inputFiles()
    )


def test_late_failure_merges_two_bursts_and_preserves_older_bursts(
    spark, data, tmp_path
):
    def make_failed_page(run_id: int, minute: float):
        return make_api_page_row(
            run_id, int(minute), status=503, when=timestamp_at(minutes=minute)
        )

    data.add(ingest_runs=[run(1), run(2), run(3, source="mirror")])
    for batch in (
        [
            make_failed_page(1, 0),
            make_failed_page(1, 70),
            make_failed_page(1, 100),
            make_failed_page(1, 160),
            make_failed_page(1, 190.001),
        ],
        [make_failed_page(3, 60), make_failed_page(3, 80)],
        [make_api_page_row(1, 1)],
        [make_failed_page(2, 130), make_failed_page(1, 100)],
    ):
        data.add(api_pages=batch)
    stream_df = API_PAGES.stream(spark, data.path, files_per_batch=1)
    bursts_df = monitors.monitor_error_bursts(
        stream_df, INGEST_RUNS.read(spark, data.path), tmp_path / "bursts"
    )
    assert sorted(rows(bursts_df)) == [
        ("api", timestamp_at(minutes=0), timestamp_at(minutes=0), 1, 1),
        ("api", timestamp_at(minutes=70), timestamp_at(minutes=160), 4, 2),
        ("api", timestamp_at(minutes=190.001), timestamp_at(minutes=190.001), 1, 1),
        ("mirror", timestamp_at(minutes=60), timestamp_at(minutes=80), 2, 1),
    ]


def test_pages_are_matched_to_late_arriving_run(spark, data, tmp_path):
    def run_streams():
        inserted_df = queries.incremental_ingest(
            spark, data.path, str(tmp_path / "pages")
        )
        bursts_df = queries.stream_error_bursts(
            spark, data.path, str(tmp_path / "bursts")
        )
        return rows(inserted_df, "nct_id", "source"), set(
            rows(bursts_df, "source", "failure_count")
        )

    failed_pages = [
        make_api_page_row(n, 2, status=503, when=timestamp_at(minutes=20 * n))
        for n in (1, 2, 3)
    ]
    data.add(
        ingest_runs=[run(1)],
        api_pages=[make_api_page_row(2, 1, [study("A")]), *failed_pages],
    )
    assert run_streams() == ([], {("api", 1), (None, 2)})
    data.add(ingest_runs=[run(2)])
    assert run_streams() == run_streams() == ([("A", "api")], {("api", 2), (None, 1)})


def test_deliveries_exceeding_parser_limits_are_quarantined(spark, data, tmp_path):
    # The first two payloads are deliberately malformed or oversized.
    payloads = ['{"a": 1}],"x":[1', '{"a": ' + "7" * 5000 + "}", "{}"]
    path = data.add(
        study_feed=[
            make_study_feed_row(n, payload, key="K")
            for n, payload in enumerate(payloads)
        ]
    )
    assert queries.stream_feed_ingest(spark, path, str(tmp_path / "feed")).count() == 1
    quarantined = rows(
        quarantine(spark, tmp_path / "feed").read(), "delivery_id", "reason"
    )
    assert sorted(quarantined) == [(0, "unreadable"), (1, "unreadable")]
