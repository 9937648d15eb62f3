"""Tests that multi-stage jobs are safe to rerun and stop at the first failed stage."""

import pytest

from studylake.analytics.core import ANALYTICS
from studylake.ingest.deliveries import load_deliveries
from studylake.ingest.store import RawStore
from studylake.plans import queries
from studylake.plans.current_table import CurrentStudies
from studylake.plans.phase_totals import PhaseTotals, ingest_month
from studylake.plans.releases import Releases
from studylake.plans.retention import apply_retention
from studylake.plans.sql_access import SqlFileError, run_files, run_query
from studylake.sources import schemas
from studylake.sources.inputs import RAW_STUDIES, STUDY_FEED
from studylake.staging import relations
from studylake.staging.field_table import FieldTable
from tests.support import (
    assert_matches_sql_definition,
    timestamp_at,
    crash_before_publishing,
    make_study_feed_row,
    make_api_page_row,
    rows,
    run,
    study,
    make_raw_study_row,
    make_raw_study_rows,
)


def test_refresh_recovers_from_crash_and_is_safe_to_rerun(
    spark, data, tmp_path, caplog
):
    path = data.add(
        ingest_runs=[run(1)],
        api_pages=[make_api_page_row(1, 1, [study("A", conditions=["x"])], then="t")],
    )
    store_path = str(tmp_path / "store")
    spark.catalog.dropTempView("stg_conditions")
    with crash_before_publishing("store/commit=0"):
        queries.scheduled_refresh(spark, path, store_path)
    assert not spark.catalog.tableExists("stg_conditions")

    first_result, second_result = (
        sorted(rows(queries.scheduled_refresh(spark, path, store_path)))
        for _ in range(2)
    )
    assert (
        first_result == second_result
        and ("ingest", "raw_studies", 1, False) in first_result
    )
    assert rows(spark.table("stg_conditions")) == [("A", "x")]
    assert (
        "1 runs stopped" in caplog.text
        and "study_duration returned no rows" in caplog.text
    )
    report_df = spark.read.parquet(RawStore(spark, store_path).failure_report)
    assert rows(report_df, "run_id", "failed_page") == [(1, 2)] * 2


def test_refresh_reports_all_failed_runs_and_parses_incrementally(
    spark, data, tmp_path
):
    store = RawStore(spark, tmp_path / "store")
    data.add(
        ingest_runs=map(run, range(25)),
        raw_studies=make_raw_study_rows(study("A"), study("B")),
    )
    queries.scheduled_refresh(spark, data.path, tmp_path / "store")
    assert spark.read.parquet(store.failure_report).count() == 25
    data.add(api_pages=[make_api_page_row(3, 1, [study("A"), study("C")])])
    row_counts = rows(queries.scheduled_refresh(spark, data.path, tmp_path / "store"))
    assert ("staging", "stg_studies", 3, False) in row_counts
    parsed_rows = rows(spark.read.parquet(store.field_table), "commit", "payload_key")
    assert sorted(parsed_rows) == [(0, "A"), (0, "B"), (1, "C")]


def test_refresh_fails_on_broken_view(spark, data, monkeypatch):
    original_register_views = relations.register_views

    def register_broken_views(raw, fields):
        original_register_views(raw, fields)
        raw.filter("raise_error(nct_id)::boolean").createOrReplaceTempView(
            "stg_locations"
        )

    monkeypatch.setattr(relations, "register_views", register_broken_views)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        queries.scheduled_refresh(
            spark, data.add(raw_studies=make_raw_study_rows(study("A")))
        )


def test_validation_evaluates_columns_that_count_would_prune(
    spark, messy_data, monkeypatch
):
    def failing_query(versions_df):
        return versions_df.selectExpr(
            "phase", "raise_error(concat('bad ', phase))::string AS extra"
        )

    monkeypatch.setitem(ANALYTICS, "study_duration", failing_query)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        queries.validate_analytics(spark, messy_data)


def test_run_query_supports_named_queries_and_parameterized_sql(raw_of):
    # This synthetic name would alter the statement if it were interpolated instead of bound.
    injection_payload = "x' OR '1' = '1"
    raw_df = raw_of(
        study("A", conditions=["Asthma"]),
        study("B", conditions=[injection_payload, "Asthma"]),
    )
    assert rows(run_query(raw_df, "top_conditions")) == [
        ("Asthma", 2),
        (injection_payload, 1),
    ]
    sql = "SELECT nct_id FROM stg_conditions WHERE condition_name = :name"
    assert rows(run_query(raw_df, sql, {"name": injection_payload})) == [("B",)]
    assert ("stg_locations",) in rows(run_query(raw_df, "SHOW TABLES"), "tableName")


def test_current_studies_upsert_is_atomic_and_idempotent(spark, tmp_path):
    def make_batch_df(*changes):
        raw_rows = [
            make_raw_study_row(
                n, nct_id, study(nct_id, status=status), timestamp_at(days=day)
            )
            for n, (nct_id, status, day) in enumerate(changes)
        ]
        return spark.createDataFrame(raw_rows, schemas.RAW_STUDIES)

    def read_snapshot() -> list[tuple]:
        return sorted(
            rows(
                CurrentStudies(spark, tmp_path).read(),
                "nct_id",
                "overall_status",
                "action",
            )
        )

    table = CurrentStudies(spark, tmp_path)
    table.merge(make_batch_df(("A", "old", 5), ("B", "old", 5), ("C", "old", 5)))
    initial_snapshot = read_snapshot()
    changes_df = make_batch_df(
        ("A", None, 5), ("B", "late", 4), ("D", "first", 1), ("D", "new", 1)
    )
    with crash_before_publishing("commit=1"):
        table.merge(changes_df)
    assert read_snapshot() == initial_snapshot

    expected = [
        ("A", None, "updated"),
        ("B", "old", "unchanged"),
        ("C", "old", "unchanged"),
        ("D", "new", "inserted"),
    ]
    table.merge(changes_df)
    assert read_snapshot() == expected
    table.merge(changes_df)
    assert read_snapshot() == [
        (nct_id, status, "unchanged") for nct_id, status, _ in expected
    ]


def test_phase_totals_merge_is_idempotent_across_overlapping_batches(
    spark, messy_data, tmp_path
):
    raw_df = RAW_STUDIES.read(spark, messy_data)
    totals = PhaseTotals(spark, tmp_path)
    for month in (202410, 202411, 202411):
        totals.merge(raw_df.filter(ingest_month() == month))
    assert totals.merge(raw_df) == [202501, 202502, 202503]
    assert totals.merge(raw_df) == []
    assert_matches_sql_definition(totals.read(), "phase_totals_merge", messy_data)


def test_phase_totals_count_late_arriving_rows_once_after_crash(
    spark, messy_data, tmp_path
):
    raw_df = RAW_STUDIES.read(spark, messy_data)
    totals = PhaseTotals(spark, tmp_path)
    with crash_before_publishing("commit=202501"):
        totals.merge(raw_df.filter("id % 4 > 0"))
    assert totals.merge(raw_df) and not totals.merge(raw_df)
    assert_matches_sql_definition(totals.read(), "phase_totals_merge", messy_data)


def test_release_is_published_atomically(spark, raw_of, tmp_path, caplog):
    raw_df = raw_of(study("A", conditions=["x"]), study("B", conditions=["x", "y"]))
    releases = Releases(spark, tmp_path / "releases")
    releases.publish("first", raw_df.filter("id = 1"))
    with crash_before_publishing("commit=1"):
        releases.publish("second", raw_df)
    assert rows(releases.read("top_conditions")) == [("x", 1)]
    for name in ("second", "first"):
        releases.publish(name, raw_df)
    assert (
        releases.names() == ["first", "second"]
        and "study_duration has no rows" in caplog.text
    )
    assert sorted(rows(releases.compare("first", "second"))) == [
        ("top_conditions", "x", None, 1, 2, None, None),
        ("top_conditions", "y", None, None, 1, None, None),
        ("trials_by_phase", None, None, 1, 2, 100.0, 100.0),
    ]


def test_retention_archives_without_data_loss_and_reserves_hashes_and_ids(
    spark, data, tmp_path
):
    # The late-arriving version has the highest id but the oldest timestamp.
    day_by_id = {9: 1, 2: 2, 3: 5, 4: 6}
    raw_rows = [
        make_raw_study_row(n, "A", study("A", title=str(n)), timestamp_at(days=day))
        for n, day in day_by_id.items()
    ]
    path = data.add(raw_studies=[*raw_rows, make_raw_study_row(1, "B", study("B"))])
    store = RawStore(spark, tmp_path / "store", RAW_STUDIES.path(path))
    field_table = FieldTable(spark, store.field_table)
    with crash_before_publishing("commit=0"):
        apply_retention(store, timestamp_at(days=5))
    assert (field_table.follow(store).count(), store.read_archive().count()) == (5, 0)
    assert [apply_retention(store, timestamp_at(days=day)) for day in (5, 5, 6)] == [
        1,
        0,
        1,
    ]
    assert [move["cutoff"] for move in store.moves()] == [
        str(timestamp_at(days=5)),
        str(timestamp_at(days=6)),
    ]
    assert sorted(rows(store.read_archive())) == sorted(raw_rows[:2])

    data.add(
        study_feed=[
            make_study_feed_row(1, study("A", title="9")),
            make_study_feed_row(2, study("C")),
        ]
    )
    added_df = load_deliveries(store, STUDY_FEED.read(spark, path)).added
    assert rows(added_df, "id", "nct_id") == [(10, "C")]
    for df in (store.read(), field_table.follow(store)):
        assert sorted(rows(df, "id")) == [(1,), (3,), (4,), (10,)]


def test_sql_files_run_in_filename_order_and_errors_include_filename(raw_of, tmp_path):
    raw_df = raw_of(study("A"), study("B"))
    query_path = tmp_path / "query.txt"
    view_template = "-- A comment; with a semicolon.\nCREATE OR REPLACE TEMP VIEW {} AS FROM {};\n-- End."
    (tmp_path / "Z.sql").write_text(view_template.format("earlier", "stg_studies"))
    (tmp_path / "a.sql").write_text(view_template.format("later", "earlier"))
    query_path.write_text("SELECT nct_id, nct_id FROM later ORDER BY 1 DESC;")
    assert rows(run_files(raw_df, query_path, tmp_path)) == [("B", "B"), ("A", "A")]
    query_path.write_text("SELECT int(nct_id) FROM later")
    with pytest.raises(SqlFileError, match="query.txt"):
        run_files(raw_df, query_path, tmp_path)
    (tmp_path / "b.sql").write_text(view_template.format("broken", "no_such_table"))
    with pytest.raises(SqlFileError, match="b.sql"):
        run_files(raw_df, query_path, tmp_path)
