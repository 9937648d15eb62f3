"""Tests for each job's least obvious rule, using small inputs and hand-computed results."""

import json
from datetime import date

import pytest

from studylake.catalog import JOBS
from tests.support import (
    timestamp_at,
    to_multiset,
    make_study_feed_row,
    make_api_page_row,
    rows,
    run,
    study,
    make_raw_study_row,
    make_raw_study_rows,
)


@pytest.fixture
def answer(spark, data):
    """Run a job on the test's tables and return a row multiset, optionally of selected columns."""

    def run_job(job_name, *columns, **options):
        return to_multiset(rows(JOBS[job_name](spark, data.path, **options), *columns))

    return run_job


def write_raw_studies(data, *documents):
    data.add(raw_studies=make_raw_study_rows(*documents))


def make_location(country, facility=None, **extra_fields):
    return {"country": country, "facility": facility, **extra_fields}


def make_intervention(name, intervention_type="DRUG"):
    return {"type": intervention_type, "name": name}


def test_results_are_due_one_year_after_completion_and_missing_flag_is_not_overdue(
    data, answer
):
    def make_trial(key, end_date, status="COMPLETED", **flags):
        return study(key, sponsor_class="NIH", status=status, end=end_date) | flags

    write_raw_studies(
        data,
        make_trial("due that day", "2024-01-02", hasResults=True),
        make_trial("due next day", "2024-01-04", hasResults=False),
        make_trial("late", "2020-01-01", hasResults=False),
        make_trial("silent", "2020-01-01"),
        make_trial("stopped", "2020-01-01", "TERMINATED", hasResults=False),
    )
    assert answer("results_reporting") == to_multiset([("NIH", 3, 1, 1, 50.0)])


def test_slippage_compares_first_and_last_valid_dates(data, answer):
    end_dates = ["2025-03", "2025-03-01", "2026-01-01", "2025-02-27", "2025-02-30"]
    reverted_versions = [
        study("B", end=end) for end in ("2025-01-01", "2025-06-01", "2025/1/1")
    ]
    write_raw_studies(
        data, *(study("A", end=end) for end in end_dates), *reverted_versions
    )
    assert answer("completion_slippage") == to_multiset(
        [("A", date(2025, 3, 1), date(2025, 2, 27), -2)]
    )


def test_new_records_are_earliest_valid_deliveries_not_already_stored(data, answer):
    write_raw_studies(data, study("A"))
    earliest = make_study_feed_row(3, study("B"), received=timestamp_at())
    feed = [
        make_study_feed_row(1, study("A")),
        make_study_feed_row(2, study("B")),
        earliest,
    ]
    data.add(
        study_feed=[
            *feed,
            make_study_feed_row(4, {}),
            make_study_feed_row(5, {}, key="K"),
        ]
    )
    assert answer("new_records", "delivery_id", "nct_id") == to_multiset(
        [(3, "B"), (5, "K")]
    )


def test_page_state_uses_first_matching_rule(data, answer):
    duplicate_key_body = '{"n": 1, "n": 2, "studies": [{}, 5, null]}'
    wrong_type_body = '{"studies": {"a": 1}, "nextPageToken": ""}'
    pages = [
        make_api_page_row(1, 1, body=duplicate_key_body),
        make_api_page_row(1, 2, body=wrong_type_body),
        make_api_page_row(1, 3, body="[]"),
    ]
    data.add(
        api_pages=[
            *pages,
            make_api_page_row(1, 4, [{}], then="t", status=400),
            pages[0],
        ]
    )
    assert answer(
        "page_scan", "page_state", "record_count", "next_page_token"
    ) == to_multiset(
        [
            ("ok", 3, None),
            ("empty", 0, ""),
            ("unreadable", 0, None),
            ("failed", 0, None),
        ]
    )
    assert answer("page_records", "pos", "raw_json") == to_multiset(
        [(0, "{}"), (1, None), (2, None)]
    )


def test_dedup_ignores_json_formatting_and_duplicate_rows(data, answer):
    original = make_study_feed_row(
        7, '{"a": "é", "b": 1}', source="early", received=timestamp_at()
    )
    reformatted = make_study_feed_row(2, json.dumps({"b": 1, "a": "é"}, indent=2))
    data.add(study_feed=[original, original, reformatted, make_study_feed_row(3, "[]")])
    columns = (
        "delivery_id",
        "source",
        "delivery_count",
        "source_count",
        "last_received_at",
    )
    assert answer("batch_dedup", *columns) == to_multiset(
        [(7, "early", 2, 2, timestamp_at(minutes=2))]
    )


def test_views_count_payload_keys_and_raw_table_counts_stored_keys(data, answer):
    documents = {
        "A": study("A", conditions=["x", "x", None]),
        "a": study("A"),
        "B": study(),
    }
    data.add(
        raw_studies=[
            make_raw_study_row(n, *item) for n, item in enumerate(documents.items())
        ]
    )
    assert answer(
        "staging_views", "relation_name", "row_count", "study_count"
    ) == to_multiset(
        [("raw_studies", 3, 3), ("stg_studies", 3, 1), ("stg_conditions", 3, 1)]
        + [("stg_interventions", 0, 0), ("stg_locations", 0, 0)]
    )


def test_each_intervention_row_joins_to_every_study_version(data, answer):
    write_raw_studies(
        data,
        study("A", interventions=[make_intervention("x"), make_intervention("x")]),
        study("A", interventions=[make_intervention("x")], status="COMPLETED"),
        study("A", status="COMPLETED"),
        study(interventions=[make_intervention("keyless")]),
    )
    assert answer("intervention_study_join") == to_multiset(
        [("A", "DRUG", "x", None, 3), ("A", "DRUG", "x", "COMPLETED", 6)]
    )


def test_current_phase_orders_versions_by_timestamp_before_id(data, answer):
    data.add(
        raw_studies=[
            make_raw_study_row(
                1, "A", study("A", phases=["NA"], enrollment=5), timestamp_at(days=2)
            ),
            make_raw_study_row(
                2,
                "A",
                study("A", phases=["PHASE1"], enrollment=99),
                timestamp_at(days=1),
            ),
            make_raw_study_row(3, "B", study("B", phases=["NA"])),
            make_raw_study_row(4, "C", study("C", phases=[])),
        ]
    )
    assert answer("current_trials_by_phase") == to_multiset(
        [(None, "NA", 2, 66.67, 5), (None, None, 1, 33.33, None)]
    )


def test_profile_includes_child_rows_from_latest_version_only(data, answer):
    sites = [make_location("FR"), None, make_location("FR")]
    latest = study("A", conditions=["b", None, "B", "b"], locations=sites)
    write_raw_studies(
        data, study("A", interventions=[make_intervention("old")]), latest
    )
    assert answer("study_profiles") == to_multiset(
        [("A", None, None, None, ["B", "b"], [], ["FR"], 3, 2, timestamp_at(days=1))]
    )


def test_sponsor_median_is_not_weighted_by_conditions_or_sites(data, answer):
    write_raw_studies(
        data,
        study(
            "A",
            sponsor="S",
            enrollment=10,
            conditions=["x", "y"],
            locations=[make_location("FR")] * 3,
        ),
        study("B", sponsor="S", enrollment=15, conditions=["x"], status="COMPLETED"),
        study("C", sponsor="S", status="completed"),
        study("D"),
    )
    assert answer("sponsor_portfolio") == to_multiset(
        [("S", None, 3, 1, 25, 12.5, 2, 1), (None, None, 1, 0, None, None, 0, 0)]
    )


def test_study_is_counted_once_per_condition_and_intervention_name(data, answer):
    interventions = [
        make_intervention("d"),
        make_intervention("d", "DEVICE"),
        make_intervention(None),
    ]
    write_raw_studies(
        data,
        study(
            "A",
            conditions=[*"xx", None],
            interventions=interventions,
            status="WITHDRAWN",
            sponsor="S",
        ),
        study(
            "B",
            conditions=["x"],
            interventions=[make_intervention("d")],
            status="SUSPENDED",
        ),
    )
    assert answer("condition_intervention_outcomes") == to_multiset(
        [("x", "d", 2, 0, 1, 1)]
    )


def test_active_period_includes_start_and_end_months(data, answer):
    write_raw_studies(
        data,
        study("A", start="2020-12-31", end="2021-02-01"),
        study("B", start="2021-04-09", end="2021-04-09"),
        study("reversed", start="2021-04-09", end="2021-04-08"),
    )
    assert answer("active_trials_by_month") == to_multiset(
        [(None, date(2020, 12, 1), 1, 1, 0), (None, date(2021, 1, 1), 1, 0, 0)]
        + [(None, date(2021, 2, 1), 1, 0, 1), (None, date(2021, 4, 1), 1, 1, 1)]
    )


def test_country_share_denominator_includes_studies_without_conditions(data, answer):
    conditions_by_study = {"A": [*"gfedcbaa"], "B": ["g"], "C": [], "D": None}
    write_raw_studies(
        data,
        *(
            study(k, conditions=v, locations=[make_location("FR")] * 2)
            for k, v in conditions_by_study.items()
        )
    )
    assert answer("top_conditions_by_country") == to_multiset(
        [
            ("FR", "g", 1, 2, 4, 50.0),
            *(("FR", c, n, 1, 4, 25.0) for n, c in enumerate("abcd", 2)),
        ]
    )


def test_tied_facilities_share_rank_and_skip_next_rank(data, answer):
    sites = [make_location("FR", "one"), make_location("FR", "two")]
    write_raw_studies(
        data,
        study("A", locations=sites * 2, status="RECRUITING"),
        study(
            "B",
            locations=[
                *sites,
                make_location("FR", "two", city="Lyon"),
                make_location(None, "nowhere"),
            ],
        ),
    )
    columns = ("facility", "city", "study_count", "recruiting_count", "country_rank")
    assert answer("facility_activity", *columns) == to_multiset(
        [("one", None, 2, 1, 1), ("two", None, 2, 1, 1), ("two", "Lyon", 1, 0, 3)]
    )


def test_versions_with_same_timestamp_produce_empty_validity_interval(data, answer):
    days_by_id = {1: 5, 2: 5, 3: 1}
    data.add(
        raw_studies=[
            make_raw_study_row(n, "A", study(str(n)), timestamp_at(days=d))
            for n, d in days_by_id.items()
        ]
    )
    assert answer(
        "study_history", "id", "version_no", "valid_to", "is_current"
    ) == to_multiset(
        [
            (3, 1, timestamp_at(days=5), False),
            (1, 2, timestamp_at(days=5), False),
            (2, 3, None, True),
        ]
    )


def test_monthly_status_is_forward_filled_and_overwritten_by_null(data, answer):
    first = study("A", status="RECRUITING")
    last = study("A")
    data.add(
        raw_studies=[
            make_raw_study_row(1, "A", first),
            make_raw_study_row(2, "A", last, timestamp_at(days=59)),
        ]
    )
    assert answer("status_at_month_ends") == to_multiset(
        (date(2025, month, 1), "RECRUITING" if month < 3 else None, 1)
        for month in (1, 2, 3)
    )


def test_version_changes_reports_only_changed_values(data, answer):
    write_raw_studies(
        data,
        study("A", title=45.0, enrollment="12"),
        study(
            "A",
            title=45.0,
            enrollment=12.0,
            phases="misshapen",
            conditions=["elsewhere"],
        ),
        study("A", title=45.0, enrollment=12.5, summary=""),
    )
    assert answer(
        "version_changes", "id", "field_name", "old_value", "new_value"
    ) == to_multiset(
        [(3, "enrollment_count", "12", "13"), (3, "brief_summary", None, "")]
    )


def test_site_changes_ignores_duplicates_and_tracks_removed_and_restored_sites(
    data, answer
):
    sites_by_version = [
        [make_location("FR")],
        [make_location("FR", state="x"), make_location("FR"), {}],
        None,
        [make_location("FR")] * 3,
    ]
    write_raw_studies(
        data, *(study("A", locations=sites) for sites in sites_by_version)
    )
    assert answer("site_changes", "id", "country", "change_kind") == to_multiset(
        [(3, "FR", "removed"), (4, "FR", "added")]
    )


def test_time_to_transition_is_measured_from_start_of_status_period(data, answer):
    statuses = ["R", "R", None, None, None, "R", None]
    write_raw_studies(
        data,
        *(study("A", status=status, title=str(n)) for n, status in enumerate(statuses))
    )
    assert answer("status_transitions") == to_multiset(
        [("R", None, 2, 1, 1.5), (None, "R", 1, 1, 3.0)]
    )


def test_only_delivery_restoring_earlier_content_counts_as_revert(data, answer):
    feed = [
        make_study_feed_row(n, study("K", title=title))
        for n, title in enumerate("ABAAB", start=1)
    ]
    data.add(
        study_feed=[
            *feed,
            feed[2],
            make_study_feed_row(6, study("K", title="A"), key="other"),
        ]
    )
    columns = ("delivery_id", "previous_delivery_id", "first_delivery_id")
    assert answer("reverted_deliveries", *columns) == to_multiset(
        [(3, 2, 1), (5, 4, 2)]
    )


def test_child_rows_without_payload_key_are_orphans_regardless_of_stored_key(
    data, answer
):
    with_key = study("A", conditions=["x"])
    without_key = study(conditions=["x", None])
    data.add(
        raw_studies=[
            make_raw_study_row(1, "A", with_key),
            make_raw_study_row(2, "A", without_key),
        ]
    )
    assert answer("orphan_child_rows") == to_multiset(
        [("stg_conditions", "api", 3, 2, 1)]
    )


def test_spelling_mismatch_covers_only_surrounding_spaces_and_ascii_case(data, answer):
    key_pairs = [(" a ", "A"), ("é", "É"), ("\ta", "a"), ("", None), ("", "")]
    data.add(
        raw_studies=[
            make_raw_study_row(n, stored_key, study(payload_key))
            for n, (stored_key, payload_key) in enumerate(key_pairs)
        ]
    )
    assert answer("key_mismatches", "id", "mismatch") == to_multiset(
        enumerate(["spelling", "different", "different", "missing"])
    )


def test_duplicate_titles_compares_only_latest_versions_across_studies(data, answer):
    titles = [("b", "A Trial"), ("B", " a trial "), ("C", "a trial"), ("C", "a  trial")]
    write_raw_studies(
        data,
        *(study(key, title=title) for key, title in [*titles, ("D", " "), ("E", "")])
    )
    assert answer("duplicate_titles") == to_multiset(
        [("b", "A Trial", "a trial", 2, "B"), ("B", " a trial ", "a trial", 2, "B")]
    )


def test_empty_strings_and_invalid_dates_are_not_counted_as_null(data, answer):
    write_raw_studies(
        data, study("", start="soon", enrollment="many"), study(phases=["NA"])
    )
    rates = dict(answer("null_rates", "field_name", "null_rate").elements())
    assert len(rates) == 12
    assert {name for name in rates if rates[name] == 0.5} == {
        "nct_id",
        "start_date",
        "phase",
    }


def test_latency_includes_failures_and_uses_nearest_rank_percentile(data, answer):
    pages = [
        make_api_page_row(1, n, [{}], elapsed_ms=n, status=500 if n > 18 else 200)
        for n in range(1, 21)
    ]
    unknown_run_page = make_api_page_row(2, 1, status=None, elapsed_ms=None)
    data.add(ingest_runs=[run(1)], api_pages=[*pages, pages[-1], unknown_run_page])
    day = timestamp_at().date()
    assert answer("fetch_health") == to_multiset(
        [(day, "api", 20, 1, 2, 18, 10.5, 19), (day, None, 1, 1, 1, 0, None, None)]
    )


def test_volume_baseline_uses_previous_seven_days_including_zero_volume_days(
    data, answer
):
    days = [*range(7), 7, 7, 9, 9, 9]
    data.add(
        raw_studies=[
            make_raw_study_row(n, "A", study(str(n)), timestamp_at(days=d))
            for n, d in enumerate(days)
        ]
    )
    assert answer(
        "ingest_volume_alerts", "version_count", "baseline", "alert"
    ) == to_multiset(
        [(1, None, None)] * 7 + [(2, 1.0, None), (0, 8 / 7, "low"), (3, 1.0, "high")]
    )
