"""Test the analytics queries against hand-calculated results for a few studies."""

import pytest

from studylake.analytics import core, dashboard, geography, portfolio
from studylake.history.versions import latest_versions
from tests.support import to_multiset, rows, site, study


def make_interventions(*intervention_types):
    return [{"type": intervention_type} for intervention_type in intervention_types]


def make_locations(*countries):
    return [{"country": country} for country in countries]


@pytest.fixture
def raw(raw_of):
    """Build a raw table with two versions of study A and three studies with incomplete data."""
    shared_fields = {
        "type": "INTERVENTIONAL",
        "phases": ["PHASE2", "PHASE3"],
        "start": "2020-01-31",
        "conditions": ["Asthma", "Asthma", "COPD"],
        "interventions": make_interventions("DRUG", "DRUG"),
        "locations": make_locations("US", "US", "FR"),
    }
    return raw_of(
        study("A", status="RECRUITING", end="2020-02-01", **shared_fields),
        study("A", status="COMPLETED", end="2021-01-01", **shared_fields),
        study(
            "B",
            type="INTERVENTIONAL",
            status="COMPLETED",
            phases=["NA"],
            start="2019-05",
            end="2020-05-10",
            conditions=["Asthma"],
            interventions=make_interventions("DEVICE", "DRUG"),
            locations=make_locations("FR", None),
        ),
        study(
            "C",
            type="OBSERVATIONAL",
            status="TERMINATED",
            phases=[],
            start="2022-03-01",
            end="2022-01-31",
            conditions=[],
            interventions=make_interventions(None),
        ),
        study("D"),
    )


def test_trials_by_phase(raw):
    assert rows(core.trials_by_phase(raw)) == [
        ("INTERVENTIONAL", "PHASE2", 2, 40.0),
        ("INTERVENTIONAL", "NA", 1, 20.0),
        ("OBSERVATIONAL", None, 1, 20.0),
        (None, None, 1, 20.0),
    ]


def test_top_conditions_counts_distinct_studies(raw):
    assert rows(core.top_conditions(raw)) == [("Asthma", 2), ("COPD", 1)]


def test_completion_rate_counts_every_intervention_version_pair(raw):
    # A has 4 DRUG rows and 2 versions, giving 8 pairs (4 completed). B adds 1 completed pair.
    expected = [("DEVICE", 1, 1, 100.0), ("DRUG", 2, 5, 55.56), (None, 1, 0, 0.0)]
    assert rows(core.interventions_completion_rate(raw)) == expected
    assert rows(core.interventions_completion_rate(raw, min_trials=2)) == expected[1:2]


def test_current_completion_rate_counts_studies(raw):
    expected = [("DEVICE", 1, 1, 100.0), ("DRUG", 2, 2, 100.0), (None, 1, 0, 0.0)]
    assert to_multiset(rows(portfolio.current_completion_rate(raw))) == to_multiset(
        expected
    )


def test_country_shares_are_computed_before_limit(raw):
    assert rows(core.trials_by_country(raw)) == [
        ("FR", 2, 3, 66.67),
        ("US", 1, 4, 33.33),
    ]
    assert rows(core.trials_by_country(raw, limit=1)) == [("FR", 2, 3, 66.67)]


def test_partial_dates_are_counted_but_excluded_from_duration_stats(raw):
    assert rows(core.study_duration(raw)) == [
        ("INTERVENTIONAL", "PHASE2", 2, 6.5, 1, 12),
        ("OBSERVATIONAL", None, 1, -2.0, -2, -2),
        ("INTERVENTIONAL", "NA", 1, None, None, None),
    ]


def test_analytics_accept_latest_versions_as_input(raw):
    assert rows(core.trials_by_country(latest_versions(raw))) == [
        ("FR", 2, 2, 66.67),
        ("US", 1, 2, 33.33),
    ]


def test_dashboard_metrics(raw):
    assert rows(dashboard.overview_metrics(raw)) == [(5, 2, 40.0, 2, 2)]
    assert rows(dashboard.phase_summary(raw)) == [("PHASE2", 2, 1), ("Unknown", 3, 2)]
    assert rows(dashboard.longest_durations(raw), "label", "avg_duration_months") == [
        ("INTERVENTIONAL / PHASE2", 6.5),
        ("OBSERVATIONAL / Unknown", -2.0),
    ]


def test_completed_pct_rounds_half_to_even(raw_of):
    raw_df = raw_of(study("A", status="COMPLETED"), *map(study, "BCDEFGH"))
    assert rows(dashboard.overview_metrics(raw_df), "completed_pct") == [(12.0,)]


def test_ties_at_limit_are_broken_by_code_point_with_nulls_last(raw_of):
    names = [None, "😷", "\uffee", "a", "Z", ""]
    raw_df = raw_of(
        study(
            "A", conditions=names, interventions=make_interventions(*names, *"123456")
        )
    )
    assert rows(core.top_conditions(raw_df, limit=5), "condition_name") == [
        (name,) for name in names[:0:-1]
    ]
    assert rows(dashboard.top_completion_rates(raw_df), "intervention_type")[-2:] == [
        ("a",),
        ("\uffee",),
    ]


def test_null_keys_produce_zero_study_counts_and_null_shares(raw_of):
    raw_df = raw_of(
        study(
            None,
            conditions=["Asthma"],
            locations=make_locations("FR"),
            interventions=make_interventions("DRUG"),
        )
    )
    assert rows(core.condition_shares(raw_df)) == [("Asthma", 0, None, 1)]
    assert rows(core.trials_by_country(raw_df)) == [("FR", 0, 1, None)]
    assert rows(core.interventions_completion_rate(raw_df)) == []


def test_study_with_many_sites_is_counted_once_per_site(raw_of):
    sites = [
        site(latitude, longitude)
        for latitude in range(-50, 50)
        for longitude in range(-100, 100)
    ]
    catchment_df = geography.site_catchment(raw_of(study("A", locations=sites * 2)))
    counts = rows(catchment_df, "local_studies", "nearby_points", "nearby_studies")
    assert to_multiset(counts) == {(1, 1, 1): len(sites)}
