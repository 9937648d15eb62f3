"""Tests for quarantine, condition name grouping and anomaly alerts, using injected faults."""

from random import Random

from studylake.quality import queries
from studylake.quality.anomalies import detect_anomalies
from studylake.quality.rules import Screening
from studylake.quality.spelling import condition_name_groups
from studylake.sources.inputs import KNOWN_VALUES, RAW_STUDIES
from tests.support import to_multiset, run_sql_definition, rows, study


def test_each_version_is_clean_or_quarantined_exactly_once(spark, messy_data, tmp_path):
    raw_df = RAW_STUDIES.read(spark, messy_data)
    screening = Screening(spark, tmp_path)
    for _ in range(2):
        screening.run(raw_df, KNOWN_VALUES.read(spark, messy_data))
    quarantined = rows(screening.quarantined(), *raw_df.columns)
    assert to_multiset(rows(screening.clean()) + quarantined) == to_multiset(
        rows(raw_df)
    )
    assert {row[:1] for row in quarantined} == set(
        run_sql_definition("quality_violations", messy_data, "id")
    )


def test_groups_format_variants_and_typos_but_not_distinct_conditions(raw_of):
    common_names = [
        "Crohn's Disease",
        "Hepatitis B",
        "Melanoma, Stage VIII",
        "Type 1 Diabetes",
        "Myopia",
    ]
    # The misspellings are synthetic test data.
    variants = {
        " CROHNS  disease": ("Crohn's Disease", "format"),
        "Melanoma stage viii": ("Melanoma, Stage VIII", "format"),
        "Crohn's Disase": ("Crohn's Disease", "typo"),
        "Hepatitiss B": ("Hepatitis B", "typo"),
        "Type 1 Diabetis": ("Type 1 Diabetes", "typo"),
        "Melnaoma, Stage VIII": ("Melanoma, Stage VIII", "typo"),
    }
    distinct_names = [
        "Hepatitis C",
        "Melanoma, Stage VII",
        "Type 2 Diabetes",
        "Hyopia",
        "Crhon's Disase",
        "",
    ]
    raw_df = raw_of(
        *(study(f"S{i}", conditions=common_names) for i in range(30)),
        study("S0", conditions=[*variants, None]),
        study("other", conditions=[*distinct_names, "Crohn's Disase"]),
        study("meant", title="A trial in myopla", conditions=["Myopla"]),
    )
    groups = {row[0]: row[1:] for row in rows(condition_name_groups(raw_df))}
    canonical = {
        name: (name, "canonical") for name in [*common_names, *distinct_names, "Myopla"]
    }
    assert {name: group[:2] for name, group in groups.items()} == canonical | variants
    assert groups["Crohn's Disase"][2:] == (2, 31)


def test_substitution_typo_requires_more_evidence_than_deletion(raw_of):
    # Two real conditions one letter apart, and a synthetic misspelling.
    names = ["Dysphagia"] * 8 + ["Dysphasia", "Dyspagia"]
    raw_df = raw_of(*(study(str(i), conditions=[name]) for i, name in enumerate(names)))
    groups = dict(rows(condition_name_groups(raw_df), "condition_name", "group_name"))
    assert groups == {
        "Dysphagia": "Dysphagia",
        "Dysphasia": "Dysphasia",
        "Dyspagia": "Dysphagia",
    }


def test_detects_typo_at_end_of_very_long_name(raw_of):
    # The name and its misspelling are synthetic test data.
    name = "chronic " * 10_000 + "bronchitis"
    names = [name] * 3 + [name.replace("chitis", "chtis")]
    raw_df = raw_of(
        *(study(str(i), conditions=[condition]) for i, condition in enumerate(names))
    )
    assert (
        rows(condition_name_groups(raw_df), "group_name", "group_trial_count")
        == [(name, 4)] * 2
    )


def test_name_groups_cover_every_name_and_count_each_study_once(spark, data_dir):
    groups = {
        row[0]: row[1:] for row in rows(queries.condition_name_groups(spark, data_dir))
    }
    expected_counts = dict(
        run_sql_definition("condition_shares", data_dir, "condition_name, trial_count")
    )
    expected_counts.pop(None, None)
    assert {name: group[2] for name, group in groups.items()} == expected_counts
    group_study_pairs = {
        (groups[name][0], key)
        for key, name in run_sql_definition("stg_conditions", data_dir)
        if name in groups
    }
    study_counts = to_multiset(
        (group,) for group, key in group_study_pairs if key is not None
    )
    for group, _, _, group_count in groups.values():
        assert groups[group][:2] == (group, "canonical")
        assert group_count == study_counts[(group,)]


def test_alerts_once_per_injected_anomaly_and_ignores_normal_studies(raw_of):
    rng = Random(4)

    def make_trial(key, phase, enrollment, status="COMPLETED", **fields):
        return study(
            key, phases=[phase], enrollment=enrollment, status=status, **fields
        )

    raw_df = raw_of(
        *(
            make_trial(f"small {n}", "PHASE1", rng.randrange(15, 45), "RECRUITING")
            for n in range(100)
        ),
        *(
            make_trial(f"small {n}", "PHASE1", rng.randrange(15, 45))
            for n in range(100)
        ),
        *(
            make_trial(f"large {n}", "PHASE3", rng.randrange(600, 1800))
            for n in range(100)
        ),
        *(
            make_trial("oversized", "PHASE1", 1000, title=f"Version {n}")
            for n in range(300)
        ),
        make_trial("leap", "PHASE3", 250),
        make_trial("leap", "PHASE3", 4000),
        make_trial("reopened", "PHASE3", 900),
        make_trial("reopened", "PHASE3", 900, "RECRUITING"),
        make_trial("breaks a rule", "PHASE3", 9_000_000),
        study("bare"),
    )
    alerts_df = detect_anomalies(raw_df)
    assert sorted(
        rows(alerts_df, "nct_id", "alert_kind", "field_name", "observed")
    ) == [
        ("leap", "jump", "enrollment_count", "4000"),
        ("oversized", "outlier", "enrollment_count", "1000"),
        ("reopened", "rare_status_change", "overall_status", "RECRUITING"),
    ]


def test_alerts_are_unique_and_scored(spark, data_dir):
    alerts = rows(
        queries.unusual_study_alerts(spark, data_dir),
        "id",
        "alert_kind",
        "field_name",
        "score",
    )
    assert len({alert[:3] for alert in alerts}) == len(alerts)
    assert all(1 <= alert[3] < 100 for alert in alerts)


def test_detects_typo_regardless_of_word_length(raw_of):
    # The words and their misspellings are synthetic test data.
    words = ["pneumono" * repeats + "coniosis" for repeats in (8, 5000)]
    names = words * 3 + [word.replace("coniosis", "conoisis") for word in words]
    raw_df = raw_of(*(study(str(i), conditions=[name]) for i, name in enumerate(names)))
    assert to_multiset(rows(condition_name_groups(raw_df), "group_name")) == {
        (word,): 2 for word in words
    }


def test_detects_extreme_outlier_in_small_sample(raw_of):
    raw_df = raw_of(
        *(study(str(count), enrollment=count) for count in [*range(20, 48), 9000])
    )
    assert rows(detect_anomalies(raw_df), "observed", "expected", "peers") == [
        ("9000", "34", 29)
    ]


def test_no_alert_for_long_tail_or_typical_transition_to_rare_status(raw_of):
    lengths = [55, 58, 60, 61, 62, 63, 90, 120, 200, 620] * 30
    raw_df = raw_of(
        *(
            study(str(n), status="RECRUITING", summary="x" * length)
            for n, length in enumerate(lengths)
        ),
        *(study(str(n), status="SUSPENDED") for n in range(2)),
    )
    assert rows(detect_anomalies(raw_df)) == []
