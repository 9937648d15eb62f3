"""Tests that models are accurate on held-out data and produce a prediction for every study."""

from datetime import datetime
from random import Random

import numpy as np
import pytest

from studylake.models import queries
from studylake.models.predictions import predict_completion
from studylake.models.regions import REGIONS
from tests.support import (
    DataFolder,
    to_multiset,
    run_sql_definition,
    rows,
    site,
    study,
    make_raw_study_row,
    make_raw_study_rows,
)

PHASES = "('PHASE1', 'PHASE2', 'PHASE3', 'PHASE4')"
LABELS = {
    "completion_model": "CASE WHEN overall_status = 'COMPLETED' THEN 1 "
    "WHEN overall_status IN ('TERMINATED', 'WITHDRAWN') THEN 0 END",
    "duration_model": "CASE WHEN duration_months >= 0 THEN duration_months END",
    "phase_imputation": f"CASE WHEN phase IN {PHASES} THEN phase END",
}
PREDICTION_VALIDATORS = {
    "completion_model": lambda probability: 0 <= probability <= 1,
    "duration_model": lambda months: 0 <= months < 1e6,
    "phase_imputation": lambda phase: f"'{phase}'" in PHASES,
}


def split_train_test(df):
    scored_pdf = df.toPandas()
    return (
        scored_pdf[scored_pdf.split == "train"],
        scored_pdf[scored_pdf.split == "test"],
    )


def test_completion_model_auc_and_calibration(spark, sample_data):
    _, test = split_train_test(queries.completion_model(spark, sample_data))
    positive_scores, negative_scores = (
        test.probability[test.label == label].to_numpy() for label in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.68
    assert test.probability.mean() == pytest.approx(test.label.mean(), abs=0.1)


def test_duration_model_outperforms_mean_baseline(spark, sample_data):
    train, test = split_train_test(queries.duration_model(spark, sample_data))
    mae = (test.label - test.predicted_months).abs().mean()
    assert mae <= 0.8 * (test.label - train.label.mean()).abs().mean()


def test_phase_imputation_meets_accuracy_threshold(spark, sample_data):
    _, test = split_train_test(queries.phase_imputation(spark, sample_data))
    assert (test.label == test.predicted_phase).mean() >= 0.55


@pytest.mark.parametrize("tables", ["messy_data", "empty_data"])
@pytest.mark.parametrize("model", LABELS)
def test_every_study_has_expected_label_and_valid_prediction(
    spark, request, model, tables
):
    data_dir = request.getfixturevalue(tables)
    columns = (
        f"study_type, nct_id, {LABELS[model]} AS label, CASE WHEN label IS NULL THEN 'unlabelled' "
        "WHEN ingested_at < '2025-02-01' THEN 'train' ELSE 'test' END"
    )
    expected = [
        (nct_id, split, label)
        for study_type, nct_id, label, split in run_sql_definition(
            "current_versions", data_dir, columns
        )
        if model != "phase_imputation" or study_type == "INTERVENTIONAL"
    ]
    scored_rows = rows(getattr(queries, model)(spark, data_dir))
    assert to_multiset(row[:3] for row in scored_rows) == to_multiset(expected)
    assert all(PREDICTION_VALIDATORS[model](row[3]) for row in scored_rows)


@pytest.mark.parametrize(
    ("model", "answers"),
    [
        ("completion_model", [{"status": "COMPLETED"}, {"status": "WITHDRAWN"}]),
        ("duration_model", [{"end": "2020-06-01"}, {"end": "2024-01-01"}]),
        ("phase_imputation", [{"phases": ["PHASE2"]}, {"phases": ["PHASE4"]}]),
    ],
)
def test_held_out_labels_do_not_leak_into_model(spark, tmp_path, model, answers):
    def fit_and_predict(flip_labels: int) -> dict:
        rng, raw_rows = Random(5), []
        for i in range(120):
            class_index = rng.randrange(2)
            is_held_out = i >= 60
            document = study(
                type="INTERVENTIONAL",
                start="2020-01-01",
                conditions=[f"condition {class_index}", f"unseen {i}"],
                enrollment=rng.choice([None, -5, 30, 2**31 - 1]),
                **answers[class_index ^ (flip_labels if is_held_out else 0)],
            )
            raw_rows.append(
                make_raw_study_row(
                    i, f"S{i}", document, datetime(2025, 1 + is_held_out, 1)
                )
            )
        path = DataFolder(tmp_path / str(flip_labels)).add(raw_studies=raw_rows)
        return {row[0]: row[3] for row in rows(getattr(queries, model)(spark, path))}

    baseline = fit_and_predict(0)
    assert len(set(baseline.values())) > 1 and all(
        map(PREDICTION_VALIDATORS[model], baseline.values())
    )
    assert fit_and_predict(1) == (
        baseline if model == "phase_imputation" else pytest.approx(baseline, rel=1e-4)
    )


def test_rare_token_affects_prediction(raw_of):
    common_tokens = [f"common{i}" for i in range(600)]
    raw_df = raw_of(
        *(
            study(f"A{n}", conditions=common_tokens, status="COMPLETED")
            for n in range(20)
        ),
        *(
            study(f"B{n}", conditions=[*common_tokens[1:], "rare"], status="WITHDRAWN")
            for n in range(3)
        ),
        study("with", conditions=["rare"]),
        study("without", conditions=["other"]),
    )
    probabilities = dict(rows(predict_completion(raw_df), "nct_id", "probability"))
    assert probabilities["with"] < probabilities["without"] - 0.05


def to_unit_vectors(latitudes, longitudes) -> np.ndarray:
    lat_rad = np.radians(latitudes)
    lon_rad = np.radians(longitudes)
    return np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )


@pytest.mark.parametrize("tables", ["sample_data", "messy_data"])
def test_region_clusters_are_compact_and_converged(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = queries.site_regions(spark, data_dir).toPandas()
    counts = {
        (row.latitude, row.longitude): row.study_count for row in result.itertuples()
    }
    assert counts == to_multiset(
        run_sql_definition("current_points", data_dir, "latitude, longitude")
    )
    assert result.region_id.between(0, REGIONS - 1).all()

    points = to_unit_vectors(result.latitude, result.longitude)
    weights = result.study_count.to_numpy()
    centroids = to_unit_vectors(result.center_latitude, result.center_longitude)
    distances = np.linalg.norm(points - centroids, axis=1)
    min_distances = np.linalg.norm(
        points[:, None] - np.unique(centroids, axis=0), axis=2
    ).min(axis=1)
    assert distances == pytest.approx(min_distances, abs=1e-6)

    def compute_min_cluster_cost(mask) -> float:
        return 2 * weights[mask].sum() - 2 * np.linalg.norm(
            weights[mask] @ points[mask]
        )

    cost = weights @ distances**2
    assert cost <= 0.15 * compute_min_cluster_cost(weights > 0)
    recentered_cost = sum(
        compute_min_cluster_cost(result.region_id == region)
        for region in range(REGIONS)
    )
    assert recentered_cost >= 0.95 * cost - 1e-9


def test_equivalent_coordinates_form_one_region(spark, data):
    pole_sites = [site(90, longitude) for longitude in range(20)]
    regions_df = queries.site_regions(
        spark,
        data.add(raw_studies=make_raw_study_rows(study("A", locations=pole_sites))),
    )
    assert [row[0] for row in rows(regions_df, "center_latitude")] == pytest.approx(
        [90] * 20
    )
