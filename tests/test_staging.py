"""Tests for staging relations, staging exports and extraction of additional fields."""

from datetime import date

import pytest

from studylake.analytics import dashboard, geography, portfolio
from studylake.history.changes import field_changes
from studylake.sources.filesystem import Folder
from studylake.sources.inputs import RAW_STUDIES
from studylake.staging.export import export_staging, read_export
from studylake.staging.field_table import FieldTable
from studylake.staging.fields import extract_paths, with_fields
from studylake.staging.relations import CONDITIONS, LOCATIONS, RELATIONS, STUDIES
from tests.support import (
    assert_matches_sql_definition,
    timestamp_at,
    physical_plan,
    rows,
    site,
    study,
    make_raw_study_row,
)


@pytest.mark.parametrize("count", ["many", "", True, 2**31, {"n": 1}])
def test_invalid_count_fails_staging_but_reads_as_null_elsewhere(raw_of, count):
    raw_df = raw_of(study("A", enrollment=count, status="COMPLETED"))
    with pytest.raises(Exception, match="enrollment_count is not a valid number"):
        STUDIES.rows(raw_df).collect()
    assert rows(STUDIES.rows(raw_df), "overall_status") == [("COMPLETED",)]
    assert rows(with_fields(raw_df, "enrollment_count"), "enrollment_count") == [
        (None,)
    ]


def test_invalid_coordinate_fails_staging_but_is_skipped_by_site_catchment(raw_of):
    raw_df = raw_of(
        study("A", locations=[site("north", 1), site("2.5", -0.0), site(2.5, 0)])
    )
    with pytest.raises(Exception, match="latitude is not a valid number: north"):
        LOCATIONS.rows(raw_df).collect()
    assert rows(geography.site_catchment(raw_df)) == [(2.5, 0.0, 1, 1, 1)]


def test_child_relation_has_one_row_per_element_for_any_projection(raw_of):
    raw_df = raw_of(
        study("A", locations=[{"city": "X"}, None, "text"]), study("B", locations="X")
    )
    assert rows(LOCATIONS.rows(raw_df, "nct_id")) == [("A",)] * 3
    assert rows(LOCATIONS.rows(raw_df, "city", keep=["id"])) == [
        ("X", 1),
        (None, 1),
        (None, 1),
    ]


def test_extracts_indexed_overlapping_and_case_sensitive_paths(raw_of):
    raw_df = raw_of(
        {**study("A"), "arms": [{"size": 45.0}, None, "null"], "Arms": "other"}
    )
    cases = {
        "whole": ("arms", '[{"size":45.0},null,"null"]'),
        "element": ("arms[0]", '{"size":45.0}'),
        "null_element": ("arms[1]", None),
        "null_as_text": ("arms[2]", "null"),
        "past_the_end": ("arms[3].size", None),
        "other_shape": ("arms.size", None),
        "other_case": ("Arms", "other"),
    }
    extracted_df = extract_paths(
        raw_df, {name: path for name, (path, _) in cases.items()}
    )
    assert extracted_df.drop("id").first().asDict() == {
        name: expected for name, (_, expected) in cases.items()
    }


def test_reexporting_month_preserves_other_months_and_existing_files(
    spark, data, tmp_path
):
    export_dir = tmp_path / "export"

    def append_and_export(row_id: int, month: date | None) -> list[str]:
        new_rows = [
            make_raw_study_row(
                row_id,
                "J",
                study(f"January {row_id}", conditions=["x"]),
                timestamp_at(days=30),
            ),
            make_raw_study_row(
                -row_id,
                "F",
                study(f"February {row_id}", conditions=["x"]),
                timestamp_at(days=31),
            ),
        ]
        export_staging(
            RAW_STUDIES.read(spark, data.add(raw_studies=new_rows)),
            str(export_dir),
            month,
        )
        return sorted(
            key
            for (key,) in rows(
                read_export(spark, str(export_dir), CONDITIONS), "nct_id"
            )
        )

    assert append_and_export(1, None) == ["February 1", "January 1"]
    initial_files = {file.name for file in export_dir.rglob("*.parquet")}
    assert append_and_export(2, date(2025, 2, 14)) == [
        "February 1",
        "February 2",
        "January 1",
    ]
    assert initial_files < {file.name for file in export_dir.rglob("*.parquet")}
    for relation in RELATIONS:
        exported_df = read_export(spark, str(export_dir), relation)
        assert exported_df.columns == [*relation.columns, "ingest_year", "ingest_month"]


def test_export_interrupted_mid_swap_keeps_all_months_readable(
    spark, raw_of, tmp_path, monkeypatch
):
    raw_df = raw_of(study("A"), study("B"))
    export_dir = str(tmp_path / "export")
    original_move_to = Folder.move_to

    def fail_on_pending_move(folder, destination):
        if "/_pending-" in folder.path:
            raise OSError("stopped")
        original_move_to(folder, destination)

    export_staging(raw_df.filter("id = 1"), export_dir)
    initial_rows = rows(read_export(spark, export_dir, STUDIES))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move_to", fail_on_pending_move)
        export_staging(raw_df, export_dir)
    assert rows(read_export(spark, export_dir, STUDIES)) == initial_rows != []
    export_staging(raw_df, export_dir)
    assert sorted(rows(read_export(spark, export_dir, STUDIES), "nct_id")) == [
        ("A",),
        ("B",),
    ]


def test_jobs_accept_field_table_in_place_of_raw_table(spark, messy_data, tmp_path):
    raw_df = RAW_STUDIES.read(spark, messy_data)
    table = FieldTable(spark, tmp_path)
    table.update(raw_df.filter("id < 500"))
    table.update(raw_df)
    fields_df = table.update(raw_df)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["commit=0", "commit=1"]
    jobs = {
        "dashboard_refresh": dashboard.panels,
        "sponsor_portfolio": portfolio.sponsor_portfolio,
        "version_changes": field_changes,
        "stg_locations": LOCATIONS.rows,
    }
    for name, job in jobs.items():
        result_df = job(fields_df)
        assert "from_json" not in physical_plan(result_df)
        assert_matches_sql_definition(result_df, name, messy_data)


def test_field_table_loads_late_arriving_lower_ids(spark, raw_of, tmp_path):
    raw_df = raw_of(study("A"), study("B"))
    table = FieldTable(spark, tmp_path / "fields")
    table.update(raw_df.filter("id = 2"))
    assert sorted(rows(table.update(raw_df), "payload_key")) == [("A",), ("B",)]
