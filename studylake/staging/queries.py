"""Staging jobs that read their input tables from a data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from studylake.sources.inputs import RAW_STUDIES
from studylake.sources.scratch import scratch_path
from studylake.staging import export, fields, relations

# Fields requested by analysts that are not included in any staging relation.
EXTRA_PATHS = {
    "last_update": "protocolSection.statusModule.lastUpdatePostDateStruct.date",
    "second_phase": "protocolSection.designModule.phases[1]",
    "minimum_age": "protocolSection.eligibilityModule.minimumAge",
    "has_results": "hasResults",
}


def stg_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core columns of every stored version."""
    return relations.STUDIES.rows(RAW_STUDIES.read(spark, data_dir))


def stg_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per condition in each stored version."""
    return relations.CONDITIONS.rows(RAW_STUDIES.read(spark, data_dir))


def stg_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per intervention in each stored version."""
    return relations.INTERVENTIONS.rows(RAW_STUDIES.read(spark, data_dir))


def stg_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per site in each stored version."""
    return relations.LOCATIONS.rows(RAW_STUDIES.read(spark, data_dir))


def staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw view and the four staging views, and return a summary of each."""
    view_names = relations.register_views(RAW_STUDIES.read(spark, data_dir))
    return relations.describe_views(spark, view_names)


def study_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's parsed start and completion dates and its duration in months."""
    dates_df = fields.with_dates(RAW_STUDIES.read(spark, data_dir))
    return dates_df.select("id", "start_day", "completion_day", "duration_months")


def json_extract(
    spark: SparkSession, data_dir: str, paths: Mapping[str, str] = EXTRA_PATHS
) -> DataFrame:
    """Extract fields not exposed by the views from the stored documents by JSON path."""
    return fields.extract_paths(RAW_STUDIES.read(spark, data_dir), paths)


def staging_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the four relations by ingestion month and return exported row and study counts."""
    target = target or scratch_path(spark, "export")
    export.export_staging(RAW_STUDIES.read(spark, data_dir), target)
    return export.summarize_export(spark, target)
