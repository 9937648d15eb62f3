"""Version history jobs that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from studylake.history import changes, versions
from studylake.operators.skew import use_all_cores
from studylake.sources.inputs import RAW_STUDIES, STUDY_FEED

DEFAULT_STUDY = "NCT20000000"


def study_versions(
    spark: SparkSession, data_dir: str, key: str = DEFAULT_STUDY
) -> DataFrame:
    """Return all stored versions of a study, newest first."""
    return versions.versions_of(RAW_STUDIES.read(spark, data_dir), key)


def latest_study(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Return the latest stored version of each study, optionally filtered by `key`."""
    return versions.latest_versions(RAW_STUDIES.read(spark, data_dir), key)


def raw_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored versions and distinct studies."""
    return versions.count_versions(RAW_STUDIES.read(spark, data_dir))


def study_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period of each study version (SCD Type 2)."""
    return versions.validity_periods(RAW_STUDIES.read(spark, data_dir))


def status_at_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count studies by status as of each month end, based on ingestion time."""
    return versions.status_at_month_ends(RAW_STUDIES.read(spark, data_dir))


def version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of the core fields changed by each revision."""
    return changes.field_changes(RAW_STUDIES.read(spark, data_dir))


def site_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites added or removed by each revision."""
    return changes.site_changes(RAW_STUDIES.read(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between statuses, with the average days spent in the previous status."""
    return changes.status_transitions(RAW_STUDIES.read(spark, data_dir))


def completion_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return studies whose completion date changed, with the difference in days."""
    return changes.completion_slippage(RAW_STUDIES.read(spark, data_dir))


def reverted_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries that revert a study to earlier content, which the store skips."""
    return changes.reverted_deliveries(use_all_cores(STUDY_FEED.read(spark, data_dir)))
