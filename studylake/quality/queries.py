"""Data quality checks and monitoring queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from studylake.operators.skew import use_all_cores
from studylake.quality import anomalies, drift, duplicates, monitoring, rules, spelling
from studylake.sources.inputs import API_PAGES, INGEST_RUNS, KNOWN_VALUES, RAW_STUDIES
from studylake.sources.scratch import scratch_path


def quality_violations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write versions to clean and quarantined partitions, and return the rule violations."""
    screening = rules.Screening(spark, target or scratch_path(spark, "screening"))
    screening.run(RAW_STUDIES.read(spark, data_dir), KNOWN_VALUES.read(spark, data_dir))
    return screening.violations()


def orphan_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each child view that cannot be joined to a study."""
    return rules.orphan_child_rows(RAW_STUDIES.read(spark, data_dir))


def key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return versions whose stored key differs from their payload key."""
    return rules.key_mismatches(RAW_STUDIES.read(spark, data_dir))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return studies that share a brief title with another study."""
    return duplicates.duplicate_titles(RAW_STUDIES.read(spark, data_dir))


def duplicate_study_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all studies transitively by shared brief or official titles."""
    return duplicates.duplicate_clusters(RAW_STUDIES.read(spark, data_dir))


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null rate of each core field by month and source."""
    return monitoring.null_rates(RAW_STUDIES.read(spark, data_dir))


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return API request volume, failures and latency by day and source."""
    return monitoring.fetch_health(
        API_PAGES.read(spark, data_dir), INGEST_RUNS.read(spark, data_dir)
    )


def ingest_volume_alerts(
    spark: SparkSession, data_dir: str, factor: float = monitoring.ALERT_FACTOR
) -> DataFrame:
    """Return daily ingestion volume, flagging days that are unusually high or low."""
    return monitoring.volume_alerts(RAW_STUDIES.read(spark, data_dir), factor)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON path and type in the stored documents, with first and last seen times."""
    return drift.schema_drift(use_all_cores(RAW_STUDIES.read(spark, data_dir)))


def condition_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group formatting variants and typos of condition names, and count studies per group."""
    return spelling.condition_name_groups(RAW_STUDIES.read(spark, data_dir))


def unusual_study_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers, sudden jumps and rare status changes that validation rules do not catch."""
    return anomalies.detect_anomalies(RAW_STUDIES.read(spark, data_dir))
