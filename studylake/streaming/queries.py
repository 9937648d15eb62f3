"""Streaming jobs over the tables in a data directory.

Each job processes all available input as a file stream and returns its persisted result.
Rerunning with the same `folder` resumes from the checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from studylake.ingest.store import RawStore
from studylake.plans.refresh import validate_store
from studylake.sources.inputs import API_PAGES, INGEST_RUNS, RAW_STUDIES, STUDY_FEED
from studylake.sources.scratch import scratch_path
from studylake.staging.fields import with_fields
from studylake.streaming import ingestion, live_tables, monitors


def incremental_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest documents from new API pages, validate the analytics, and return the appended rows."""
    folder = folder or scratch_path(spark, "page_stream")
    store = RawStore(spark, f"{folder}/store", base=RAW_STUDIES.path(data_dir))
    runs_df = INGEST_RUNS.read(spark, data_dir)
    ingestion.ingest_page_stream(
        API_PAGES.stream(spark, data_dir), runs_df, store, folder
    )
    validate_store(store)
    return store.read_commits().drop("raw_json")


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest deduplicated feed documents, quarantine rejects, and return the appended rows."""
    folder = folder or scratch_path(spark, "feed_stream")
    store = RawStore(spark, f"{folder}/store", base=RAW_STUDIES.path(data_dir))
    ingestion.ingest_feed_stream(STUDY_FEED.stream(spark, data_dir), store, folder)
    appended_df = with_fields(store.read_commits(), "payload_key")
    return appended_df.select(
        "content_hash", "payload_key", "nct_id", "source", "ingested_at"
    )


def stream_current_studies(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the latest state of each study by send time, regardless of arrival order."""
    folder = folder or scratch_path(spark, "current_stream")
    return live_tables.maintain_current_studies(
        STUDY_FEED.stream(spark, data_dir), folder
    )


def stream_staging_tables(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load four staging tables from the raw table and return their row counts per version."""
    folder = folder or scratch_path(spark, "staging_stream")
    tables = live_tables.maintain_staging_tables(
        RAW_STUDIES.stream(spark, data_dir), folder
    )
    return live_tables.count_rows_per_version(tables)


def stream_trials_by_country(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return exact running counts of studies and sites per country."""
    folder = folder or scratch_path(spark, "country_stream")
    return live_tables.maintain_country_counts(
        RAW_STUDIES.stream(spark, data_dir), folder
    )


def stream_delivery_rate(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count total, malformed and late deliveries per source and hour."""
    folder = folder or scratch_path(spark, "rate_stream")
    return monitors.monitor_delivery_rate(STUDY_FEED.stream(spark, data_dir), folder)


def stream_error_bursts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Group failed API requests into incidents, so that each outage raises a single alert."""
    folder = folder or scratch_path(spark, "error_stream")
    runs_df = INGEST_RUNS.read(spark, data_dir)
    return monitors.monitor_error_bursts(
        API_PAGES.stream(spark, data_dir), runs_df, folder
    )
