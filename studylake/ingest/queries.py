"""Ingestion jobs that run on the tables in a data directory.

The directory is treated as read-only. Jobs write documents to a scratch store initialized from
the directory's raw table; the CLI runs the same loads against a persistent store.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylake.ingest import deliveries, failures, pages, rehash, token_chain
from studylake.ingest.store import RawStore, summarize_daily_partitions
from studylake.operators.skew import use_all_cores
from studylake.sources.inputs import API_PAGES, INGEST_RUNS, RAW_STUDIES, STUDY_FEED
from studylake.sources.scratch import scratch_path

logger = logging.getLogger(__name__)


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state, record count and next page token of each landed page."""
    return pages.page_inventory(API_PAGES.read(spark, data_dir))


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents from all landed pages, each with its run, page and position."""
    return pages.page_records(API_PAGES.read(spark, data_dir))


def page_token_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's position in its token chain to detect broken or looping pagination."""
    return token_chain.page_positions(API_PAGES.read(spark, data_dir))


def require_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's study key or rejection reason."""
    validated_df = deliveries.with_validation_result(STUDY_FEED.read(spark, data_dir))
    return validated_df.select(
        "delivery_id", "source", "verdict", "study_key"
    ).distinct()


def content_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the content hash of each delivered document."""
    hashed_df = deliveries.with_content_hash(_read_feed(spark, data_dir))
    return hashed_df.select("delivery_id", "content_hash").distinct()


def batch_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, returning each document's first delivery and delivery count."""
    return deliveries.deduplicate_documents(_read_feed(spark, data_dir))


def new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries that `raw_append` would insert (dry run)."""
    return deliveries.find_new_documents(
        _read_feed(spark, data_dir), RAW_STUDIES.read(spark, data_dir)
    )


def raw_append(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Append new documents from the feed to the store and return the inserted rows."""
    store = _open_store(spark, data_dir, store_path)
    result = deliveries.load_deliveries(store, _read_feed(spark, data_dir))
    logger.info("Appended deliveries: %s", result.totals().first().asDict())
    return result.added


def raw_table(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Copy the raw rows into a date-partitioned store and return per-partition statistics."""
    store = RawStore(spark, store_path or scratch_path(spark, "store")).create()
    store.copy_rows(RAW_STUDIES.read(spark, data_dir))
    return summarize_daily_partitions(store)


def raw_rehash_import(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Rehash, deduplicate and import the raw rows, then return the corrections applied."""
    target = RawStore(spark, store_path or scratch_path(spark, "store"))
    corrections_df = rehash.import_table(RAW_STUDIES.read(spark, data_dir), target)
    logger.info(
        "Imported raw rows: %s",
        rehash.count_corrections(corrections_df).first().asDict(),
    )
    return corrections_df


def _open_store(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> RawStore:
    return RawStore(
        spark, path or scratch_path(spark, "store"), base=RAW_STUDIES.path(data_dir)
    )


def _read_pages_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return use_all_cores(API_PAGES.read(spark, data_dir)), INGEST_RUNS.read(
        spark, data_dir
    )


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return use_all_cores(STUDY_FEED.read(spark, data_dir))
