"""Streaming ingestion that deduplicates against the raw table, so it needs no streaming state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from studylake.ingest import deliveries, pages
from studylake.ingest.loading import load_documents
from studylake.ingest.runs import known_run_records
from studylake.ingest.store import RawStore
from studylake.operators.skew import use_all_cores
from studylake.sources import schemas
from studylake.sources.scratch import materialize
from studylake.sources.tables import CommitTable
from studylake.streaming.early_pages import PendingPageBuffer
from studylake.streaming.runner import process_available, deduplicate_batch


def ingest_page_stream(
    pages_df: DataFrame, runs_df: DataFrame, store: RawStore, stream_dir: str
) -> None:
    """Ingest new documents from every successfully fetched page of a known run.

    Pages can arrive out of order, so stop conditions and limits do not apply. Pages whose run is
    not yet in `runs_df` are buffered, then ingested by the first call that includes the run.
    """
    store.create()
    page_buffer = PendingPageBuffer(
        pages_df.sparkSession, stream_dir, schemas.API_PAGES
    )

    def load_pages(batch_df: DataFrame) -> None:
        records_df = known_run_records(use_all_cores(batch_df), runs_df)
        load_documents(store, pages.as_candidates(records_df), pages.RECORD_ORDER)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        page_buffer.park(batch_df, runs_df, batch_id)
        load_pages(batch_df)

    page_buffer.catch_up(runs_df, load_pages)
    process_available(pages_df, stream_dir, process_batch)


def ingest_feed_stream(feed_df: DataFrame, store: RawStore, stream_dir: str) -> None:
    """Ingest new documents from a delivery stream and quarantine each rejected delivery once."""
    store.create()
    quarantine_table = quarantine(feed_df.sparkSession, stream_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = deliveries.with_validation_and_hash(use_all_cores(batch_df))
        validated_df = materialize(validated_df, "deliveries")
        rejected_df = validated_df.filter(col("study_key").isNull()).withColumnRenamed(
            "verdict", "reason"
        )
        deduplicate_batch(quarantine_table, rejected_df, ["delivery_id"], batch_id)
        load_documents(
            store, deliveries.as_candidates(validated_df), deliveries.CANDIDATE_ORDER
        )

    process_available(feed_df, stream_dir, process_batch)


def quarantine(spark: SparkSession, stream_dir: str) -> CommitTable:
    """Return the table of full delivery records rejected by `ingest_feed_stream`, with `reason`."""
    return CommitTable(
        spark, f"{stream_dir}/quarantine", f"{schemas.STUDY_FEED}, reason string"
    )
