"""Ingest individual documents (deliveries), with or without a caller-supplied study key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, struct, when

from studylake.functions.fingerprints import content_hash
from studylake.ingest.loading import LoadResult, load_documents, find_missing_documents
from studylake.ingest.store import RawStore
from studylake.sources.scratch import materialize
from studylake.staging.fields import with_fields

ARRIVAL_ORDER = ("received_at", "delivery_id")
# The same ordering after `received_at` has been renamed to `ingested_at`.
CANDIDATE_ORDER = ("ingested_at", "delivery_id")


@dataclass(frozen=True)
class DeliveryLoad(LoadResult):
    """Result of loading the deliveries in `feed`."""

    feed: DataFrame

    def totals(self) -> DataFrame:
        """Return a single row with the inserted and skipped delivery counts."""
        delivery_count = self.feed.agg(count_distinct("delivery_id")).scalar()
        counts_df = self.added.agg(count("*").alias("inserted"))
        return counts_df.withColumn("skipped", delivery_count - col("inserted"))


def with_validation_result(feed_df: DataFrame, *fields: str) -> DataFrame:
    """Validate each delivery, adding `verdict`, `study_key` and the requested document fields.

    A caller-supplied key (verdict `supplied`) takes precedence over the payload key (`payload`).
    Deliveries marked `unreadable` or `no_key` are rejected and get a null study key.
    """
    parsed_df = with_fields(
        feed_df, "payload_key", *fields, text="payload", readable="readable"
    )
    verdict = (
        when(~col("readable"), "unreadable")
        .when(col("nct_id").isNotNull(), "supplied")
        .when(col("payload_key").isNotNull(), "payload")
        .otherwise("no_key")
    )
    study_key = when(col("readable"), coalesce("nct_id", "payload_key"))
    return parsed_df.select(
        *feed_df.columns,
        *fields,
        verdict.alias("verdict"),
        study_key.alias("study_key"),
    )


def filter_valid_deliveries(validated_df: DataFrame) -> DataFrame:
    """Keep deliveries that passed `with_validation_result`, setting `nct_id` to the study key."""
    valid_df = validated_df.filter(col("study_key").isNotNull())
    return valid_df.withColumn("nct_id", col("study_key")).drop("verdict", "study_key")


def with_content_hash(deliveries_df: DataFrame) -> DataFrame:
    """Add each payload's `content_hash`, or null if the payload is not a JSON object."""
    return deliveries_df.withColumn("content_hash", content_hash(col("payload")))


def with_validation_and_hash(feed_df: DataFrame) -> DataFrame:
    """Validate and hash deliveries. Rows with a null hash can't be stored and are `unreadable`."""
    is_hash_null = col("content_hash").isNull()
    return with_content_hash(with_validation_result(feed_df)).withColumns(
        {
            "verdict": when(is_hash_null, "unreadable").otherwise(col("verdict")),
            "study_key": when(~is_hash_null, col("study_key")),
        }
    )


def as_candidates(validated_df: DataFrame) -> DataFrame:
    """Convert valid rows from `with_validation_and_hash` to load candidates.

    `received_at` is used as the ingestion timestamp.
    """
    return filter_valid_deliveries(validated_df).select(
        "delivery_id",
        "nct_id",
        "source",
        col("payload").alias("raw_json"),
        "content_hash",
        col("received_at").alias("ingested_at"),
    )


def deduplicate_documents(feed_df: DataFrame) -> DataFrame:
    """Deduplicate a batch by content hash, returning each document's first delivery and counts."""
    deliveries_df = (
        with_content_hash(feed_df)
        .filter(col("content_hash").isNotNull())
        .select("content_hash", *ARRIVAL_ORDER, "source")
        .distinct()
    )
    earliest = F.min(struct(*ARRIVAL_ORDER, "source"))
    return deliveries_df.groupBy("content_hash").agg(
        *(
            earliest[name].alias(name)
            for name in ("delivery_id", "source", "received_at")
        ),
        count("*").alias("delivery_count"),
        count_distinct("source").alias("source_count"),
        F.max("received_at").alias("last_received_at"),
    )


def find_new_documents(feed_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return the deliveries that `load_deliveries` would insert, without `raw_json`."""
    candidates_df = as_candidates(with_validation_and_hash(feed_df)).drop("raw_json")
    return find_missing_documents(
        materialize(candidates_df, "candidates"), raw_df, CANDIDATE_ORDER
    )


def load_deliveries(store: RawStore, feed_df: DataFrame) -> DeliveryLoad:
    """Append new documents from valid deliveries to the store, in arrival order."""
    result = load_documents(
        store, as_candidates(with_validation_and_hash(feed_df)), CANDIDATE_ORDER
    )
    return DeliveryLoad(result.missing, result.added, feed_df)
