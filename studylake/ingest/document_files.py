"""Ingest study documents from JSON Lines files."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_validate_utf8

from studylake.functions.dates import to_utc_timestamp_ntz
from studylake.functions.fingerprints import content_hash
from studylake.ingest.loading import LoadResult, load_documents
from studylake.ingest.store import RawStore
from studylake.operators.skew import use_all_cores
from studylake.sources.page_files import DEFAULT_SOURCE
from studylake.staging.fields import with_fields


@dataclass(frozen=True)
class FileLoad(LoadResult):
    """Result of loading the documents in `lines`."""

    lines: DataFrame

    def totals(self) -> dict[str, int]:
        """Return the inserted and skipped line counts."""
        inserted_count = self.added.count()
        return {
            "inserted": inserted_count,
            "skipped": self.lines.count() - inserted_count,
        }


def load_document_files(
    store: RawStore,
    path: str,
    source: str = DEFAULT_SOURCE,
    ingested_at: datetime | str | None = None,
) -> FileLoad:
    """Append new documents from a UTF-8 file, directory or glob. `ingested_at` defaults to now.

    Skips lines that are invalid UTF-8, are not JSON objects, have no payload key, or duplicate a
    known document. IDs are assigned in content hash order, so the file layout does not matter.
    """
    lines_df = store.spark.read.text(str(path))
    json_df = use_all_cores(lines_df).select(
        try_validate_utf8("value").alias("raw_json")
    )
    candidates_df = (
        with_fields(json_df, "payload_key")
        .filter(col("payload_key").isNotNull())
        .select(
            col("payload_key").alias("nct_id"),
            lit(source).alias("source"),
            "raw_json",
            content_hash(col("raw_json")).alias("content_hash"),
            to_utc_timestamp_ntz(ingested_at or datetime.now(UTC)).alias("ingested_at"),
        )
    )
    result = load_documents(store, candidates_df, ["content_hash"])
    return FileLoad(result.missing, result.added, lines_df)
