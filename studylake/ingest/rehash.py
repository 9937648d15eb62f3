"""Import an external raw table, recomputing its untrusted content hashes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from studylake.functions.fingerprints import content_hash
from studylake.ingest.store import RawStore
from studylake.operators.skew import broadcast_if_small, salted_join, use_all_cores
from studylake.sources.schemas import RAW_COLUMNS
from studylake.sources.scratch import materialize


def find_corrections(raw_df: DataFrame) -> DataFrame:
    """Return rows that have an incorrect hash, a duplicate document or no valid document.

    Each row includes the recomputed `new_hash`, `hash_ok` (whether the stored hash matches it) and
    `kept_id` (the ID of the earliest row with the same document).
    """
    hashed_df = use_all_cores(raw_df).withColumn(
        "new_hash", content_hash(col("raw_json"))
    )
    hash_ok = col("new_hash").eqNullSafe(col("content_hash"))
    validated_df = materialize(
        hashed_df.select("id", "ingested_at", "new_hash", hash_ok.alias("hash_ok")),
        "rehashed",
    )
    duplicates_df = (
        validated_df.groupBy("new_hash")
        .agg(
            F.min(struct("ingested_at", "id")).alias("first"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .select("new_hash", col("first.id").alias("first_id"))
    )
    kept_id = when(col("new_hash").isNotNull(), coalesce("first_id", "id"))
    return (
        salted_join(validated_df, duplicates_df, ["new_hash"], ["id"], "left")
        .select("id", "new_hash", "hash_ok", kept_id.alias("kept_id"))
        .filter(~col("hash_ok") | ~_is_kept())
    )


def import_table(raw_df: DataFrame, target: RawStore) -> DataFrame:
    """Rehash, deduplicate and copy `raw_df` into `target`, then return the corrections.

    Only the corrections, which are usually few, are joined back to the documents.
    """
    corrections_df = materialize(find_corrections(raw_df), "corrections")
    updates_df = corrections_df.select("id", "new_hash", _is_kept().alias("kept"))
    corrected_df = (
        raw_df.join(broadcast_if_small(updates_df), "id", "left")
        .filter(coalesce("kept", lit(True)))
        .withColumn("content_hash", coalesce("new_hash", "content_hash"))
    )
    target.create().copy_rows(corrected_df.select(*RAW_COLUMNS))
    return corrections_df


def count_corrections(corrections_df: DataFrame) -> DataFrame:
    """Return a single row with an import's `rehashed` and `dropped` row counts."""
    return corrections_df.agg(
        count_if(_is_kept()).alias("rehashed"), count_if(~_is_kept()).alias("dropped")
    )


def _is_kept() -> Column:
    return col("kept_id").eqNullSafe(col("id"))
