"""A persisted table of each study's current state, kept up to date by merging new versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from studylake.history.versions import VERSION_ORDER
from studylake.operators.ranking import last_per_key
from studylake.sources.tables import KeyedTable
from studylake.staging.fields import with_fields

STATE_FIELDS = ("overall_status", "phase", "enrollment_count")
_VERSION_COLUMNS = ("content_hash", "source", "ingested_at", *STATE_FIELDS)
_SCHEMA = (
    "nct_id string, action string, merge_no bigint, content_hash string, source string, "
    "ingested_at timestamp_ntz, overall_status string, phase string, enrollment_count int"
)


class CurrentStudies:
    """A table with one row per `nct_id`. Merges are atomic and write only changed rows."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _SCHEMA, ["nct_id"])

    def merge(self, versions: DataFrame) -> None:
        """Upsert each study's latest raw version, unless unchanged or older than the stored row."""
        merge_no = self._table.log.next_commit()
        latest_versions = last_per_key(
            with_fields(versions, *STATE_FIELDS).select(
                "id", "nct_id", *_VERSION_COLUMNS
            ),
            ["nct_id"],
            VERSION_ORDER,
        )
        existing = self._table.read().select(
            "nct_id",
            col("content_hash").alias("held_hash"),
            col("ingested_at").alias("held_at"),
        )
        is_update = (col("ingested_at") >= col("held_at")) & (
            col("content_hash") != col("held_hash")
        )
        action = when(col("held_at").isNull(), "inserted").when(is_update, "updated")
        upserts = (
            latest_versions.join(existing, "nct_id", "left")
            .withColumns({"action": action, "merge_no": lit(merge_no).cast("bigint")})
            .filter(col("action").isNotNull())
            .drop("id", "held_hash", "held_at")
        )
        self._table.upsert(upserts, merge_no)

    def read(self) -> DataFrame:
        """Return all studies, each with the `action` that the last merge applied to it."""
        in_last_merge = col("merge_no") == self._table.log.next_commit() - 1
        action = when(in_last_merge, col("action")).otherwise("unchanged")
        return self._table.read().select(
            "nct_id", action.alias("action"), *_VERSION_COLUMNS
        )
