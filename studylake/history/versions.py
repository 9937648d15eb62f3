"""Version history lookups. Studies are identified by the stored key, not the payload key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lead,
    sequence,
)

from studylake.functions.dates import month_number_to_date, month_number
from studylake.operators.ranking import last_per_key
from studylake.operators.sequences import Sequences, with_global_row_number
from studylake.sources.scratch import materialize
from studylake.staging.fields import with_fields

# Rows can arrive late, so order by timestamp and use the id only as a tiebreaker.
VERSION_ORDER = ("ingested_at", "id")


def version_sequences(raw: DataFrame) -> Sequences:
    """Return the version sequence of each study, oldest first."""
    return Sequences(raw, ["nct_id"], VERSION_ORDER)


def select_version_fields(raw: DataFrame, *fields: str) -> DataFrame:
    """Select only the study key, ordering columns and given fields, to reduce shuffle size."""
    return with_fields(raw, *fields).select("nct_id", *VERSION_ORDER, *fields)


def current_studies(raw: DataFrame, *fields: str) -> DataFrame:
    """Return the `select_version_fields` columns for the latest version of each study."""
    return last_per_key(select_version_fields(raw, *fields), ["nct_id"], VERSION_ORDER)


def latest_versions(raw: DataFrame, key: str | None = None) -> DataFrame:
    """Return the latest full row for each study, optionally filtered by `key`."""
    versions_df = raw if key is None else raw.filter(col("nct_id") == key)
    return last_per_key(versions_df, ["nct_id"], VERSION_ORDER)


def versions_of(raw: DataFrame, key: str) -> DataFrame:
    """Return a study's versions, newest first, with a 1-based `recency` rank. Scans `raw` once."""
    versions_df = materialize(raw.filter(col("nct_id") == key), "versions")
    return with_global_row_number(
        versions_df, list(map(desc, VERSION_ORDER)), "recency"
    ).orderBy("recency")


def count_versions(raw: DataFrame) -> DataFrame:
    """Count stored versions and distinct studies."""
    return raw.agg(
        count("*").alias("raw_count"),
        count_distinct("nct_id").alias("unique_study_count"),
    )


def validity_periods(raw: DataFrame) -> DataFrame:
    """Return each version's number and half-open validity period (SCD Type 2)."""
    numbered_df = version_sequences(raw).with_position(
        select_version_fields(raw, "overall_status"),
        "version_no",
        following={"valid_to": "ingested_at"},
    )
    return numbered_df.select(
        "id",
        "nct_id",
        "version_no",
        col("ingested_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        "overall_status",
    )


def status_at_month_ends(raw: DataFrame) -> DataFrame:
    """Count studies by status as of each month end, from the first to the last ingestion month."""
    ingestion_month = month_number(col("ingested_at"))
    monthly_df = last_per_key(
        select_version_fields(raw, "overall_status").withColumn(
            "first_month", ingestion_month
        ),
        ["nct_id", "first_month"],
        VERSION_ORDER,
    )
    # Each study now has at most one row per month, which bounds the window partition size.
    next_version_month = lead("first_month").over(
        Window.partitionBy("nct_id").orderBy("first_month")
    )
    periods_df = (
        monthly_df.withColumn("last_month", next_version_month - 1)
        .groupBy("overall_status", "first_month", "last_month")
        .agg(count("*").alias("studies"))
        .withColumn(
            "last_month",
            coalesce("last_month", raw.agg(F.max(ingestion_month)).scalar()),
        )
    )
    return (
        periods_df.withColumn("month", explode(sequence("first_month", "last_month")))
        .groupBy(
            month_number_to_date(col("month")).alias("month_start"), "overall_status"
        )
        .agg(F.sum("studies").alias("study_count"))
    )
