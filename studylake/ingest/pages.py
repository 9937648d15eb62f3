"""Classify landed API pages and extract their records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    isnotnull,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from studylake.functions.fingerprints import content_hash
from studylake.functions.json_text import parse_object, schema_for, value_at
from studylake.staging.fields import FIELD_PATHS

PAGE_KEY = ("run_id", "page_no")
# Records are ordered by run start time (`ingested_at`), then by run, page and position in the page.
RECORD_ORDER = ("ingested_at", "run_id", "page_no", "pos")

# Records are declared as empty structs, so the parser counts them but skips their content.
_PAGE_SCHEMA = (
    StructType()
    .add("studies", ArrayType(StructType()))
    .add("nextPageToken", StringType())
)


def with_page_state(pages_df: DataFrame) -> DataFrame:
    """Replace each page's `body` with `page_state`, `record_count` and `next_page_token`.

    The state is `failed` (request failed), `unreadable` (not a JSON object), `empty` or `ok`.
    """
    envelope = col("envelope")
    record_count = coalesce(array_size(envelope["studies"]), lit(0))
    state = (
        when(~_is_successful_response(), "failed")
        .when(envelope.isNull(), "unreadable")
        .when(record_count == 0, "empty")
        .otherwise("ok")
    )
    return (
        pages_df.withColumn(
            "envelope",
            parse_object(when(_is_successful_response(), col("body")), _PAGE_SCHEMA),
        )
        .withColumns(
            {
                "page_state": state,
                "record_count": record_count.cast("bigint"),
                "next_page_token": envelope["nextPageToken"],
            }
        )
        .drop("body", "envelope")
    )


def is_failure() -> Column:
    """Return a predicate that is true when `page_state` is `failed` or `unreadable`."""
    return col("page_state").isin("failed", "unreadable")


def page_inventory(pages_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Summarize each distinct page, deduplicating after parsing to avoid shuffling page bodies."""
    columns = (*PAGE_KEY, "page_state", "record_count", "next_page_token", *extra_cols)
    return with_page_state(pages_df).select(*columns).distinct()


def explode_records(pages_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each successful page's `studies` array into rows with position, key and raw JSON.

    The body is parsed twice: once for the elements' text and once for their keys. The second parse
    also distinguishes objects from strings that contain JSON; only objects get a `raw_json`.
    """
    key_path = FIELD_PATHS["payload_key"]
    parsed_df = (
        pages_df.filter(_is_successful_response())
        .withColumn("texts", parse_object(col("body"), schema_for(["studies[]"])))
        .withColumn(
            "objects", parse_object(col("body"), schema_for([f"studies[].{key_path}"]))
        )
    )
    elements = arrays_zip(
        col("texts.studies").alias("text"), col("objects.studies").alias("object")
    )
    record_col = "element.object"
    return parsed_df.select(
        *PAGE_KEY, *extra_cols, posexplode(elements).alias("pos", "element")
    ).select(
        *PAGE_KEY,
        "pos",
        value_at(record_col, key_path).alias("nct_id"),
        when(isnotnull(record_col), col("element.text")).alias("raw_json"),
        *extra_cols,
    )


def page_records(pages_df: DataFrame) -> DataFrame:
    """Return the records of every distinct successful page, ignoring the run's stop rules."""
    return explode_records(
        pages_df.filter(_is_successful_response()).dropDuplicates(list(PAGE_KEY))
    )


def as_candidates(records_df: DataFrame) -> DataFrame:
    """Convert records that have a key to load candidates, with the run's source and start time."""
    return records_df.filter(col("nct_id").isNotNull()).select(
        *PAGE_KEY,
        "pos",
        "nct_id",
        "source",
        "raw_json",
        content_hash(col("raw_json")).alias("content_hash"),
        col("started_at").alias("ingested_at"),
    )


def _is_successful_response() -> Column:
    status = col("http_status")
    return status.isNotNull() & (status < 400)
