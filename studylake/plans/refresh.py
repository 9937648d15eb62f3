"""The scheduled job: ingest, replace the staging views, validate the analytics."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from studylake.analytics import dashboard
from studylake.analytics.core import ANALYTICS, ANALYTICS_FIELDS
from studylake.ingest.failures import explain_failures, record_failures
from studylake.ingest.page_loads import load_pages
from studylake.ingest.store import RawStore
from studylake.sources.scratch import materialize
from studylake.staging import relations
from studylake.staging.field_table import FieldTable
from studylake.staging.fields import materialize_fields

logger = logging.getLogger(__name__)


def refresh(store: RawStore, pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Run all three stages in order, and return the row count of each table, view and result.

    Runs that end on a bad page are recorded in the store's failure report, and empty results are
    logged as warnings. Any other failure raises and stops the later stages; every stage is
    idempotent.
    """
    outcomes = load_pages(store, pages, runs).outcomes
    record_failures(explain_failures(outcomes, pages, runs), store.failure_report)
    results = validate_store(store).select(
        lit("analytics").alias("stage"),
        col("query_name").alias("object_name"),
        "row_count",
    )
    return (
        _count_view_rows(store.spark)
        .unionByName(results)
        .withColumn("is_empty", _is_empty())
    )


def validate_store(store: RawStore) -> DataFrame:
    """Like `validate_analytics`, but reuse the store's field table so only new rows are parsed."""
    fields = FieldTable(store.spark, store.field_table).follow(store)
    relations.register_views(store.read(), fields)
    return _run_analytics(fields)


def validate_analytics(raw: DataFrame) -> DataFrame:
    """Replace the views and run the five analytics; return row counts and warn on empty results."""
    return _run_analytics(_replace_views(raw))


def refresh_dashboard(raw: DataFrame) -> DataFrame:
    """Replace the views, and compute all dashboard panels from the same data."""
    return dashboard.panels(_replace_views(raw))


def _replace_views(raw: DataFrame) -> DataFrame:
    """Register the views, and return the materialized fields that the analytics read.

    The analytics derive their staging relations from this single parse, rather than each scanning
    the raw table through the views.
    """
    relations.register_views(raw)
    return materialize_fields(
        raw.sparkSession.table(relations.RAW_VIEW), ANALYTICS_FIELDS
    )


def _run_analytics(parsed: DataFrame) -> DataFrame:
    def compute_query_stats(name: str) -> DataFrame:
        result = ANALYTICS[name](parsed)
        # A count alone would let Catalyst prune columns; writing a checksum evaluates them all.
        return result.select(
            lit(name).alias("query_name"),
            count("*").alias("row_count"),
            bit_xor(xxhash64(*result.columns)).alias("checksum"),
        )

    stats = materialize(
        reduce(DataFrame.unionByName, map(compute_query_stats, ANALYTICS)), "validation"
    )
    for row in stats.filter(_is_empty()).collect():
        logger.warning("%s returned no rows", row["query_name"])
    return stats.select("query_name", "row_count", _is_empty().alias("is_empty"))


def _count_view_rows(spark: SparkSession) -> DataFrame:
    """Eagerly count the rows in each registered view."""
    stages = {relations.RAW_VIEW: "ingest"} | {
        view.name: "staging" for view in relations.RELATIONS
    }
    row_counts = (
        spark.table(name).select(
            lit(stage).alias("stage"),
            lit(name).alias("object_name"),
            count("*").alias("row_count"),
        )
        for name, stage in stages.items()
    )
    return materialize(reduce(DataFrame.unionByName, row_counts), "view_sizes")


def _is_empty() -> Column:
    return col("row_count") == 0
