"""Classify ingestion run failures and persist them to a report table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring, when

from studylake.sources.tables import CommitTable

logger = logging.getLogger(__name__)

# Server error messages are truncated to this length in the report.
MAX_DETAIL_CHARACTERS = 200


def explain_failures(
    outcomes_df: DataFrame, pages_df: DataFrame, runs_df: DataFrame
) -> DataFrame:
    """Return the `failed_page` and failure cause for each run that stopped with an error.

    `cause` is one of `absent`, `no_connection`, `timeout`, `http_error` or `unreadable`. For
    `http_error`, `detail` holds the truncated response body.
    """
    status = col("http_status")
    cause = (
        when(status.isNull() & col("elapsed_ms").isNull(), "no_connection")
        .when(status.isNull(), "timeout")
        .when(status >= 400, "http_error")
        .otherwise("unreadable")
    )
    requests_df = pages_df.select(
        "run_id",
        col("page_no").alias("failed_page"),
        cause.alias("cause"),
        "http_status",
        when(status >= 400, substring("body", 1, MAX_DETAIL_CHARACTERS)).alias(
            "detail"
        ),
    ).distinct()
    return (
        outcomes_df.filter(col("stop_reason") == "error")
        .withColumn("failed_page", (col("pages") + 1).cast("int"))
        .join(runs_df.select("run_id", "source"), "run_id")
        .join(requests_df, ["run_id", "failed_page"], "left")
        .select(
            "run_id",
            "source",
            "failed_page",
            coalesce("cause", lit("absent")).alias("cause"),
            "http_status",
            "detail",
            col("records").alias("accepted_records"),
        )
    )


def record_failures(failures_df: DataFrame, path: str) -> DataFrame:
    """Write a job's failures to the report table in one new commit and return the written rows."""
    report_table = CommitTable(failures_df.sparkSession, path, failures_df.schema)
    commit = report_table.next_commit()
    report_table.write(failures_df, commit)
    written_df = report_table.read([commit])
    if failed_count := written_df.count():
        commit_path = report_table.commit_folder(commit).path
        logger.warning(
            "%d runs stopped at a bad page; all are listed in %s",
            failed_count,
            commit_path,
        )
    return written_df
