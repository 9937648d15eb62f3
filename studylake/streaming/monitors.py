"""Running health metrics for the two input streams, updated when late data arrives."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lag,
    least,
    lit,
)

from studylake.functions.dates import hour_start, seconds_between
from studylake.ingest.deliveries import with_validation_result
from studylake.ingest.pages import PAGE_KEY, is_failure, with_page_state
from studylake.ingest.runs import with_run_source
from studylake.operators.skew import look_up
from studylake.sources.scratch import materialize
from studylake.sources.tables import CommitTable, KeyedTable
from studylake.streaming.early_pages import PendingPageBuffer
from studylake.streaming.runner import process_available, deduplicate_batch

LATE_AFTER_SECONDS = 3600
BURST_GAP_SECONDS = 1800

_HOURLY_KEYS = ("source", "window_start")
_HOURLY_COUNTS = ("delivery_count", "unreadable_count", "late_count")


def monitor_delivery_rate(feed_df: DataFrame, stream_dir: str) -> DataFrame:
    """Maintain total, unreadable and late delivery counts per source and hour sent.

    Each batch upserts only the hourly windows with new deliveries, regardless of their age.
    """
    event_time = coalesce("sent_at", "received_at")
    events_df = with_validation_result(feed_df).select(
        "delivery_id",
        "source",
        hour_start(event_time).alias("window_start"),
        (col("verdict") == "unreadable").alias("is_unreadable"),
        (seconds_between(event_time, col("received_at")) > LATE_AFTER_SECONDS).alias(
            "is_late"
        ),
    )
    spark = feed_df.sparkSession
    delivery_log = CommitTable(spark, f"{stream_dir}/deliveries", events_df.schema)
    hourly_table = KeyedTable(
        spark, f"{stream_dir}/hours", _count_per_hour(events_df).schema, _HOURLY_KEYS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = _count_per_hour(
            deduplicate_batch(delivery_log, batch_df, ["delivery_id"], batch_id)
        )
        updates_df = (
            increments_df.unionByName(
                hourly_table.read().join(increments_df, list(_HOURLY_KEYS), "left_semi")
            )
            .groupBy(*_HOURLY_KEYS)
            .agg(*(F.sum(column).alias(column) for column in _HOURLY_COUNTS))
        )
        hourly_table.upsert(updates_df, batch_id)

    process_available(events_df, stream_dir, process_batch)
    return hourly_table.read()


def monitor_error_bursts(
    pages_df: DataFrame, runs_df: DataFrame, stream_dir: str
) -> DataFrame:
    """Update and return a table of failed-request bursts per source.

    Bursts that ended more than `BURST_GAP_SECONDS` before a batch's earliest new failure are left
    unchanged. The rest are recomputed from the failure log, so a late page can extend or merge
    them. Failures from an unknown run have a null source until a call finds the run in `runs_df`.
    """
    spark = pages_df.sparkSession
    failures_df = (
        with_page_state(pages_df).filter(is_failure()).select(*PAGE_KEY, "requested_at")
    )
    failure_log = CommitTable(spark, f"{stream_dir}/failures", failures_df.schema)
    page_buffer = PendingPageBuffer(spark, stream_dir, failures_df.schema)
    bursts_table = CommitTable(
        spark,
        f"{stream_dir}/bursts",
        "source string, first_at timestamp_ntz, last_at timestamp_ntz, failure_count bigint, "
        "run_count bigint",
    )

    def update_bursts(changed_df: DataFrame) -> None:
        bursts_table.revise(
            bursts_table.next_commit(),
            lambda snapshot_df: _recompute_bursts(
                snapshot_df, changed_df, failure_log.read(), runs_df
            ),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_failures_df = deduplicate_batch(failure_log, batch_df, PAGE_KEY, batch_id)
        page_buffer.park(new_failures_df, runs_df, batch_id)
        if not new_failures_df.isEmpty():
            update_bursts(new_failures_df)

    page_buffer.catch_up(runs_df, update_bursts)
    process_available(failures_df, stream_dir, process_batch)
    return bursts_table.read_last()


def error_bursts(failures_df: DataFrame) -> DataFrame:
    """Sessionize each source's failures into bursts, splitting on gaps over `BURST_GAP_SECONDS`.

    Failures are pre-aggregated into time buckets of that length, so no bucket spans two bursts.
    Only buckets are sorted, so window size is bounded by the time range, even during an outage.
    """
    epoch_seconds = seconds_between(
        lit("1970-01-01").cast("timestamp_ntz"), col("requested_at")
    )
    bucket = floor(floor(epoch_seconds) / BURST_GAP_SECONDS)
    run_buckets_df = materialize(
        failures_df.groupBy("source", bucket.alias("slot"), "run_id").agg(
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
            count("*").alias("failure_count"),
        ),
        "spans",
    )
    time_bounds = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    source_window = Window.partitionBy("source").orderBy("slot")
    gap_seconds = seconds_between(lag("last_at").over(source_window), col("first_at"))
    burst_ids_df = (
        run_buckets_df.groupBy("source", "slot")
        .agg(*time_bounds)
        .withColumn("after_gap", gap_seconds > BURST_GAP_SECONDS)
        .select(
            "source", "slot", count_if("after_gap").over(source_window).alias("burst")
        )
    )
    return (
        look_up(
            run_buckets_df,
            burst_ids_df,
            run_buckets_df.count(),
            ["source", "slot"],
            ["run_id"],
        )
        .groupBy("source", "burst")
        .agg(
            *time_bounds,
            F.sum("failure_count").alias("failure_count"),
            count_distinct("run_id").alias("run_count"),
        )
        .drop("burst")
    )


def _recompute_bursts(
    snapshot_df: DataFrame,
    changed_df: DataFrame,
    failures_df: DataFrame,
    runs_df: DataFrame,
) -> DataFrame:
    earliest_change = changed_df.agg(F.min("requested_at")).scalar()
    is_affected = seconds_between(col("last_at"), earliest_change) <= BURST_GAP_SECONDS
    affected_start = snapshot_df.filter(is_affected).agg(F.min("first_at")).scalar()
    recent_df = failures_df.filter(
        col("requested_at") >= least(earliest_change, affected_start)
    )
    recomputed_df = error_bursts(
        with_run_source(materialize(recent_df, "recent"), runs_df)
    )
    return snapshot_df.filter(~is_affected).unionByName(
        recomputed_df.filter(is_affected)
    )


def _count_per_hour(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy(*_HOURLY_KEYS).agg(
        count("*").alias("delivery_count"),
        count_if("is_unreadable").alias("unreadable_count"),
        count_if("is_late").alias("late_count"),
    )
