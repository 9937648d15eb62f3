"""Time series metrics for monitoring ingestion health and data quality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from studylake.functions.dates import month_start
from studylake.ingest.pages import is_failure, page_inventory
from studylake.ingest.runs import with_run_source
from studylake.operators.skew import null_safe_join
from studylake.sources.scratch import materialize
from studylake.staging.fields import CORE_FIELDS, with_fields

BASELINE_DAYS = 7
ALERT_FACTOR = 2.0
LATENCY_PERCENTILE = 95


def null_rates(raw_df: DataFrame) -> DataFrame:
    """Compute the null rate of each core field per ingestion month and source."""
    fields = {"nct_id": "payload_key", **{name: name for name in CORE_FIELDS}}
    counts = (
        with_fields(raw_df, *fields.values())
        .groupBy(month_start(col("ingested_at")).alias("month_start"), "source")
        .agg(
            F.count("*").alias("row_count"),
            *(
                (F.count("*") - F.count(field)).alias(name)
                for name, field in fields.items()
            ),
        )
    )
    keys = ["month_start", "source"]
    return counts.unpivot(
        [*keys, "row_count"], list(fields), "field_name", "null_count"
    ).select(
        *keys,
        "field_name",
        "row_count",
        "null_count",
        (col("null_count") / col("row_count")).alias("null_rate"),
    )


def fetch_health(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate requests, runs, failures, records and latency per day and source.

    The percentile is exact. It is computed from the count of each distinct latency, so the sort
    cost depends on the number of distinct values rather than on request volume.
    """
    keys = ["request_date", "source"]
    inventory = materialize(
        page_inventory(pages, "requested_at", "elapsed_ms"), "requests"
    )
    requests = with_run_source(inventory, runs).withColumn(
        "request_date", col("requested_at").cast("date")
    )
    volume = requests.groupBy(*keys).agg(
        F.count("*").alias("request_count"),
        count_distinct("run_id").alias("run_count"),
        count_if(is_failure()).alias("failure_count"),
        F.sum("record_count").alias("record_count"),
        avg("elapsed_ms").alias("avg_elapsed_ms"),
    )
    window = Window.partitionBy(*keys)
    cumulative = F.sum("count").over(window.orderBy("elapsed_ms"))
    total = F.sum("count").over(window)
    latency = (
        requests.dropna(subset=["elapsed_ms"])
        .groupBy(*keys, "elapsed_ms")
        .count()
        .withColumn("suffices", cumulative * 100 >= total * LATENCY_PERCENTILE)
        .filter("suffices")
        .groupBy(*keys)
        .agg(F.min("elapsed_ms").alias("p95_elapsed_ms"))
    )
    return null_safe_join(volume, latency, keys, "left")


def volume_alerts(raw_df: DataFrame, factor: float = ALERT_FACTOR) -> DataFrame:
    """Count daily versions and new studies, flagging volumes far from the trailing weekly mean."""
    versions = raw_df.select("nct_id", col("ingested_at").cast("date").alias("day"))
    first_seen = versions.groupBy("nct_id").agg(F.min("day").alias("day"))
    active_days = (
        versions.withColumn("is_study", lit(False))
        .unionByName(first_seen.withColumn("is_study", lit(True)))
        .groupBy("day")
        .agg(
            count_if(~col("is_study")).alias("version_count"),
            count_if("is_study").alias("new_studies"),
        )
    )
    # The unpartitioned windows below see only one row per day. Fill date gaps with zero counts.
    gap_end = coalesce(date_sub(lead("day").over(Window.orderBy("day")), 1), "day")
    offset = col("offset")
    daily_counts = (
        active_days.withColumn("idle_days", datediff(gap_end, "day"))
        .withColumn("offset", explode(sequence(lit(0), "idle_days")))
        .select(
            date_add("day", offset).alias("ingest_date"),
            *(
                when(offset == 0, col(count)).otherwise(0).alias(count)
                for count in ("version_count", "new_studies")
            ),
        )
    )
    baseline_window = Window.orderBy("ingest_date").rowsBetween(-BASELINE_DAYS, -1)
    has_full_week = F.count("*").over(baseline_window) == BASELINE_DAYS
    count = col("version_count")
    baseline = col("baseline")
    return daily_counts.withColumn(
        "baseline", when(has_full_week, avg(count).over(baseline_window))
    ).withColumn(
        "alert",
        when(count > baseline * factor, "high").when(count * factor < baseline, "low"),
    )
