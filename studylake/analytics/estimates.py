"""Approximate aggregations using bounded-size sketches, for fast queries on very large tables."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from studylake.analytics.core import STUDY_DESIGN_COLUMNS
from studylake.functions.dates import month_start
from studylake.history.versions import current_studies
from studylake.operators.lists import distinct_values, explode_arrays
from studylake.sources.tables import CommitTable
from studylake.staging.fields import DATE_FIELDS, with_dates, with_fields

QUANTILES = {"p25_months": 0.25, "p50_months": 0.5, "p90_months": 0.9}
MIN_FREQUENT_SHARE = 0.005

# 2^14 registers: about 8 kB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Merge sketches in two stages so that no single task receives a sketch from every scan task.
_MERGE_BUCKETS = 256


def approx_overview(raw: DataFrame) -> DataFrame:
    """Compute the exact version count and five approximate distinct counts in a single pass."""
    arrays_by_kind = {
        "studies": array("nct_id"),
        "conditions": col("conditions"),
        "sponsors": array("sponsor_name"),
        "facilities": col("facilities"),
        "countries": col("countries"),
    }
    versions = with_fields(raw, "conditions", "sponsor_name", "facilities", "countries")
    metrics_by_kind = (
        explode_arrays(versions, **arrays_by_kind)
        .filter(col("value").isNotNull())
        .groupBy("kind", _merge_bucket())
        .agg(count("*").alias("rows"), _distinct_sketch("value").alias("sketch"))
        .groupBy("kind")
        .agg(
            F.sum("rows").alias("rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"),
        )
    )

    def get_metric(kind: str, metric_col: str) -> Column:
        return coalesce(F.max(when(col("kind") == kind, col(metric_col))), lit(0))

    return metrics_by_kind.agg(
        get_metric("studies", "rows").alias("version_count"),
        *(
            get_metric(kind, "estimate").alias(f"approx_{kind}")
            for kind in arrays_by_kind
        ),
    )


def approx_frequent_conditions(
    raw: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Find conditions with at least `min_share` of all mentions, counting each once per version.

    A frequent-items sketch of capacity n has a maximum error of 3.5 / n of all mentions. It is
    sized to keep the error below 10% of `min_share`, so every condition that meets the threshold
    is returned and none below 80% of the threshold is.
    """
    sketch_capacity = math.ceil(35 / min_share)
    top_k = math.ceil(1 / (0.8 * min_share))
    merged_sketch = (
        with_fields(raw, "conditions")
        .select(explode(distinct_values("conditions")).alias("name"))
        .groupBy(_merge_bucket())
        .agg(
            count("*").alias("mentions"),
            call_function(
                "approx_top_k_accumulate", col("name"), lit(sketch_capacity)
            ).alias("sketch"),
        )
        # Group by a constant because Spark fails when combining sketches over empty input.
        .groupBy(lit("all").alias("lanes"))
        .agg(
            F.sum("mentions").alias("total_mentions"),
            call_function(
                "approx_top_k_combine", col("sketch"), lit(sketch_capacity)
            ).alias("sketch"),
        )
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return merged_sketch.select(
        inline(top_items).alias("condition_name", "approx_mentions"), "total_mentions"
    ).filter(col("approx_mentions") >= 0.9 * min_share * col("total_mentions"))


def approx_duration_quantiles(raw: DataFrame) -> DataFrame:
    """Estimate duration quantiles in months for current studies, by study type and phase."""
    quantiles = percentile_approx(
        "duration_months", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_dates(current_studies(raw, *STUDY_DESIGN_COLUMNS, *DATE_FIELDS))
        .filter(col("duration_months").isNotNull())
        .groupBy(*STUDY_DESIGN_COLUMNS)
        .agg(
            count("*").alias("study_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


class StudySketches:
    """Persisted HyperLogLog sketches of study keys, one per source and month."""

    SCHEMA = "source string, month_start date, version_count bigint, studies binary"

    def __init__(self, spark: SparkSession, path: str):
        self._table = CommitTable(spark, path, self.SCHEMA)

    def add(self, versions: DataFrame, batch: int) -> None:
        """Merge a batch of new versions. Batch ids must increase; replaying a batch is a no-op."""
        batch_sketches = versions.groupBy(
            "source", month_start(col("ingested_at")).alias("month_start")
        ).agg(
            count("*").alias("version_count"),
            _distinct_sketch("nct_id").alias("studies"),
        )
        self._table.revise(
            batch,
            lambda existing: existing.unionByName(batch_sketches)
            .groupBy("source", "month_start")
            .agg(
                F.sum("version_count").alias("version_count"),
                hll_union_agg("studies").alias("studies"),
            ),
        )

    def estimates(self) -> DataFrame:
        """Estimate monthly and cumulative distinct studies per source using only the sketches."""
        cumulative_window = Window.partitionBy("source").orderBy("month_start")
        cumulative_sketch = hll_union_agg("studies").over(cumulative_window)
        return self._table.read_last().select(
            "source",
            "month_start",
            "version_count",
            hll_sketch_estimate("studies").alias("approx_month_studies"),
            hll_sketch_estimate(cumulative_sketch).alias("approx_studies_to_date"),
        )


def _distinct_sketch(col_name: str) -> Column:
    # Hash values first because the sketch would otherwise ignore empty strings.
    return hll_sketch_agg(xxhash64(col_name), _HLL_PRECISION)


def _merge_bucket() -> Column:
    return pmod(spark_partition_id(), lit(_MERGE_BUCKETS)).alias("lane")
