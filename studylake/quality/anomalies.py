"""Statistical anomaly detection for study versions that fixed validation rules do not catch.

Baselines are computed from the stored data. Each study is counted once, so that a study with
many versions cannot bias them.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    expm1,
    greatest,
    grouping_id,
    inline,
    least,
    lit,
    log,
    log1p,
    nullif,
    percentile_approx,
    signum,
    when,
)

from studylake.analytics.core import STUDY_DESIGN_COLUMNS
from studylake.history.versions import VERSION_ORDER, version_sequences
from studylake.operators.lists import length
from studylake.operators.ranking import last_per_key
from studylake.operators.skew import broadcast_if_small, null_safe_join
from studylake.quality.rules import MAX_ENROLLMENT
from studylake.sources.scratch import materialize
from studylake.staging.fields import DATE_FIELDS, with_dates, with_fields

# Each design's baseline is shrunk toward the global baseline, weighted as this many studies.
GLOBAL_PRIOR_WEIGHT = 30
# Outlier threshold, in robust standard deviations from the peer group median on a log scale.
OUTLIER_DEVIATIONS = 4.0
# A revision is a jump if it multiplies or divides a measure by this factor.
JUMP_FACTOR = 10.0
# A status transition is rare if it occurs in at most this share of the studies with each status.
RARE_SHARE = 0.01

MEASURES = (
    "enrollment_count",
    "duration_months",
    "site_count",
    "condition_count",
    "intervention_count",
    "summary_length",
)

# Distance from the median to each quartile of a normal distribution, in standard deviations.
_QUARTILE_Z_SCORE = 0.6745
# Without a floor, a peer group with zero spread would give any difference an infinite score.
_MIN_DEVIATION = 0.5
# These measures vary widely among similar studies, even when most happen to share a value.
_LOOSE_MEASURES = ("site_count", "summary_length")
_MIN_LOOSE_DEVIATION = 1.0


def detect_anomalies(raw_df: DataFrame) -> DataFrame:
    """Return one alert per version and detected anomaly.

    `alert_kind` is `outlier`, `jump` or `rare_status_change`. `observed` is the value of
    `field_name`, and `expected` is the peer baseline or the previous version's value. `score` is 1
    at the alert threshold and increases with severity, so that alerts can be triaged. `peers` is
    the number of comparable studies behind the alert, and is null for jumps.
    """
    lag_columns = {"old_status": "overall_status", "old_measures": "measures"}
    lagged = version_sequences(raw_df).with_previous(
        _extract_measures(raw_df), lag_columns
    )
    versions = materialize(lagged, "measures")
    detectors = (_detect_outliers, _detect_jumps, _detect_rare_status_changes)
    return reduce(DataFrame.unionByName, (detect(versions) for detect in detectors))


def _extract_measures(raw_df: DataFrame) -> DataFrame:
    """Extract each version's `MEASURES` into an array, with nulls for missing or invalid values."""
    array_fields = ("countries", "conditions", "intervention_types")
    fields = (
        *STUDY_DESIGN_COLUMNS,
        "overall_status",
        "enrollment_count",
        "brief_summary",
        *DATE_FIELDS,
        *array_fields,
    )
    enrollment = col("enrollment_count")
    measures = array(
        when(enrollment <= MAX_ENROLLMENT, enrollment),
        when(col("start_day") < col("completion_day"), col("duration_months")),
        *(nullif(length(name), lit(0)) for name in array_fields),
        F.length("brief_summary"),
    )
    return with_dates(with_fields(raw_df, *fields)).select(
        "nct_id",
        *VERSION_ORDER,
        *STUDY_DESIGN_COLUMNS,
        "overall_status",
        measures.alias("measures"),
    )


def _detect_outliers(versions: DataFrame) -> DataFrame:
    """Flag outliers within each study design, shrinking small groups toward the global baseline.

    The spread is measured separately on each side of the median, since many measures are skewed.
    No new alert is raised if the measure was already an outlier in the previous version.
    """
    latest_measures = _unpivot_measures(
        last_per_key(versions, ["nct_id"], VERSION_ORDER)
    )
    group_keys = ["field_name", *STUDY_DESIGN_COLUMNS]
    quartiles = percentile_approx(_signed_log(col("value")), [0.25, 0.5, 0.75])
    baselines = materialize(
        latest_measures.groupingSets([group_keys, ["field_name"]], *group_keys).agg(
            (grouping_id() > 0).alias("is_overall"),
            count("*").alias("peers"),
            quartiles.alias("quartiles"),
        ),
        "norms",
    )
    baselines = broadcast_if_small(baselines)
    by_design = baselines.filter(~col("is_overall")).select(
        *group_keys, "peers", "quartiles"
    )
    overall = baselines.filter("is_overall").select(
        "field_name", col("quartiles").alias("overall")
    )
    joined = (
        null_safe_join(_unpivot_measures(versions), by_design, group_keys, "left")
        .join(overall, "field_name")
        .fillna({"peers": 0})
    )
    weight = col("peers") / (col("peers") + GLOBAL_PRIOR_WEIGHT)
    q1, median, q3 = (
        weight * coalesce("quartiles", "overall")[index]
        + (1 - weight) * col("overall")[index]
        for index in range(3)
    )
    is_high_variance = col("field_name").isin(*_LOOSE_MEASURES)
    min_spread = when(is_high_variance, _MIN_LOOSE_DEVIATION).otherwise(_MIN_DEVIATION)

    def outlier_score(column: str) -> Column:
        distance = _signed_log(col(column)) - median
        spread = (
            when(distance > 0, q3 - median).otherwise(median - q1) / _QUARTILE_Z_SCORE
        )
        return F.abs(distance) / greatest(spread, min_spread) / OUTLIER_DEVIATIONS

    candidates = joined.filter(
        col("old_value").isNull() | (outlier_score("old_value") < 1)
    )
    expected = F.round(signum(median) * expm1(F.abs(median))).cast("bigint")
    return _build_alerts(
        candidates, "outlier", col("value"), expected, outlier_score("value")
    )


def _detect_jumps(versions: DataFrame) -> DataFrame:
    value = col("value")
    old_value = col("old_value")
    score = F.abs(_signed_log(value) - _signed_log(old_value)) / math.log(JUMP_FACTOR)
    measures = _unpivot_measures(versions).withColumn("peers", lit(None).cast("bigint"))
    return _build_alerts(measures, "jump", value, old_value, score)


def _detect_rare_status_changes(versions: DataFrame) -> DataFrame:
    transition_keys = ["old_status", "overall_status"]
    changes = versions.filter(col("old_status") != col("overall_status"))
    status_counts = versions.groupBy("overall_status").agg(count_distinct("nct_id"))
    # Use the smaller count: few recruiting studies are suspended, but most suspended studies
    # were recruiting, so that transition is not rare.
    peers = least("old_holders", "new_holders")
    transition_rates = materialize(
        changes.groupBy(*transition_keys)
        .agg(count_distinct("nct_id").alias("movers"))
        .join(status_counts.toDF("old_status", "old_holders"), "old_status")
        .join(status_counts.toDF("overall_status", "new_holders"), "overall_status")
        .select(
            *transition_keys,
            peers.alias("peers"),
            (col("movers") / peers).alias("share"),
        ),
        "status_moves",
    )
    joined = changes.join(
        broadcast_if_small(transition_rates), transition_keys
    ).withColumn("field_name", lit("overall_status"))
    score = log("share") / math.log(RARE_SHARE)
    return _build_alerts(
        joined, "rare_status_change", col("overall_status"), col("old_status"), score
    )


def _unpivot_measures(versions: DataFrame) -> DataFrame:
    named_measures = arrays_zip(
        lit(list(MEASURES)).alias("field_name"),
        col("measures").alias("value"),
        coalesce("old_measures", array()).alias("old_value"),
    )
    return versions.select("*", inline(named_measures)).filter(col("value").isNotNull())


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value.cast("double")))


def _build_alerts(
    df: DataFrame, kind: str, observed: Column, expected: Column, score: Column
) -> DataFrame:
    return df.filter(score >= 1).select(
        "id",
        "nct_id",
        lit(kind).alias("alert_kind"),
        "field_name",
        observed.cast("string").alias("observed"),
        expected.cast("string").alias("expected"),
        score.alias("score"),
        "peers",
    )
