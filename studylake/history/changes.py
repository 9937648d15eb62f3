"""Detect changes between consecutive versions or deliveries of a study."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    inline,
    json_tuple,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    transform,
)

from studylake.functions.dates import seconds_between
from studylake.history.versions import (
    VERSION_ORDER,
    select_version_fields,
    version_sequences,
)
from studylake.ingest.deliveries import (
    ARRIVAL_ORDER,
    filter_valid_deliveries,
    with_content_hash,
    with_validation_result,
)
from studylake.operators.sequences import Sequences
from studylake.operators.skew import salted_join
from studylake.sources.scratch import materialize
from studylake.staging.fields import CORE_FIELDS, DATE_FIELDS, with_dates

_SECONDS_PER_DAY = 86_400


def field_changes(raw: DataFrame) -> DataFrame:
    """Return one row per changed core field per version, with old and new values as strings."""
    string_values = array(*(col(name).cast("string") for name in CORE_FIELDS))
    versions_df = select_version_fields(raw, *CORE_FIELDS).select(
        "nct_id", *VERSION_ORDER, string_values.alias("new_value")
    )
    revisions_df = _with_previous_version(raw, versions_df, {"old_value": "new_value"})
    comparisons = arrays_zip(
        lit(list(CORE_FIELDS)).alias("field_name"), "old_value", "new_value"
    )
    return (
        revisions_df.select(
            "nct_id", *VERSION_ORDER, "previous_id", inline(comparisons)
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            "id",
            "field_name",
            "nct_id",
            "previous_id",
            col("ingested_at").alias("changed_at"),
            "old_value",
            "new_value",
        )
    )


def site_changes(raw: DataFrame) -> DataFrame:
    """Return one row per site (facility, city, country) added or removed by each version."""
    # Compare sites as JSON strings, because `array_except` uses a hash set for strings but
    # pairwise comparison for structs. A site whose fields are all null serializes to `{}`.
    sites = transform(
        arrays_zip("facilities", "cities", "countries"), lambda s: to_json(s)
    )
    non_empty_sites = coalesce(array_except(sites, lit(["{}"])), array())
    versions_df = select_version_fields(
        raw, "facilities", "cities", "countries"
    ).select("nct_id", *VERSION_ORDER, non_empty_sites.alias("sites"))
    diff_df = _with_previous_version(raw, versions_df, {"old_sites": "sites"}).select(
        "id",
        "nct_id",
        array_except("sites", "old_sites").alias("added"),
        array_except("old_sites", "sites").alias("removed"),
    )
    site_fields = json_tuple("site", "facilities", "cities", "countries")
    return (
        diff_df.unpivot(["id", "nct_id"], ["added", "removed"], "change_kind", "sites")
        .withColumn("site", explode("sites"))
        .select(
            "id",
            site_fields.alias("facility", "city", "country"),
            "nct_id",
            "change_kind",
        )
    )


def status_transitions(raw: DataFrame) -> DataFrame:
    """Count transitions between statuses, with the average days spent in the previous status."""
    versions_df = version_sequences(raw).with_previous(
        select_version_fields(raw, "overall_status"),
        {"previous_id": "id", "old_status": "overall_status"},
    )
    is_period_start = col("previous_id").isNull() | ~col("old_status").eqNullSafe(
        col("overall_status")
    )
    periods_df = materialize(
        versions_df.filter(is_period_start).select(
            "nct_id", *VERSION_ORDER, "overall_status"
        ),
        "spells",
    )
    transitions_df = _with_previous_version(
        periods_df,
        periods_df,
        {"from_status": "overall_status", "since": "ingested_at"},
    )
    total_wait_seconds = F.sum(seconds_between(col("since"), col("ingested_at"))).cast(
        "double"
    )
    return transitions_df.groupBy(
        "from_status", col("overall_status").alias("to_status")
    ).agg(
        count("*").alias("transition_count"),
        count_distinct("nct_id").alias("study_count"),
        (total_wait_seconds / _SECONDS_PER_DAY / count("*")).alias("avg_wait_days"),
    )


def completion_slippage(raw: DataFrame) -> DataFrame:
    """Return studies whose first and last reported valid primary completion dates differ.

    `slipped_days` is negative if the date moved earlier.
    """
    dated_df = with_dates(select_version_fields(raw, *DATE_FIELDS)).dropna(
        subset=["completion_day"]
    )
    sort_key = struct(*VERSION_ORDER)
    return (
        dated_df.groupBy("nct_id")
        .agg(
            min_by("completion_day", sort_key).alias("first_planned"),
            max_by("completion_day", sort_key).alias("last_planned"),
        )
        .withColumn("slipped_days", datediff("last_planned", "first_planned"))
        .filter(col("slipped_days") != 0)
    )


def reverted_deliveries(feed_df: DataFrame) -> DataFrame:
    """Return deliveries that revert a study to content from before its previous delivery.

    The store skips these as duplicates, so its latest version of such a study is stale.
    """
    dedup_keys = ["nct_id", "content_hash"]
    hashed_df = with_content_hash(
        filter_valid_deliveries(with_validation_result(feed_df))
    )
    deliveries_df = materialize(
        hashed_df.select(*dedup_keys, *ARRIVAL_ORDER).distinct(), "deliveries"
    )
    duplicates_df = (
        deliveries_df.groupBy(*dedup_keys)
        .agg(F.min(struct(*ARRIVAL_ORDER)).alias("first"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .select(*dedup_keys, col("first.delivery_id").alias("first_delivery_id"))
    )
    lagged_df = Sequences(deliveries_df, ["nct_id"], ARRIVAL_ORDER).with_previous(
        salted_join(deliveries_df, duplicates_df, dedup_keys, ["delivery_id"], "left"),
        {"previous_delivery_id": "delivery_id", "previous_hash": "content_hash"},
    )
    return lagged_df.filter(
        (col("content_hash") != col("previous_hash"))
        & (col("delivery_id") != col("first_delivery_id"))
    ).select("delivery_id", *dedup_keys, "previous_delivery_id", "first_delivery_id")


def _with_previous_version(
    source_df: DataFrame, versions_df: DataFrame, lag_cols: dict[str, str]
) -> DataFrame:
    """Add `previous_id` and `lag_cols` from the prior version; drop each study's first version."""
    lagged_df = version_sequences(source_df).with_previous(
        versions_df, {"previous_id": "id", **lag_cols}
    )
    return lagged_df.filter(col("previous_id").isNotNull())
