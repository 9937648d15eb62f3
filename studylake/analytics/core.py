"""The five core analytics, plus drill-down reports for two of them.

Each function aggregates over all input versions, so revised studies carry more weight than
unrevised ones. To query only the current state, pass `history.versions.latest_versions`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode_outer,
)

from studylake.functions.codes import COMPLETED, has_status
from studylake.functions.numbers import percentage, round_places
from studylake.operators.ranking import desc_nulls_last_order, summary_total, with_rank
from studylake.operators.skew import salted_join
from studylake.sources.scratch import materialize
from studylake.staging.fields import (
    DATE_FIELDS,
    materialize_fields,
    with_dates,
    with_fields,
)
from studylake.staging.relations import CONDITIONS, INTERVENTIONS, LOCATIONS, STUDIES

STUDY_DESIGN_COLUMNS = ("study_type", "phase")
TOP_ROWS = 20

# All document fields required by the five core analytics.
ANALYTICS_FIELDS = (
    "payload_key",
    "overall_status",
    *STUDY_DESIGN_COLUMNS,
    *DATE_FIELDS,
    "conditions",
    "intervention_types",
    "countries",
)


def trials_by_phase(versions: DataFrame) -> DataFrame:
    """Count versions by study type and first listed phase, with each group's percent of total."""
    counts = (
        STUDIES.rows(versions, *STUDY_DESIGN_COLUMNS)
        .groupBy(*STUDY_DESIGN_COLUMNS)
        .agg(count("*").alias("trial_count"))
    )
    pct_of_total = percentage(col("trial_count"), summary_total("trial_count"))
    return counts.withColumn("pct_of_total", round_places(pct_of_total, 2)).orderBy(
        desc_nulls_last_order("trial_count", *STUDY_DESIGN_COLUMNS)
    )


def top_conditions(versions: DataFrame, limit: int = TOP_ROWS) -> DataFrame:
    """Return the top conditions by distinct study count, grouped by exact name."""
    sort_order = desc_nulls_last_order("trial_count", "condition_name")
    return _count_studies_per_condition(versions).orderBy(sort_order).limit(limit)


def condition_shares(versions: DataFrame) -> DataFrame:
    """Return each condition's distinct study count, percentage of the summed counts, and rank."""
    counts = materialize(_count_studies_per_condition(versions), "condition_counts")
    total = counts.agg(F.sum("trial_count")).scalar()
    return with_rank(counts, "trial_count", "popularity_rank").select(
        "condition_name",
        "trial_count",
        percentage(col("trial_count"), total).alias("pct_of_total"),
        "popularity_rank",
    )


def interventions_completion_rate(
    versions: DataFrame, min_trials: int = 1
) -> DataFrame:
    """Compute the completion rate per intervention type over (intervention, version) pairs.

    Joining a study's interventions to all of its versions is quadratic in the version count. To
    avoid that fan-out, both sides are counted per study and the counts are multiplied.
    """
    is_first_row_of_version = coalesce("position", lit(0)) == 0
    type_counts = (
        with_fields(versions, "payload_key", "overall_status", "intervention_types")
        .filter(col("payload_key").isNotNull())
        .select(
            "payload_key",
            "overall_status",
            posexplode_outer("intervention_types").alias(
                "position", "intervention_type"
            ),
        )
        .groupBy("payload_key", "intervention_type")
        .agg(
            count("position").cast("decimal(19,0)").alias("listings"),
            count_if(is_first_row_of_version).alias("versions"),
            count_if(is_first_row_of_version & has_status(COMPLETED)).alias(
                "completed_versions"
            ),
        )
    )
    # After aggregation, a study has one row per intervention type regardless of its version count.
    study_window = Window.partitionBy("payload_key")
    pair_counts = type_counts.withColumns(
        {
            "pairs": col("listings") * F.sum("versions").over(study_window),
            "completed_pairs": col("listings")
            * F.sum("completed_versions").over(study_window),
        }
    )
    completion_rate = percentage(F.sum("completed_pairs"), F.sum("pairs"))
    return (
        pair_counts.filter(col("pairs") > 0)
        .groupBy("intervention_type")
        .agg(
            count("*").alias("trial_count"),
            F.sum("completed_pairs").cast("bigint").alias("completed_count"),
            round_places(completion_rate, 2).alias("completion_rate"),
        )
        .filter(col("trial_count") >= min_trials)
        .orderBy(desc_nulls_last_order("completion_rate", "intervention_type"))
    )


def intervention_study_pairs(versions: DataFrame) -> DataFrame:
    """Join interventions to all versions of their study, returning distinct pairs with counts.

    Both sides are pre-aggregated so that the join size scales with the number of distinct pairs.
    """
    parsed = materialize_fields(
        versions, ["payload_key", "overall_status", *INTERVENTIONS.fields.values()]
    )
    keyed_versions = parsed.filter(col("payload_key").isNotNull())
    intervention_counts = materialize(
        INTERVENTIONS.rows(keyed_versions)
        .groupBy(*INTERVENTIONS.columns)
        .agg(count("*").alias("listings")),
        "listings",
    )
    status_counts = (
        STUDIES.rows(keyed_versions, "nct_id", "overall_status")
        .groupBy("nct_id", "overall_status")
        .agg(count("*").alias("versions"))
    )
    return salted_join(
        intervention_counts, status_counts, ["nct_id"], list(INTERVENTIONS.fields)
    ).select(
        *INTERVENTIONS.columns,
        "overall_status",
        (col("listings") * col("versions")).alias("pair_count"),
    )


def trials_by_country(versions: DataFrame, limit: int = TOP_ROWS) -> DataFrame:
    """Return the top countries by distinct study count, with their site counts.

    Percentages are relative to the sum over all countries, where a study counts once per country.
    """
    counts = (
        LOCATIONS.rows(versions, "nct_id", "country")
        .filter(col("country").isNotNull())
        .groupBy("country")
        .agg(
            count_distinct("nct_id").alias("trial_count"),
            count("*").alias("location_count"),
        )
    )
    is_country_row = col("country").isNotNull()
    sort_order = desc_nulls_last_order("trial_count", "country")
    # Keep the rollup's grand total alongside the top N, so the window only processes those rows.
    top_countries_with_total = (
        counts.rollup("country")
        .agg(
            *(
                F.sum(col_name).alias(col_name)
                for col_name in ("trial_count", "location_count")
            )
        )
        .orderBy(is_country_row, *sort_order)
        .limit(limit + 1)
    )
    pct_of_trials = percentage(
        col("trial_count"), F.max("trial_count").over(Window.partitionBy())
    )
    country_shares = top_countries_with_total.withColumn(
        "pct_of_trials", round_places(pct_of_trials, 2)
    )
    return country_shares.filter(is_country_row).orderBy(sort_order)


def study_duration(versions: DataFrame) -> DataFrame:
    """Summarize months from start to primary completion by study type and phase.

    Versions with both dates populated are counted even if the dates are partial or invalid, but
    only valid dates contribute to the average, minimum and maximum.
    """
    durations = with_dates(
        STUDIES.rows(versions, *STUDY_DESIGN_COLUMNS, *DATE_FIELDS).dropna(
            subset=DATE_FIELDS
        )
    )
    return (
        durations.groupBy(*STUDY_DESIGN_COLUMNS)
        .agg(
            count("*").alias("trial_count"),
            round_places(avg("duration_months"), 1).alias("avg_duration_months"),
            F.min("duration_months").alias("min_duration_months"),
            F.max("duration_months").alias("max_duration_months"),
        )
        .orderBy(desc_nulls_last_order("avg_duration_months", *STUDY_DESIGN_COLUMNS))
    )


ANALYTICS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "trials_by_phase": trials_by_phase,
    "top_conditions": top_conditions,
    "interventions_completion_rate": interventions_completion_rate,
    "trials_by_country": trials_by_country,
    "study_duration": study_duration,
}


def _count_studies_per_condition(versions: DataFrame) -> DataFrame:
    return (
        CONDITIONS.rows(versions)
        .groupBy("condition_name")
        .agg(count_distinct("nct_id").alias("trial_count"))
    )
