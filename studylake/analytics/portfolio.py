"""Current-state reports that count each study key once, using its latest version."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    lead,
    percentile,
    sequence,
    sort_array,
    when,
)

from studylake.analytics.core import STUDY_DESIGN_COLUMNS
from studylake.functions.codes import COMPLETED, STOPPED_EARLY, has_status
from studylake.functions.dates import month_number_to_date, month_number
from studylake.functions.numbers import percentage, round_places
from studylake.history.versions import VERSION_ORDER, current_studies
from studylake.operators.lists import distinct_values, length, explode_arrays
from studylake.operators.ranking import last_per_key
from studylake.sources.scratch import materialize
from studylake.staging.fields import DATE_FIELDS, with_dates, with_fields

SPONSOR_COLUMNS = ("sponsor_name", "sponsor_class")
RESULTS_DUE_MONTHS = 12


def current_trials_by_phase(raw: DataFrame) -> DataFrame:
    """Return study counts, percent of total and enrollment by study type and phase."""
    counts = (
        current_studies(raw, *STUDY_DESIGN_COLUMNS, "enrollment_count")
        .groupBy(*STUDY_DESIGN_COLUMNS)
        .agg(
            F.count("*").alias("trial_count"),
            F.sum("enrollment_count").alias("total_enrollment"),
        )
    )
    counts = materialize(counts, "designs")
    total = counts.agg(F.sum("trial_count")).scalar()
    pct_of_total = round_places(percentage(col("trial_count"), total), 2)
    return counts.select(
        *STUDY_DESIGN_COLUMNS,
        "trial_count",
        pct_of_total.alias("pct_of_total"),
        "total_enrollment",
    )


def current_completion_rate(raw: DataFrame) -> DataFrame:
    """Compute the percentage of currently completed studies per intervention type."""
    completed_count = count_if(has_status(COMPLETED))
    study_count = F.count("*")
    return (
        current_studies(raw, "overall_status", "intervention_types")
        .withColumn("intervention_type", explode(array_distinct("intervention_types")))
        .groupBy("intervention_type")
        .agg(
            study_count.alias("trial_count"),
            completed_count.alias("completed_count"),
            round_places(percentage(completed_count, study_count), 2).alias(
                "completion_rate"
            ),
        )
    )


def study_profiles(raw: DataFrame) -> DataFrame:
    """Return one wide row per study with its latest fields, version count and first ingest time."""
    scalar_cols = ("brief_title", "overall_status", "phase")
    array_cols = ("conditions", "intervention_types", "countries")
    versions = with_fields(raw, *scalar_cols, *array_cols).select(
        "nct_id",
        *VERSION_ORDER,
        *scalar_cols,
        *(
            sort_array(distinct_values(col_name)).alias(col_name)
            for col_name in array_cols
        ),
        length("countries").alias("location_count"),
    )
    return last_per_key(
        versions,
        ["nct_id"],
        VERSION_ORDER,
        F.count("*").alias("version_count"),
        F.min("ingested_at").alias("first_ingested_at"),
    ).drop(*VERSION_ORDER)


def sponsor_portfolio(raw: DataFrame) -> DataFrame:
    """Summarize studies, completions, enrollment, conditions and countries per lead sponsor.

    Values are pre-aggregated per sponsor across the cluster, so the final aggregation processes a
    large sponsor's distinct values rather than its studies. The exact median uses their counts.
    """
    studies = current_studies(
        raw,
        *SPONSOR_COLUMNS,
        "overall_status",
        "enrollment_count",
        "conditions",
        "countries",
    )
    exploded = explode_arrays(
        studies,
        SPONSOR_COLUMNS,
        status=array("overall_status"),
        enrollment=array(col("enrollment_count").cast("string")),
        condition=col("conditions"),
        country=col("countries"),
    )
    kind = col("kind")
    value = col("value")
    count = col("count")
    enrollment = when(kind == "enrollment", value.cast("bigint"))
    completed_count = when((kind == "status") & (value == COMPLETED), count).otherwise(
        0
    )
    return (
        exploded.groupBy(*SPONSOR_COLUMNS, "kind", "value")
        .count()
        .groupBy(*SPONSOR_COLUMNS)
        .agg(
            F.sum(when(kind == "status", count)).alias("study_count"),
            F.sum(completed_count).alias("completed_count"),
            F.sum(enrollment * count).alias("total_enrollment"),
            percentile(enrollment, 0.5, count).alias("median_enrollment"),
            F.count(when(kind == "condition", value)).alias("condition_count"),
            F.count(when(kind == "country", value)).alias("country_count"),
        )
    )


def results_reporting(
    raw: DataFrame, grace_months: int = RESULTS_DUE_MONTHS
) -> DataFrame:
    """Count completed studies with results due, reported and overdue, by sponsor class.

    Results are due `grace_months` after primary completion. Each study is evaluated as of its
    latest version's ingestion date, since no later data is available. The reporting rate excludes
    studies whose `has_results` value is unknown.
    """
    studies = current_studies(
        raw, "sponsor_class", "overall_status", "has_results", *DATE_FIELDS
    )
    is_due = add_months("completion_day", grace_months) <= col("ingested_at").cast(
        "date"
    )
    reported_count, overdue_count = (
        count_if(col("has_results") == flag) for flag in ("true", "false")
    )
    return (
        with_dates(studies)
        .filter(has_status(COMPLETED) & is_due)
        .groupBy("sponsor_class")
        .agg(
            F.count("*").alias("due_count"),
            reported_count.alias("reported_count"),
            overdue_count.alias("overdue_count"),
            percentage(reported_count, reported_count + overdue_count).alias(
                "reporting_rate"
            ),
        )
    )


def condition_intervention_outcomes(raw: DataFrame) -> DataFrame:
    """Summarize outcomes for each (condition, intervention) pair that co-occurs in a study."""
    return (
        current_studies(
            raw, "overall_status", "sponsor_name", "conditions", "intervention_names"
        )
        .withColumn("condition_name", explode(distinct_values("conditions")))
        .withColumn("intervention_name", explode(distinct_values("intervention_names")))
        .groupBy("condition_name", "intervention_name")
        .agg(
            F.count("*").alias("trial_count"),
            count_if(has_status(COMPLETED)).alias("completed_count"),
            count_if(has_status(*STOPPED_EARLY)).alias("stopped_count"),
            count_distinct("sponsor_name").alias("sponsor_count"),
        )
    )


def active_trials_by_month(raw: DataFrame) -> DataFrame:
    """Count started, active and ended studies by month and study type.

    Each study emits a start and an end event instead of one row per active month. Active counts
    are derived from a running sum over the monthly event totals.
    """
    studies = with_dates(current_studies(raw, "study_type", *DATE_FIELDS)).filter(
        col("start_day") <= col("completion_day")
    )
    event_counts = (
        studies.unpivot("study_type", ["start_day", "completion_day"], "event", "day")
        .groupBy("study_type", month_number(col("day")).alias("event_month"))
        .agg(
            count_if(col("event") == "start_day").alias("started"),
            count_if(col("event") == "completion_day").alias("ended"),
        )
    )
    event_window = Window.partitionBy("study_type").orderBy("event_month")
    intervals = event_counts.withColumns(
        {
            "still_running": F.sum(col("started") - col("ended")).over(event_window),
            "next_event": lead("event_month").over(event_window),
        }
    )
    interval_end = when(col("still_running") > 0, col("next_event") - 1)
    months = intervals.withColumn(
        "month", explode(sequence("event_month", coalesce(interval_end, "event_month")))
    )

    def count_in_event_month(count_col: str) -> Column:
        return when(col("month") == col("event_month"), col(count_col)).otherwise(0)

    return months.select(
        "study_type",
        month_number_to_date(col("month")).alias("month_start"),
        (col("still_running") + count_in_event_month("ended")).alias("active_count"),
        count_in_event_month("started").alias("started_count"),
        count_in_event_month("ended").alias("ended_count"),
    )
