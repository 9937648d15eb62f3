"""Dashboard metrics and chart data, ready for any charting tool."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from studylake.analytics import core
from studylake.functions.codes import COMPLETED, normalize_phase, phase_sort_key
from studylake.operators.lists import explode_arrays
from studylake.operators.ranking import desc_nulls_last_order, summary_place
from studylake.staging.fields import materialize_fields, with_fields
from studylake.staging.relations import STUDIES

BARS_PER_CHART = 10


def overview_metrics(versions: DataFrame) -> DataFrame:
    """Compute summary metrics: total and completed versions, distinct conditions and countries."""
    exploded = explode_arrays(
        with_fields(versions, "overall_status", "conditions", "countries"),
        status=array("overall_status"),
        condition=col("conditions"),
        country=col("countries"),
    )
    kind, value = col("kind"), col("value")

    def sum_counts_if(predicate: Column) -> Column:
        return coalesce(F.sum(when(predicate, col("count"))), lit(0))

    total_count = sum_counts_if(kind == "status")
    completed_count = sum_counts_if((kind == "status") & (value == COMPLETED))
    return (
        exploded.groupBy("kind", "value")
        .count()
        .agg(
            total_count.alias("total_studies"),
            completed_count.alias("completed_studies"),
            rint(try_divide(completed_count, total_count) * 100).alias("completed_pct"),
            count(when(kind == "condition", value)).alias("total_conditions"),
            count(when(kind == "country", value)).alias("total_countries"),
        )
    )


def phase_summary(versions: DataFrame) -> DataFrame:
    """Count versions by phase, ranked in phase order, with unreported phases labelled Unknown."""
    phase = col("phase")
    return (
        STUDIES.rows(versions, "phase")
        .groupBy(normalize_phase(phase).alias("phase"))
        .agg(count("*").alias("trial_count"))
        .withColumn("place", summary_place(phase_sort_key(phase), phase))
    )


def longest_durations(versions: DataFrame, limit: int = BARS_PER_CHART) -> DataFrame:
    """Return the top (study type, phase) groups by average duration, with chart labels.

    Phases are normalized after grouping, so multiple rows can be labelled Unknown.
    """
    sort_order = desc_nulls_last_order(
        "avg_duration_months", *core.STUDY_DESIGN_COLUMNS
    )
    top_durations = (
        core.study_duration(versions)
        .filter(col("avg_duration_months").isNotNull())
        .orderBy(sort_order)
        .limit(limit)
        .withColumn("place", summary_place(*sort_order))
        .withColumn("phase", normalize_phase(col("phase")))
    )
    label = concat("study_type", lit(" / "), "phase").alias("label")
    return top_durations.select(
        "place", *core.STUDY_DESIGN_COLUMNS, label, "trial_count", "avg_duration_months"
    )


def top_completion_rates(versions: DataFrame, limit: int = BARS_PER_CHART) -> DataFrame:
    """Return the intervention types with the highest completion rates."""
    return core.interventions_completion_rate(versions).limit(limit)


def panels(versions: DataFrame) -> DataFrame:
    """Return all dashboard data in long format: `panel`, `place`, `label` and `amount`.

    Documents are parsed once, so all panels reflect the same table snapshot.
    """
    parsed = materialize_fields(versions, core.ANALYTICS_FIELDS)
    completion_rates = top_completion_rates(parsed)
    conditions = core.top_conditions(parsed, BARS_PER_CHART)
    countries = core.trials_by_country(parsed, BARS_PER_CHART)
    return reduce(
        DataFrame.unionByName,
        [
            _build_chart_panel(
                "overview",
                _unpivot_metrics(overview_metrics(parsed)),
                "label",
                "amount",
            ),
            _build_chart_panel("phases", phase_summary(parsed), "phase", "trial_count"),
            _build_chart_panel(
                "completion", completion_rates, "intervention_type", "completion_rate"
            ),
            _build_chart_panel(
                "conditions", conditions, "condition_name", "trial_count"
            ),
            _build_chart_panel("countries", countries, "country", "trial_count"),
            _build_chart_panel(
                "durations", longest_durations(parsed), "label", "avg_duration_months"
            ),
        ],
    )


def _unpivot_metrics(metrics: DataFrame) -> DataFrame:
    metric_structs = [
        struct(
            lit(position).alias("place"),
            lit(col_name).alias("label"),
            col(col_name).cast("double").alias("amount"),
        )
        for position, col_name in enumerate(metrics.columns, start=1)
    ]
    return metrics.select(inline(array(*metric_structs)))


def _build_chart_panel(
    panel_name: str, df: DataFrame, label_col: str, amount_col: str
) -> DataFrame:
    """Project chart data to the panel schema, ranking by amount if there is no `place` column."""
    if "place" not in df.columns:
        df = df.withColumn(
            "place", summary_place(*desc_nulls_last_order(amount_col, label_col))
        )
    return df.select(
        lit(panel_name).alias("panel"),
        "place",
        col(label_col).alias("label"),
        col(amount_col).cast("double").alias("amount"),
    )
