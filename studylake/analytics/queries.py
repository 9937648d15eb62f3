"""Analytics jobs that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from studylake.analytics import core, dashboard, estimates, geography, portfolio
from studylake.sources.inputs import RAW_STUDIES
from studylake.sources.scratch import scratch_path


def trials_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored versions by study type and phase."""
    return core.trials_by_phase(RAW_STUDIES.read(spark, data_dir))


def top_conditions(
    spark: SparkSession, data_dir: str, limit: int = core.TOP_ROWS
) -> DataFrame:
    """Return the top conditions by distinct study count."""
    return core.top_conditions(RAW_STUDIES.read(spark, data_dir), limit)


def interventions_completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completion rate per intervention type across all study versions."""
    return core.interventions_completion_rate(RAW_STUDIES.read(spark, data_dir))


def trials_by_country(
    spark: SparkSession, data_dir: str, limit: int = core.TOP_ROWS
) -> DataFrame:
    """Return the top countries by distinct study count."""
    return core.trials_by_country(RAW_STUDIES.read(spark, data_dir), limit)


def study_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize study duration in months by study type and phase."""
    return core.study_duration(RAW_STUDIES.read(spark, data_dir))


def condition_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all conditions by study count, with each condition's percent of total."""
    return core.condition_shares(RAW_STUDIES.read(spark, data_dir))


def intervention_study_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-study (intervention, status) pair counts that weight the completion rate."""
    return core.intervention_study_pairs(RAW_STUDIES.read(spark, data_dir))


def overview_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's summary metrics."""
    return dashboard.overview_metrics(RAW_STUDIES.read(spark, data_dir))


def phase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard chart data for version counts by phase."""
    return dashboard.phase_summary(RAW_STUDIES.read(spark, data_dir))


def longest_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard chart data for the study designs with the longest average duration."""
    return dashboard.longest_durations(RAW_STUDIES.read(spark, data_dir))


def current_trials_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return study counts and enrollment by type and phase, using each study's latest version."""
    return portfolio.current_trials_by_phase(RAW_STUDIES.read(spark, data_dir))


def current_completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of currently completed studies per intervention type."""
    return portfolio.current_completion_rate(RAW_STUDIES.read(spark, data_dir))


def study_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per study with its conditions, intervention types and countries."""
    return portfolio.study_profiles(RAW_STUDIES.read(spark, data_dir))


def sponsor_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize studies, completions, enrollment, conditions and countries per lead sponsor."""
    return portfolio.sponsor_portfolio(RAW_STUDIES.read(spark, data_dir))


def results_reporting(
    spark: SparkSession, data_dir: str, grace_months: int = portfolio.RESULTS_DUE_MONTHS
) -> DataFrame:
    """Compute the results reporting rate for completed studies by sponsor class."""
    return portfolio.results_reporting(RAW_STUDIES.read(spark, data_dir), grace_months)


def condition_intervention_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize study outcomes by condition and intervention."""
    return portfolio.condition_intervention_outcomes(RAW_STUDIES.read(spark, data_dir))


def active_trials_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count started, active and ended studies by month and study type."""
    return portfolio.active_trials_by_month(RAW_STUDIES.read(spark, data_dir))


def top_conditions_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top five conditions by study count."""
    return geography.top_conditions_by_country(RAW_STUDIES.read(spark, data_dir))


def facility_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank facilities within each country by study count."""
    return geography.facility_activity(RAW_STUDIES.read(spark, data_dir))


def site_catchment(
    spark: SparkSession, data_dir: str, radius_km: float = geography.CATCHMENT_KM
) -> DataFrame:
    """Count the studies within `radius_km` of each site coordinate."""
    return geography.site_catchment(RAW_STUDIES.read(spark, data_dir), radius_km)


def approx_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of studies, conditions, sponsors, facilities and countries."""
    return estimates.approx_overview(RAW_STUDIES.read(spark, data_dir))


def approx_frequent_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conditions with at least 0.5% of all mentions using a frequent-items sketch."""
    return estimates.approx_frequent_conditions(RAW_STUDIES.read(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration quantiles by study type and phase."""
    return estimates.approx_duration_quantiles(RAW_STUDIES.read(spark, data_dir))


def approx_studies_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per source and month, and estimate distinct studies from the sketches."""
    sketches = estimates.StudySketches(spark, scratch_path(spark, "study_sketches"))
    sketches.add(RAW_STUDIES.read(spark, data_dir), batch=0)
    return sketches.estimates()
