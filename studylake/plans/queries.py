"""Multi-stage jobs over the tables in a data directory, which they treat as read-only."""

from collections.abc import Mapping
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from studylake.functions.dates import to_utc_timestamp_ntz
from studylake.ingest.deliveries import load_deliveries
from studylake.ingest.store import RawStore
from studylake.operators.skew import use_all_cores
from studylake.plans import refresh
from studylake.plans.current_table import CurrentStudies
from studylake.plans.phase_totals import PhaseTotals, ingest_month
from studylake.plans.releases import Releases
from studylake.plans.retention import apply_retention
from studylake.plans.sql_access import run_files, run_query
from studylake.sources.inputs import API_PAGES, INGEST_RUNS, RAW_STUDIES, STUDY_FEED
from studylake.sources.scratch import scratch_path

# Counts versions in a given status per sponsor class, for studies that have a site. Both sides are
# pre-aggregated by study before the join, so a study with many versions cannot cause skew.
SITED_STUDIES_BY_SPONSOR_CLASS = """
    SELECT sponsor_class, sum(versions) AS version_count, count(*) AS study_count
    FROM (
        SELECT nct_id, sponsor_class, count(*) AS versions
        FROM stg_studies
        WHERE overall_status = :status
        GROUP BY nct_id, sponsor_class
    )
    JOIN (SELECT DISTINCT nct_id FROM stg_locations) USING (nct_id)
    GROUP BY sponsor_class
"""
RECRUITING_ONLY = {"status": "RECRUITING"}


def scheduled_refresh(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Ingest the landed pages, replace the views, validate the analytics, and report row counts."""
    return refresh.refresh(
        RawStore(
            spark,
            store_path or scratch_path(spark, "store"),
            RAW_STUDIES.path(data_dir),
        ),
        use_all_cores(API_PAGES.read(spark, data_dir)),
        INGEST_RUNS.read(spark, data_dir),
    )


def validate_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five analytics queries in full, and flag those that return no rows."""
    return refresh.validate_analytics(RAW_STUDIES.read(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's headline metrics and the data for all five bar charts."""
    return refresh.refresh_dashboard(RAW_STUDIES.read(spark, data_dir))


def sql_query(
    spark: SparkSession,
    data_dir: str,
    query: str = SITED_STUDIES_BY_SPONSOR_CLASS,
    parameters: Mapping[str, object] = RECRUITING_ONLY,
) -> DataFrame:
    """Run SQL over the views; by default, count recruiting studies with sites by sponsor class."""
    return run_query(RAW_STUDIES.read(spark, data_dir), query, parameters)


def sql_files(
    spark: SparkSession,
    data_dir: str,
    query_file: str | None = None,
    view_folder: str | None = None,
) -> DataFrame:
    """Run a query file over a folder of view files; defaults to shared trials per country pair."""
    raw = RAW_STUDIES.read(spark, data_dir)
    if query_file:
        return run_files(
            raw, Path(query_file), Path(view_folder) if view_folder else None
        )
    example_dir = resources.files(__package__) / "country_pairs"
    return run_files(raw, example_dir / "shared_trials.sql", example_dir / "views")


def analytics_publish(
    spark: SparkSession,
    data_dir: str,
    before: str = "2025-03-01",
    folder: str | None = None,
) -> DataFrame:
    """Publish a point-in-time analytics release as of `before` and a current one; compare them."""
    raw = RAW_STUDIES.read(spark, data_dir)
    releases = Releases(spark, folder or scratch_path(spark, "releases"))
    old_release = f"before {before}"
    new_release = f"of {raw.count()} versions"
    releases.publish(
        old_release, raw.filter(col("ingested_at") < to_utc_timestamp_ntz(before))
    )
    releases.publish(new_release, raw)
    return releases.compare(old_release, new_release)


def raw_retention(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2025-01-01",
    store_path: str | None = None,
) -> DataFrame:
    """Archive versions superseded before the cutoff, load the deliveries, and list every row."""
    store = RawStore(
        spark, store_path or scratch_path(spark, "store"), RAW_STUDIES.path(data_dir)
    )
    apply_retention(store.create(), cutoff)
    load_deliveries(store, use_all_cores(STUDY_FEED.read(spark, data_dir)))
    is_existing = (
        col("id") <= RAW_STUDIES.read(spark, data_dir).agg(F.max("id")).scalar()
    )
    active_rows = store.read().withColumn(
        "tier", when(is_existing, "kept").otherwise("added")
    )
    stored_id = when(col("tier") != "added", col("id")).alias("stored_id")
    return active_rows.unionByName(
        store.read_archive().withColumn("tier", lit("archived"))
    ).select("content_hash", stored_id, "tier", "nct_id", "source", "ingested_at")


def current_studies_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current studies table, then upsert the new versions loaded from the deliveries."""
    store = RawStore(
        spark, scratch_path(spark, "store"), RAW_STUDIES.path(data_dir)
    ).create()
    current = CurrentStudies(spark, scratch_path(spark, "current_studies"))
    current.merge(store.read())
    current.merge(
        load_deliveries(store, use_all_cores(STUDY_FEED.read(spark, data_dir))).added
    )
    return current.read()


def phase_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the phase totals month by month, then replay the last month to simulate a retry."""
    raw = RAW_STUDIES.read(spark, data_dir)
    totals = PhaseTotals(spark, scratch_path(spark, "phase_totals"))
    months = totals.merge(raw)
    if months:
        totals.merge(raw.filter(ingest_month() == months[-1]))
    return totals.read()
