"""Persisted totals per study type and phase, updated incrementally from batches of new versions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, year

from studylake.analytics.core import STUDY_DESIGN_COLUMNS
from studylake.functions.codes import COMPLETED, has_status
from studylake.operators.skew import filter_new_ids
from studylake.sources.scratch import materialize
from studylake.sources.tables import CommitTable
from studylake.staging.fields import with_fields

_SCHEMA = (
    "study_type string, phase string, trial_count bigint, completed_count bigint, "
    "first_ingested_at timestamp_ntz, last_ingested_at timestamp_ntz"
)
_LEDGER_SCHEMA = "id bigint, ingested_at timestamp_ntz, study_type string, phase string, overall_status string"
# Exclusive upper bound on `ingest_month`, used to combine a commit and month into a batch number.
_MONTH_NUMBERS = 10**8


def ingest_month() -> Column:
    """Return a version's batch key: its ingestion year and month as an integer, e.g. 202407."""
    return year("ingested_at") * 100 + F.month("ingested_at")


class PhaseTotals:
    """A summary table with one snapshot per merged batch. No version is parsed or counted twice.

    A ledger tracks the merged versions, so late-arriving versions are counted whatever their month.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = CommitTable(spark, path, _SCHEMA)
        self._ledger = CommitTable(spark, f"{path}/_merged/versions", _LEDGER_SCHEMA)

    def merge(self, versions: DataFrame) -> list[int]:
        """Merge the unprocessed versions month by month, and return the affected months."""
        commit = self._ledger.next_commit()
        if commit:
            # The previous merge may have failed between writing the ledger and updating the totals.
            self._settle(commit - 1)
            versions = filter_new_ids(versions, self._ledger.read())
        if versions.isEmpty():
            return []
        self._ledger.append(
            with_fields(versions, *STUDY_DESIGN_COLUMNS, "overall_status"), commit
        )
        return self._settle(commit)

    def read(self) -> DataFrame:
        """Return the totals over all merged versions."""
        return self._table.read_last()

    def _settle(self, commit: int) -> list[int]:
        """Apply a ledger commit to the totals, skipping any of its months already applied."""
        totals = _aggregate_totals(
            self._ledger.read([commit]), ingest_month().alias("month")
        )
        monthly_totals = materialize(totals, "monthly_totals")
        months = sorted(
            row["month"] for row in monthly_totals.select("month").distinct().collect()
        )
        for month in months:
            batch = monthly_totals.filter(col("month") == month).drop("month")
            self._add(batch, commit * _MONTH_NUMBERS + month)
        return months

    def _add(self, totals: DataFrame, batch_number: int) -> None:
        # Re-aggregating the union updates existing groups and inserts new ones, null keys included.
        self._table.revise(
            batch_number,
            lambda existing: existing.unionByName(totals)
            .groupBy(*STUDY_DESIGN_COLUMNS)
            .agg(
                F.sum("trial_count").alias("trial_count"),
                F.sum("completed_count").alias("completed_count"),
                F.min("first_ingested_at").alias("first_ingested_at"),
                F.max("last_ingested_at").alias("last_ingested_at"),
            ),
        )


def _aggregate_totals(versions: DataFrame, *group_by: Column) -> DataFrame:
    return versions.groupBy(*group_by, *STUDY_DESIGN_COLUMNS).agg(
        count("*").alias("trial_count"),
        count_if(has_status(COMPLETED)).alias("completed_count"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
