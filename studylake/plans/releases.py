"""Versioned releases of the five analytics tables, published together atomically."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from studylake.analytics.core import ANALYTICS, ANALYTICS_FIELDS, STUDY_DESIGN_COLUMNS
from studylake.sources.scratch import scratch_scope
from studylake.sources.tables import CommitTable
from studylake.staging.fields import materialize_fields

logger = logging.getLogger(__name__)

# Each query's grouping columns, and the measure to compare in addition to its count.
_COMPARISON_COLUMNS = {
    "trials_by_phase": (STUDY_DESIGN_COLUMNS, "pct_of_total"),
    "top_conditions": (("condition_name", None), None),
    "interventions_completion_rate": (("intervention_type", None), "completion_rate"),
    "trials_by_country": (("country", None), "pct_of_trials"),
    "study_duration": (STUDY_DESIGN_COLUMNS, "avg_duration_months"),
}


class Releases:
    """A folder of named releases, one commit each. The latest is current, and all stay readable."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._commits = CommitTable(spark, path, "query_name string")

    def names(self) -> list[str]:
        """Return the names of the published releases, oldest first."""
        return self._commits.last_note().get("releases", [])

    def publish(self, name: str, raw: DataFrame) -> None:
        """Write the five results from a single parse of `raw`. No-op if the release exists."""
        published = self.names()
        if name in published:
            return
        with scratch_scope(self._spark), self._commits.publishing(len(published)) as (
            pending_dir,
            metadata,
        ):
            parsed = materialize_fields(raw, ANALYTICS_FIELDS)
            for query_name, query in ANALYTICS.items():
                query(parsed).write.parquet((pending_dir / query_name).path)
                if self._spark.read.parquet((pending_dir / query_name).path).isEmpty():
                    logger.warning("%s has no rows in release %s", query_name, name)
            metadata["releases"] = [*published, name]

    def read(self, query_name: str, release: str | None = None) -> DataFrame:
        """Read one query's result from a release, defaulting to the current one."""
        names = self.names()
        if not names or release not in (None, *names):
            raise LookupError(f"There is no such release; there are {names}")
        commit = len(names) - 1 if release is None else names.index(release)
        return self._spark.read.parquet(
            (self._commits.commit_folder(commit) / query_name).path
        )

    def compare(self, old_release: str, new_release: str) -> DataFrame:
        """Return each group's count and measure in both releases, with nulls where it is absent."""
        sides = {"old": old_release, "new": new_release}
        groups = (
            self._groups(query_name, release).withColumn("side", lit(side))
            for side, release in sides.items()
            for query_name in ANALYTICS
        )
        pivoted_metrics = (
            F.max(when(col("side") == side, col(metric))).alias(f"{side}_{metric}")
            for metric in ("count", "value")
            for side in sides
        )
        unioned = reduce(DataFrame.unionByName, groups)
        return unioned.groupBy("query_name", "group_name", "phase").agg(
            *pivoted_metrics
        )

    def _groups(self, query_name: str, release: str) -> DataFrame:
        def column_or_null(column: str | None, data_type: str) -> Column:
            return (col(column) if column else lit(None)).cast(data_type)

        (group_column, phase_column), measure_column = _COMPARISON_COLUMNS[query_name]
        return self.read(query_name, release).select(
            lit(query_name).alias("query_name"),
            col(group_column).alias("group_name"),
            column_or_null(phase_column, "string").alias("phase"),
            col("trial_count").alias("count"),
            column_or_null(measure_column, "double").alias("value"),
        )
