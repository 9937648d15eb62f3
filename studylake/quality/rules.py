"""Validation rules that every stored version should satisfy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count_if, explode, when

from studylake.functions.text import normalize_ascii_case
from studylake.operators.lists import length
from studylake.operators.skew import broadcast_if_small
from studylake.sources import schemas
from studylake.sources.tables import CommitTable
from studylake.staging.fields import DATE_FIELDS, with_dates, with_fields
from studylake.staging.relations import CHILD_RELATIONS

# Enrollment above this limit is most likely a data entry error.
MAX_ENROLLMENT = 100_000
CODED_FIELDS = ("phase", "overall_status")


def with_rule_violations(raw_df: DataFrame, known_values: DataFrame) -> DataFrame:
    """Add `rule_names`, an array of the rules that each version violates."""
    fields = (
        "payload_key",
        "study_type",
        "enrollment_count",
        *CODED_FIELDS,
        *DATE_FIELDS,
    )
    versions = with_dates(with_fields(raw_df, *fields))
    known_values = broadcast_if_small(known_values)
    for field in CODED_FIELDS:
        codes = known_values.filter(col("field_name") == field)
        codes = codes.select(col("known_value").alias(f"known_{field}"))
        versions = versions.join(codes, col(field) == col(f"known_{field}"), "left")

    def is_unknown(field: str) -> Column:
        return col(field).isNotNull() & col(f"known_{field}").isNull()

    rules = {
        "missing_nct_id": col("payload_key").isNull(),
        "missing_study_type": col("study_type").isNull(),
        "missing_status": col("overall_status").isNull(),
        "enrollment_over_limit": col("enrollment_count") > MAX_ENROLLMENT,
        "date_order": col("start_day") >= col("completion_day"),
        "unknown_phase": is_unknown("phase"),
        "unknown_status": is_unknown("overall_status"),
    }
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return versions.select(
        *raw_df.columns, array_compact(violations).alias("rule_names")
    )


class Screening:
    """A copy of the raw table, partitioned into `verdict=clean` and `verdict=quarantined`."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{schemas.RAW_STUDIES}, rule_names array<string>, verdict string"
        self._table = CommitTable(spark, path, schema, partition_by=["verdict"])

    def run(self, raw_df: DataFrame, known_values: DataFrame) -> "Screening":
        """Validate all versions and commit both partitions together, in one shuffle-free pass."""
        verdict = when(length("rule_names") == 0, "clean").otherwise("quarantined")
        validated = with_rule_violations(raw_df, known_values).withColumn(
            "verdict", verdict
        )
        self._table.write(validated, self._table.next_commit())
        return self

    def clean(self) -> DataFrame:
        """Return the versions that passed every rule in the last run."""
        return self._part("clean").drop("rule_names")

    def quarantined(self) -> DataFrame:
        """Return one row per version that failed validation, with its `rule_names`."""
        return self._part("quarantined")

    def violations(self) -> DataFrame:
        """Return one row per quarantined version and violated rule."""
        return self.quarantined().select(
            "id", explode("rule_names").alias("rule_name"), "nct_id"
        )

    def _part(self, verdict: str) -> DataFrame:
        return self._table.read_last().filter(col("verdict") == verdict).drop("verdict")


def orphan_child_rows(raw_df: DataFrame) -> DataFrame:
    """Count child rows with no parent in `stg_studies`, per child relation and source.

    Any version that produces a child row also produces a study row with the same key. A child is
    therefore orphaned exactly when that key is null, so summing array lengths avoids a join.
    """
    arrays = {
        relation.name: next(iter(relation.fields.values()))
        for relation in CHILD_RELATIONS
    }
    child_counts = with_fields(raw_df, "payload_key", *arrays.values()).select(
        "source",
        col("payload_key").isNull().alias("keyless"),
        *(length(field).alias(name) for name, field in arrays.items()),
    )
    return (
        child_counts.unpivot(
            ["source", "keyless"], list(arrays), "relation_name", "rows"
        )
        .filter(col("rows") > 0)
        .groupBy("relation_name", "source")
        .agg(
            F.sum("rows").alias("child_rows"),
            F.sum(when(col("keyless"), col("rows")).otherwise(0)).alias("orphan_rows"),
            count_if("keyless").alias("orphan_versions"),
        )
    )


def key_mismatches(raw_df: DataFrame) -> DataFrame:
    """Find and classify mismatches between the stored (lookup) and payload (analytics) keys."""
    stored_key = col("nct_id")
    payload_key = col("payload_key")
    mismatch_kind = (
        when(payload_key.isNull(), "missing")
        .when(
            normalize_ascii_case(payload_key) == normalize_ascii_case(stored_key),
            "spelling",
        )
        .otherwise("different")
    )
    return (
        with_fields(raw_df, "payload_key")
        .filter(~payload_key.eqNullSafe(stored_key))
        .select(
            "id", "source", stored_key, payload_key, mismatch_kind.alias("mismatch")
        )
    )
