"""Definitions and view registration for the four staging relations.

The relations include every stored version, not just the latest, and take `nct_id` from the payload.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, count, count_distinct, inline, lit

from studylake.functions.numbers import fail_on_invalid_cast, to_count, to_double
from studylake.staging.fields import CORE_FIELDS, with_fields

RAW_VIEW = "raw_studies"

# These columns are cast strictly: a non-numeric value fails any job that reads it.
_NUMERIC_COLUMNS = {
    "enrollment_count": to_count,
    "latitude": to_double,
    "longitude": to_double,
}


@dataclass(frozen=True)
class Relation:
    """A staging relation, defined by a mapping from output columns to document fields."""

    name: str
    fields: Mapping[str, str]
    per_element: bool
    lineage: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """All output column names, in order."""
        return ["nct_id", *self.fields, *self.lineage]

    def rows(
        self, versions_df: DataFrame, *columns: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Build the relation from `versions_df`, appending the passthrough columns in `keep`.

        Catalyst does not prune nested JSON schemas, so pass `columns` to parse only what is needed.
        """
        columns = columns or self.columns
        selected_fields = {
            column: field for column, field in self.fields.items() if column in columns
        }
        if self.per_element and not selected_fields:
            selected_fields = dict([next(iter(self.fields.items()))])
        key = ["payload_key"] if "nct_id" in columns else []
        exprs = [col(field).alias(column) for column, field in selected_fields.items()]
        if self.per_element:
            exprs = [inline(arrays_zip(*exprs))]
        lineage = [column for column in self.lineage if column in columns]
        flat_df = with_fields(versions_df, *key, *selected_fields.values()).select(
            *key, *exprs, *lineage, *keep
        )
        return flat_df.select(*map(_cast_column, columns), *keep)


STUDIES = Relation(
    "stg_studies",
    {**{name: name for name in CORE_FIELDS}, "enrollment_count": "enrollment_text"},
    per_element=False,
    lineage=("source", "ingested_at"),
)
CONDITIONS = Relation(
    "stg_conditions", {"condition_name": "conditions"}, per_element=True
)
INTERVENTIONS = Relation(
    "stg_interventions",
    {
        "intervention_type": "intervention_types",
        "intervention_name": "intervention_names",
    },
    per_element=True,
)
LOCATIONS = Relation(
    "stg_locations",
    {
        "facility": "facilities",
        "city": "cities",
        "state": "states",
        "country": "countries",
        "latitude": "latitudes",
        "longitude": "longitudes",
    },
    per_element=True,
)
CHILD_RELATIONS = (CONDITIONS, INTERVENTIONS, LOCATIONS)
RELATIONS = (STUDIES, *CHILD_RELATIONS)
STAGED_FIELDS = (
    "payload_key",
    *(field for relation in RELATIONS for field in relation.fields.values()),
)


def register_views(raw: DataFrame, fields: DataFrame | None = None) -> list[str]:
    """Create or replace `raw_studies` and the four staging temp views, and return their names.

    No data is copied. The staging views read from `fields`, a pre-parsed copy of `raw`, if given.
    Views use the file listing from when their table was read, so re-register them after an append.
    """
    versions_df = raw if fields is None else fields
    views = {
        RAW_VIEW: raw,
        **{relation.name: relation.rows(versions_df) for relation in RELATIONS},
    }
    for name, view_df in views.items():
        view_df.createOrReplaceTempView(name)
    return list(views)


def describe_views(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Return the column names, row count and distinct study count of each registered view."""

    def describe_view(name: str) -> DataFrame:
        view_df = spark.table(name)
        return view_df.select(
            lit(name).alias("relation_name"),
            lit(view_df.columns).alias("column_names"),
            count("*").alias("row_count"),
            count_distinct("nct_id").alias("study_count"),
        )

    return reduce(DataFrame.unionByName, map(describe_view, names))


def _cast_column(column: str) -> Column:
    if column == "nct_id":
        return col("payload_key").alias(column)
    value = col(column)
    if column in _NUMERIC_COLUMNS:
        return fail_on_invalid_cast(
            value, _NUMERIC_COLUMNS[column](value), column
        ).alias(column)
    return value
