"""On-demand field extraction from study JSON documents."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from studylake.functions.dates import month_diff, parse_day
from studylake.functions.json_text import (
    PathConflict,
    parse_object,
    schema_for,
    value_at,
)
from studylake.functions.numbers import to_count
from studylake.sources.scratch import materialize

# JSON path of each registry field under `protocolSection`. Paths with `[]` produce arrays with
# one entry per element, so fields from the same source array are aligned by index.
_PROTOCOL_PATHS = {
    "payload_key": "identificationModule.nctId",
    "brief_title": "identificationModule.briefTitle",
    "official_title": "identificationModule.officialTitle",
    "study_type": "designModule.studyType",
    "overall_status": "statusModule.overallStatus",
    "phase": "designModule.phases[0]",
    "enrollment_count": "designModule.enrollmentInfo.count",
    "enrollment_text": "designModule.enrollmentInfo.count",
    "start_date": "statusModule.startDateStruct.date",
    "completion_date": "statusModule.primaryCompletionDateStruct.date",
    "sponsor_name": "sponsorCollaboratorsModule.leadSponsor.name",
    "sponsor_class": "sponsorCollaboratorsModule.leadSponsor.class",
    "brief_summary": "descriptionModule.briefSummary",
    "conditions": "conditionsModule.conditions[]",
    "intervention_types": "armsInterventionsModule.interventions[].type",
    "intervention_names": "armsInterventionsModule.interventions[].name",
    "facilities": "contactsLocationsModule.locations[].facility",
    "cities": "contactsLocationsModule.locations[].city",
    "states": "contactsLocationsModule.locations[].state",
    "countries": "contactsLocationsModule.locations[].country",
    "latitudes": "contactsLocationsModule.locations[].geoPoint.lat",
    "longitudes": "contactsLocationsModule.locations[].geoPoint.lon",
}
FIELD_PATHS = {
    name: f"protocolSection.{path}" for name, path in _PROTOCOL_PATHS.items()
}
FIELD_PATHS["has_results"] = "hasResults"

CORE_FIELDS = (
    "brief_title",
    "official_title",
    "study_type",
    "overall_status",
    "phase",
    "enrollment_count",
    "start_date",
    "completion_date",
    "sponsor_name",
    "sponsor_class",
    "brief_summary",
)
DATE_FIELDS = ("start_date", "completion_date")


def with_fields(
    df: DataFrame,
    *field_names: str,
    text: str = "raw_json",
    readable: str | None = None,
) -> DataFrame:
    """Add the given fields from the JSON column `text`, parsing only those fields in one pass.

    Fields already in `df` are left unchanged, so callers can accept either raw versions or the
    output of `materialize_fields`. Values are extracted as strings, except `enrollment_count`.
    `readable` names an optional boolean column indicating whether the input is a JSON object.
    """
    paths = {name: FIELD_PATHS[name] for name in field_names if name not in df.columns}
    if not paths:
        return df
    exprs = {name: value_at("_document", path) for name, path in paths.items()}
    if "enrollment_count" in exprs:
        exprs["enrollment_count"] = to_count(exprs["enrollment_count"])
    if readable:
        exprs[readable] = col("_document").isNotNull()
    parsed_df = df.withColumn(
        "_document", parse_object(col(text), schema_for(paths.values()))
    )
    return parsed_df.select(
        *df.columns, *(expr.alias(name) for name, expr in exprs.items())
    )


def materialize_fields(
    versions_df: DataFrame, fields: Iterable[str], keep: Iterable[str] = ()
) -> DataFrame:
    """Materialize the given fields so that downstream jobs do not reparse the documents."""
    fields = list(dict.fromkeys(fields))
    if set(fields) <= set(versions_df.columns):
        return versions_df
    return materialize(
        with_fields(versions_df, *fields).select(*keep, *fields), "fields"
    )


def with_dates(df: DataFrame) -> DataFrame:
    """Add `start_day`, `completion_day` and `duration_months`, with nulls for invalid dates."""
    dates_df = with_fields(df, *DATE_FIELDS).withColumns(
        {
            "start_day": parse_day(col("start_date")),
            "completion_day": parse_day(col("completion_date")),
        }
    )
    return dates_df.withColumn(
        "duration_months", month_diff(col("start_day"), col("completion_day"))
    )


def extract_paths(versions_df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Return each version's `id` and one text column per named, root-relative JSON path.

    Objects and arrays are returned as compact JSON. All paths are parsed in one pass, unless one
    path is nested inside a value that another path selects in full.
    """
    parsed_df, exprs = versions_df.select("id", "raw_json"), {}
    for index, group in enumerate(_group_compatible_paths(paths)):
        document_col = f"_document_{index}"
        parsed_df = parsed_df.withColumn(
            document_col, parse_object(col("raw_json"), schema_for(group.values()))
        )
        exprs |= {name: value_at(document_col, path) for name, path in group.items()}
    return parsed_df.select("id", *(exprs[name].alias(name) for name in paths))


def _group_compatible_paths(paths: Mapping[str, str]) -> list[dict[str, str]]:
    groups: list[dict[str, str]] = []
    for name, path in paths.items():
        for group in groups:
            try:
                schema_for([*group.values(), path])
            except PathConflict:
                continue
            group[name] = path
            break
        else:
            groups.append({name: path})
    return groups
