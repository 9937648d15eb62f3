"""Helpers for building small input tables and comparing results. All studies are synthetic."""

import hashlib
import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from studylake.sources import inputs
from studylake.sources.filesystem import Folder
from studylake.sql_definitions import definition

TABLES = (
    inputs.RAW_STUDIES,
    inputs.INGEST_RUNS,
    inputs.API_PAGES,
    inputs.STUDY_FEED,
    inputs.KNOWN_VALUES,
)
START = datetime(2025, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}
_FIELD_PATHS = {
    "key": ("identificationModule", "nctId"),
    "title": ("identificationModule", "briefTitle"),
    "official_title": ("identificationModule", "officialTitle"),
    "type": ("designModule", "studyType"),
    "phases": ("designModule", "phases"),
    "enrollment": ("designModule", "enrollmentInfo", "count"),
    "status": ("statusModule", "overallStatus"),
    "start": ("statusModule", "startDateStruct", "date"),
    "end": ("statusModule", "primaryCompletionDateStruct", "date"),
    "sponsor": ("sponsorCollaboratorsModule", "leadSponsor", "name"),
    "sponsor_class": ("sponsorCollaboratorsModule", "leadSponsor", "class"),
    "summary": ("descriptionModule", "briefSummary"),
    "conditions": ("conditionsModule", "conditions"),
    "interventions": ("armsInterventionsModule", "interventions"),
    "locations": ("contactsLocationsModule", "locations"),
}


def study(key=None, **fields) -> dict:
    """Build a study document containing only the key and the given fields."""
    section: dict = {}
    for name, value in {"key": key, **fields}.items():
        *parents, leaf = _FIELD_PATHS[name]
        node = section
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = value
    return {"protocolSection": section}


def site(latitude, longitude) -> dict:
    return {"geoPoint": {"lat": latitude, "lon": longitude}}


def timestamp_at(**offset) -> datetime:
    return START + timedelta(**offset)


def to_json_text(document) -> str | None:
    """Serialize a document to JSON, returning strings and None unchanged."""
    return (
        document
        if document is None or isinstance(document, str)
        else json.dumps(document)
    )


def compute_content_hash(document) -> str:
    canonical = json.dumps(document, sort_keys=True, separators=(",", ":"))
    return hashlib.sha256(canonical.encode("ascii")).hexdigest()


def make_raw_study_row(
    row_id, key, document, when=START, source="api", content_hash=None
) -> tuple:
    """Build a `raw_studies` row."""
    return (
        row_id,
        key,
        source,
        to_json_text(document),
        content_hash or compute_content_hash(document),
        when,
    )


def make_raw_study_rows(*documents) -> list[tuple]:
    """Build `raw_studies` rows keyed by each payload's NCT ID, with timestamps one day apart."""
    return [
        make_raw_study_row(
            n,
            document["protocolSection"]["identificationModule"]["nctId"] or "",
            document,
            timestamp_at(days=n),
        )
        for n, document in enumerate(documents, start=1)
    ]


def run(run_id, when=START, source="api", max_studies=None, max_pages=None) -> tuple:
    """Build an `ingest_runs` row."""
    return run_id, source, when, 100, max_studies, max_pages


def make_api_page_row(
    run_id, page_no, records=(), then=None, asked=None, status=200, when=START, **other
):
    """Build an `api_pages` row with request token `asked` and next-page token `then`."""
    body = other.get(
        "body", json.dumps({"studies": list(records), "nextPageToken": then})
    )
    return run_id, page_no, asked, when, other.get("elapsed_ms", 100), status, body


def make_study_feed_row(
    delivery_id, payload, key=None, source="upload", sent=None, received=None
) -> tuple:
    """Build a `study_feed` row. `received` defaults to `delivery_id` minutes after `START`."""
    return (
        delivery_id,
        key,
        source,
        to_json_text(payload),
        sent,
        received or timestamp_at(minutes=delivery_id),
    )


class DataFolder:
    """A test data directory with an initially empty Parquet dataset for each input table."""

    def __init__(self, path: Path):
        self.path = str(path)
        for table in TABLES:
            Path(table.path(self.path)).mkdir(parents=True)
            self.add(**{table.name: []})

    def add(self, **rows_by_table) -> str:
        """Append one Parquet file to each named table and return the data directory path."""
        for table in TABLES:
            if table.name in rows_by_table:
                columns = [column.split() for column in table.schema.split(",")]
                schema = pa.schema(
                    [(name, _ARROW_TYPES[dtype]) for name, dtype in columns]
                )
                records = [
                    dict(zip(schema.names, row)) for row in rows_by_table[table.name]
                ]
                table_dir = Path(table.path(self.path))
                part_file = (
                    table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
                )
                pq.write_table(pa.Table.from_pylist(records, schema), part_file)
        return self.path


def rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame as tuples in row order, optionally selecting only the given columns."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def to_multiset(records) -> Counter:
    """Count rows for order-independent comparison, rounding doubles to 12 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.12g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize, record)) for record in records)


def run_sql(statement: str, data_dir) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB statement on a data directory and return its schema (as Spark types) and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(table.path(data_dir))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(statement)
        spark_types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype)) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def run_sql_definition(name: str, data_dir, columns: str = "*") -> list[tuple]:
    """Run the named SQL definition in DuckDB and return its rows."""
    return run_sql(f"SELECT {columns} FROM ({definition(name)})", data_dir)[1]


def assert_matches_sql_definition(df, name: str, data_dir) -> None:
    schema, expected = run_sql(definition(name), data_dir)
    assert df.dtypes == schema
    assert to_multiset(rows(df)) == to_multiset(expected)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values: dict[str, str]):
    """Override Spark session configuration and restore it on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def crash_before_publishing(path_part: str):
    """Simulate a crash before publishing to a path containing `path_part`; the block must raise it."""
    original_move_to = Folder.move_to

    def move_or_crash(folder: Folder, target: Folder) -> None:
        if path_part in target.path:
            raise RuntimeError("simulated crash")
        original_move_to(folder, target)

    with patch.object(Folder, "move_to", move_or_crash):
        with pytest.raises(Exception, match="simulated crash"):
            yield
