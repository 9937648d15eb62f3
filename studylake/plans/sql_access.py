"""Named and ad-hoc queries over the raw table and the staging views."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from importlib.resources.abc import Traversable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from studylake.analytics.core import ANALYTICS
from studylake.sources.scratch import materialize
from studylake.staging.relations import register_views


class SqlFileError(RuntimeError):
    """A SQL file could not be read or run. The message begins with its path."""


def run_query(
    raw: DataFrame, query: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Register the views, then run `query` as a named analytics query or else as Spark SQL.

    `parameters` are bound to the `:name` markers, never interpolated into the SQL string.
    """
    register_views(raw)
    if query in ANALYTICS:
        return ANALYTICS[query](raw)
    return raw.sparkSession.sql(query, args=dict(parameters or {}))


def run_files(
    raw: DataFrame,
    query_file: Traversable,
    view_folder: Traversable | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register the views, run the `.sql` files in `view_folder` in name order, then `query_file`.

    Each file holds one statement; for view files, a `CREATE OR REPLACE TEMPORARY VIEW`. The result
    is materialized eagerly, so that runtime failures also raise a `SqlFileError` naming the file.
    """
    register_views(raw)
    entries = view_folder.iterdir() if view_folder else ()
    for file in sorted(entries, key=lambda entry: entry.name):
        if file.is_file() and file.name.endswith(".sql"):
            with _open_sql_file(file) as statement:
                raw.sparkSession.sql(statement)
    with _open_sql_file(query_file) as statement:
        return _materialize_result(
            raw.sparkSession.sql(statement, args=dict(parameters or {}))
        )


@contextmanager
def _open_sql_file(file: Traversable) -> Iterator[str]:
    try:
        yield file.read_text(encoding="utf-8-sig")
    except (OSError, UnicodeError, PySparkException, Py4JJavaError) as error:
        raise SqlFileError(f"{file}: {error}") from error


def _materialize_result(result: DataFrame) -> DataFrame:
    """Materialize a result, preserving its row order and arbitrary column names."""
    renamed = result.toDF(*(f"column_{index}" for index in range(len(result.columns))))
    materialized = materialize(
        renamed.withColumn("place", monotonically_increasing_id()), "answer"
    )
    return materialized.orderBy("place").drop("place").toDF(*result.columns)
