"""Materialize all fields of every version as Parquet columns, for frequently queried stores."""

from pyspark.sql import DataFrame, SparkSession

from studylake.ingest.store import RawStore
from studylake.operators.skew import filter_new_ids
from studylake.sources import schemas
from studylake.sources.tables import CommitTable, empty_frame
from studylake.staging.fields import FIELD_PATHS, with_fields


class FieldTable:
    """A copy of the raw table with `raw_json` replaced by its parsed fields.

    JSON parsing dominates the cost of a report. Jobs that only need parsed fields can read this
    table instead of the raw table and benefit from column pruning.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = _parse(empty_frame(spark, schemas.RAW_STUDIES)).schema
        self._table = CommitTable(spark, path, schema)

    def update(self, raw_df: DataFrame) -> DataFrame:
        """Parse and append the rows of `raw_df` with new IDs, then return the full table."""
        self._add(raw_df, self._table.last_note())
        return self._table.read()

    def follow(self, store: RawStore) -> DataFrame:
        """Incrementally load the commits added to `store` since the last call.

        Return the parsed rows currently in the store, excluding archived rows.
        """
        start = self._table.last_note().get("next_commit")
        end = store.next_commit()
        if start != end:
            incremental_df = (
                store.read() if start is None else store.read_commits(range(start, end))
            )
            self._add(incremental_df, {"next_commit": end})
        fields_df = self._table.read()
        return (
            fields_df.join(store.read_archive(), "id", "left_anti")
            if store.moves()
            else fields_df
        )

    def _add(self, raw_df: DataFrame, metadata: dict) -> None:
        commit_id = self._table.next_commit()
        new_df = filter_new_ids(raw_df, self._table.read()) if commit_id else raw_df
        if not new_df.isEmpty():
            self._table.append(_parse(new_df), commit_id, metadata)


def _parse(raw_df: DataFrame) -> DataFrame:
    return with_fields(raw_df, *FIELD_PATHS).drop("raw_json")
