"""Raw table storage: one row per distinct document. Rows are immutable but can be archived."""

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from studylake.operators.sequences import ROW_BITS
from studylake.operators.skew import broadcast_if_small
from studylake.sources import schemas
from studylake.sources.inputs import RAW_STUDIES, MissingTable
from studylake.sources.scratch import materialize
from studylake.sources.tables import CommitTable, empty_frame

_MIN_ROWS_PER_TASK = 1_000
_MAX_ROWS_PER_TASK = 500_000
_SMALL_LOAD_ROWS = 50_000
# Subdirectories of an archive commit. Streaming readers skip them, as their rows were already read.
_KEPT, _ARCHIVED = "_move/kept", "_move/archived"


class RawStore:
    """A raw table at `path`, written in atomic commits and partitioned by ingestion date.

    `base` is the path of an existing raw table to build on. Its rows count as part of the store
    but are neither copied nor modified, so a large dataset can be reused at no cost.

    Writes use optimistic concurrency: two writers that start from the same state race for the same
    commit. The slower one raises FileExistsError without storing anything and is safe to retry.

    Each commit's metadata records the ID high-water mark and the archive history, so a load only
    needs to read the latest commit's metadata.
    """

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        self.spark = spark
        # Derived tables are stored with the raw table, under paths that its readers ignore.
        self.field_table = f"{path}/_derived/fields"
        self.failure_report = f"{path}/_derived/failures"
        self._base = base
        schema = f"{schemas.RAW_STUDIES}, ingest_date date"
        self._table = CommitTable(
            spark, path, schema, ["ingest_date"], look_up_by="nct_id"
        )

    def create(self) -> "RawStore":
        """Create the table with the six raw columns if it does not already exist."""
        self._table.create()
        return self

    def read(self, ingest_date: date | None = None) -> DataFrame:
        """Read the current snapshot's raw columns, pruning partitions to `ingest_date` if given."""
        df = self.read_partitioned()
        if ingest_date is not None:
            df = df.filter(col("ingest_date") == ingest_date)
        return df.select(*schemas.RAW_COLUMNS)

    def read_partitioned(self) -> DataFrame:
        """Read the six raw columns plus the `ingest_date` partition column."""
        if self._base is None and not self._table.folder.exists():
            raise MissingTable(
                f"There is no raw table at {self._table.folder.path}; ingest first"
            )
        for move in self.moves()[-1:]:
            retained_df = self._table.read_files(
                self._table.commit_folder(move["commit"]) / _KEPT
            )
            return retained_df.unionByName(
                self._table.read(range(move["commit"] + 1, self.next_commit()))
            )
        df = self._table.read()
        if self._base is None:
            return df
        return _with_ingest_date(
            RAW_STUDIES.read_path(self.spark, self._base)
        ).unionByName(df)

    def read_archive(self) -> DataFrame:
        """Read all archived rows."""
        folders = (
            self._table.commit_folder(move["commit"]) / _ARCHIVED
            for move in self.moves()
        )
        dfs = (
            self._table.read_files(folder).select(*schemas.RAW_COLUMNS)
            for folder in folders
        )
        return reduce(
            DataFrame.unionByName, dfs, empty_frame(self.spark, schemas.RAW_STUDIES)
        )

    def read_known(self) -> DataFrame:
        """Read both active and archived rows, covering every hash and ID already in use."""
        return (
            self.read().unionByName(self.read_archive())
            if self.moves()
            else self.read()
        )

    def moves(self) -> list[dict]:
        """Return each archive operation's `commit`, `moved_at`, `row_count` and custom details."""
        return self._table.last_note().get("moves", [])

    def read_commits(self, commits: Sequence[int] | None = None) -> DataFrame:
        """Read the rows added by `commits` (all commits by default), excluding `base` rows."""
        return self._table.read(commits).select(*schemas.RAW_COLUMNS)

    def next_commit(self) -> int:
        """Return the next commit number. Call this before reading the state a write depends on."""
        return self._table.next_commit()

    def append(
        self, df: DataFrame, row_count: int, order_by: Sequence[str], commit: int
    ) -> None:
        """Assign IDs to the `row_count` documents that were missing before `commit` and write them.

        `df` must have distinct hashes and every raw column except `id`. New IDs are greater than
        any previously stored and increase in `order_by` order. They are not consecutive, so each
        task can number its own partition without knowing the sizes of the others.
        """
        last_id = self._last_id()
        num_partitions = self._writers_for(row_count)
        output_df = _with_ingest_date(
            df.repartitionByRange(num_partitions, *order_by)
            .sortWithinPartitions(*order_by)
            .withColumn("id", lit(last_id + 1) + monotonically_increasing_id())
        )
        if num_partitions > 1 and row_count <= _SMALL_LOAD_ROWS:
            # Opening files dominates small loads, and late-arriving rows can put many dates (one
            # file each) in a single range partition.
            output_df = output_df.repartition(num_partitions, "ingest_date")
        self._write(
            output_df, commit, last_id + ((num_partitions - 1) << ROW_BITS) + row_count
        )

    def copy_rows(self, df: DataFrame) -> list[int]:
        """Insert complete raw rows unchanged, skipping existing hashes, and return the new commits.

        Raises ValueError without writing anything if an ID already belongs to a different
        document in the store.
        """
        commit = self.next_commit()
        existing_df = self.read_known()
        id_hashes_df = existing_df.select("id", col("content_hash").alias("held"))
        if (
            not df.join(id_hashes_df, "id")
            .filter(col("held") != col("content_hash"))
            .isEmpty()
        ):
            raise ValueError("The store has given some of these ids to other documents")
        missing_df = _with_ingest_date(
            df.join(existing_df, "content_hash", "left_anti")
        )
        [max_id] = missing_df.agg(F.max("id")).first()
        if max_id is None:
            return []
        # Rebalancing splits a skewed date across many tasks and writes a small one as one file.
        rebalanced_df = missing_df.hint("rebalance", "ingest_date")
        self._write(rebalanced_df, commit, max(self._last_id(), max_id))
        return [commit]

    def archive(
        self, selector: Callable[[DataFrame], DataFrame], details: Mapping[str, str]
    ) -> int:
        """Archive the stored rows whose `id` is returned by `selector` and return the row count.

        The archived rows, retained rows and archive history entry are committed atomically. Files
        from earlier commits and from `base` are no longer read afterwards, but are not deleted.
        """
        commit = self.next_commit()
        current_df = self.read_partitioned()
        archive_ids_df = materialize(selector(current_df).select("id"), "leaving")
        if not (row_count := archive_ids_df.count()):
            return 0
        archive_ids_df = broadcast_if_small(archive_ids_df)
        move = {
            "commit": commit,
            "moved_at": datetime.now(UTC).isoformat(),
            "row_count": row_count,
        }
        with self._table.publishing(commit) as (staging_dir, metadata):
            for subdir, join_type in ((_ARCHIVED, "left_semi"), (_KEPT, "left_anti")):
                output_df = current_df.join(archive_ids_df, "id", join_type).hint(
                    "rebalance", "ingest_date"
                )
                self._table.write_files(output_df, staging_dir / subdir)
            metadata.update(
                self._note(self._last_id(), [*self.moves(), {**details, **move}])
            )
        return row_count

    def _writers_for(self, row_count: int) -> int:
        """Return a write task count that bounds file size and uses all cores on medium loads."""
        cores = self.spark.sparkContext.defaultParallelism
        usable_cores = min(row_count // _MIN_ROWS_PER_TASK, cores)
        return max(row_count // _MAX_ROWS_PER_TASK + 1, usable_cores)

    def _last_id(self) -> int:
        metadata = self._table.last_note()
        if metadata and metadata["base"] == str(self._base):
            return metadata["last_id"]
        return self.read_known().agg(F.max("id")).first()[0] or 0

    def _note(self, last_id: int, moves: list[dict]) -> dict:
        return {"last_id": last_id, "base": str(self._base), "moves": moves}

    def _write(self, df: DataFrame, commit: int, last_id: int) -> None:
        self._table.append(df, commit, self._note(last_id, self.moves()))


def summarize_daily_partitions(store: RawStore) -> DataFrame:
    """Return the row count, study count, ID range and JSON size in bytes of each date partition."""
    return (
        store.read_partitioned()
        .groupBy("ingest_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("nct_id").alias("study_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.sum(octet_length("raw_json")).alias("json_bytes"),
        )
    )


def _with_ingest_date(df: DataFrame) -> DataFrame:
    return df.withColumn("ingest_date", col("ingested_at").cast("date"))
