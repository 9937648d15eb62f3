"""Parquet tables stored as a sequence of numbered commits.

Each commit is written to a hidden directory and then renamed to `commit=<number>`, so commits are
atomic and a retried job can detect which ones already succeeded. Like streaming checkpoints, this
requires a file system with atomic directory renames. Commits are never deleted; cleanup of
superseded commits is left to the storage retention policy.
"""

import io
import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studylake.sources.filesystem import Folder

# Compaction fan-in: the number of small commits per bundle, and of bundles per next-level bundle.
BUNDLE_SIZE = 16
# Skip compaction above this total input size, where per-directory read overhead is acceptable.
MAX_BUNDLE_BYTES = 2**31

_COMMIT_FOLDER = re.compile(r"commit=(\d+)")
_BUNDLE_FOLDER = re.compile(r"bundle=(\d+)-(\d+)")
_METADATA_FILE = "_note.json"


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that Catalyst can prune from joins and unions."""
    nulls = [
        lit(None).cast(field.dataType).alias(field.name) for field in _as_struct(schema)
    ]
    return spark.range(1).where(lit(False)).select(*nulls)


class CommitTable:
    """A directory of commits, read as an append log (all commits) or a snapshot (the latest).

    Files are sorted by `look_up_by` and have a Bloom filter on it to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        look_up_by: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = _as_struct(schema)
        self.partition_by = list(partition_by)
        self._look_up_by = look_up_by
        # Streaming and batch readers skip underscore-prefixed paths, so they see no duplicates.
        self._bundles = self.folder / "_bundles"

    def create(self) -> None:
        """Create the table if it does not exist, with its schema in a Parquet summary file."""
        file_schema = StructType(
            [field for field in self.schema if field.name not in self.partition_by]
        )
        buffer = io.BytesIO()
        pq.write_metadata(to_arrow_schema(file_schema), buffer)
        self.folder.add_file("_common_metadata", buffer.getvalue())

    def commits(self) -> list[int]:
        """Return the completed commit IDs in ascending order."""
        matches = map(_COMMIT_FOLDER.fullmatch, self.folder.names())
        return sorted(int(match[1]) for match in matches if match)

    def next_commit(self) -> int:
        """Return the next commit ID."""
        return max(self.commits(), default=-1) + 1

    def write(
        self, df: DataFrame, commit_id: int, metadata: Mapping | None = None
    ) -> None:
        """Commit `df` with optional metadata. Raise FileExistsError if the commit ID exists."""
        with self.publishing(commit_id) as (pending_dir, commit_metadata):
            self.write_files(df, pending_dir)
            commit_metadata.update(metadata or {})

    def append(
        self, df: DataFrame, commit_id: int, metadata: Mapping | None = None
    ) -> None:
        """Write a commit to the log, then run compaction if it is due."""
        self.write(df, commit_id, metadata)
        self.bundle(commit_id)

    @contextmanager
    def publishing(self, commit_id: int) -> Iterator[tuple[Folder, dict]]:
        """Yield a temporary directory and a metadata dict, and commit both on success."""
        with self.folder.temporary("_pending") as pending_dir:
            metadata: dict = {}
            yield pending_dir, metadata
            if metadata:
                pending_dir.add_file(_METADATA_FILE, json.dumps(metadata).encode())
            pending_dir.move_to(self.commit_folder(commit_id))

    def bundle(self, commit_id: int) -> None:
        """Compact each range of small commits ending at `commit_id` into a bundle directory.

        Reading n small commits then opens fewer than `BUNDLE_SIZE` directories per compaction
        level, with one level per digit of n in that base. Each row is copied once per level.
        """
        range_size = BUNDLE_SIZE
        while (commit_id + 1) % range_size == 0:
            first_id = commit_id + 1 - range_size
            commit_ids = [cid for cid in self.commits() if first_id <= cid <= commit_id]
            total_bytes = sum(
                folder.size() for group in self._locate(commit_ids) for folder in group
            )
            if total_bytes > MAX_BUNDLE_BYTES:
                return
            with self._bundles.temporary("_pending") as pending_dir, suppress(
                FileExistsError
            ):
                self.write_files(
                    self.read(commit_ids).hint("rebalance", *self.partition_by),
                    pending_dir,
                )
                pending_dir.move_to(self._bundles / f"bundle={first_id}-{commit_id}")
            range_size *= BUNDLE_SIZE

    def commit_folder(self, commit_id: int) -> Folder:
        """Return the directory for a commit."""
        return self.folder / f"commit={commit_id}"

    def last_note(self) -> dict:
        """Return the latest commit's metadata, or an empty dict if there is none."""
        for folder in map(self.commit_folder, self.commits()[-1:]):
            if (folder / _METADATA_FILE).exists():
                return json.loads(folder.read_file(_METADATA_FILE))
        return {}

    def write_files(self, df: DataFrame, folder: Folder) -> None:
        """Write `df` to a new directory using the table's partitioning and sort order."""
        df = df.select(*self.schema.fieldNames())
        options = {}
        if self._look_up_by:
            df = df.sortWithinPartitions(*self.partition_by, self._look_up_by)
            options[f"parquet.bloom.filter.enabled#{self._look_up_by}"] = "true"
            options["parquet.bloom.filter.adaptive.enabled"] = "true"
        df.write.options(**options).parquet(folder.path, partitionBy=self.partition_by)

    def read_files(self, folder: Folder) -> DataFrame:
        """Read a directory written by `write_files`."""
        return self._scan(folder, [folder], self.schema)

    def revise(
        self, commit_id: int, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform` to the latest snapshot and commit it. No-op if the commit exists."""
        commit_ids = self.commits()
        if commit_id in commit_ids:
            return
        if commit_ids and commit_id < commit_ids[-1]:
            raise ValueError(
                f"Commit {commit_id} comes too late: the table is at {commit_ids[-1]}"
            )
        self.write(transform(self.read(commit_ids[-1:])), commit_id)

    def read(self, commit_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given commits, defaulting to all commits completed at call time."""
        bundle_dirs, commit_dirs = self._locate(
            self.commits() if commit_ids is None else commit_ids
        )
        df = self._scan(self.folder, commit_dirs, self.schema)
        if bundle_dirs:
            df = df.unionByName(self._scan(self._bundles, bundle_dirs, self.schema))
        return df

    def read_last(self) -> DataFrame:
        """Read the latest commit, or return an empty DataFrame if there are no commits."""
        return self.read(self.commits()[-1:])

    def read_numbered(self, commit_ids: Sequence[int]) -> DataFrame:
        """Read the given commits, including each row's commit ID in a `commit` column."""
        schema = StructType(list(self.schema)).add("commit", "long")
        return self._scan(
            self.folder, list(map(self.commit_folder, commit_ids)), schema
        )

    def _locate(self, commit_ids: Sequence[int]) -> tuple[list[Folder], list[Folder]]:
        """Return the largest bundles within `commit_ids` and the remaining commit directories."""
        matches = map(
            _BUNDLE_FOLDER.fullmatch,
            self._bundles.names() if len(commit_ids) > 1 else [],
        )
        ranges = {
            match[0]: range(int(match[1]), int(match[2]) + 1)
            for match in matches
            if match
        }
        bundle_dirs, remaining_ids = [], set(commit_ids)
        for name in sorted(ranges, key=lambda name: len(ranges[name]), reverse=True):
            if all(commit_id in remaining_ids for commit_id in ranges[name]):
                bundle_dirs.append(self._bundles / name)
                remaining_ids.difference_update(ranges[name])
        return bundle_dirs, list(map(self.commit_folder, sorted(remaining_ids)))

    def _scan(
        self, base_dir: Folder, folders: Sequence[Folder], schema: StructType
    ) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", base_dir.path)
        return reader.parquet(*(folder.path for folder in folders)).select(
            *schema.fieldNames()
        )


class KeyedTable:
    """A merge-on-read table with one row per non-null key, updated by upserts.

    An upsert writes only the changed rows, so its cost scales with the change, not the table size.
    Every `rewrite_every`-th commit is a full snapshot, which limits how many commits a read must
    merge. Always open a given table with the same `rewrite_every`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        rewrite_every: int = 20,
    ):
        self.log = CommitTable(spark, path, schema)
        self.keys = list(keys)
        self.rewrite_every = rewrite_every

    def upsert(self, updates_df: DataFrame, commit_id: int) -> None:
        """Upsert `updates_df`, which must have at most one row per key. Idempotent per commit."""
        commit_ids = self.log.commits()
        if commit_id in commit_ids:
            return
        if commit_ids and len(commit_ids) % self.rewrite_every == 0:
            versioned_df = updates_df.withColumn("commit", lit(commit_id))
            updates_df = self._newest(self._current().unionByName(versioned_df))
        self.log.write(updates_df, commit_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current().drop("commit")

    def _current(self) -> DataFrame:
        """Return the latest row for each key, including its `commit` column."""
        commit_ids = self.log.commits()
        active_ids = commit_ids[
            max(len(commit_ids) - 1, 0) // self.rewrite_every * self.rewrite_every :
        ]
        snapshot_df = self.log.read_numbered(active_ids[:1])
        if len(active_ids) < 2:
            return snapshot_df
        updates_df = self.log.read_numbered(active_ids[1:])
        unchanged_df = snapshot_df.join(updates_df, self.keys, "left_anti").select(
            *snapshot_df.columns
        )
        return unchanged_df.unionByName(self._newest(updates_df))

    def _newest(self, df: DataFrame) -> DataFrame:
        # A key has at most one row per commit, so no window partition exceeds `rewrite_every` rows.
        row_num = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("commit"))
        )
        return (
            df.withColumn("_recency", row_num)
            .where(col("_recency") == 1)
            .drop("_recency")
        )


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
