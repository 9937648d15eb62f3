"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

A written table outlives any executor, cuts the lineage of loops, and lets each later step read
only the columns that it needs.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from studylake.sources.filesystem import Folder

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_application_folders: dict[tuple[str, str | None], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up when the enclosing `scratch_scope` or application exits."""
    return f"{_current_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once."""
    spark = df.sparkSession
    return _write_table(df, *Folder(spark, _current_folder(spark)).reserve(prefix))


def materialize_job(
    spark: SparkSession, job: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of a job and delete its intermediate scratch tables."""
    folder, cleanup = Folder(spark, _current_folder(spark)).reserve(prefix)
    with scratch_scope(spark):
        return _write_table(job(), folder, cleanup)


def release(table: DataFrame) -> None:
    """Delete a table returned by `materialize`. It must not be read afterwards."""
    _cleanup_callbacks.pop(table)()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Required for every micro-batch."""
    with Folder(spark, application_folder(spark)).temporary("scope") as folder:
        token = _scope_folder.set(folder.path)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def application_folder(spark: SparkSession) -> str:
    """Return the shared scratch directory, kept until application exit regardless of scope."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir and not _LOCAL_MASTER_PATTERN.fullmatch(context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    cache_key = (context.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        root = Folder(spark, checkpoint_dir or f"file:{tempfile.gettempdir()}")
        _application_folders[cache_key] = root.until_exit("studylake").path
    return _application_folders[cache_key]


def _current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or application_folder(spark)


def _write_table(
    df: DataFrame, folder: Folder, cleanup: Callable[[], None]
) -> DataFrame:
    spark = df.sparkSession
    # The written table makes the shuffle files redundant, so delete them without waiting for GC.
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(folder.path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    table = spark.read.schema(df.schema).parquet(folder.path)
    _cleanup_callbacks[table] = cleanup
    return table
