"""Helpers for running vectorized code on size-bounded Arrow batches inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studylake.llm.arrays import is_run_start, sizes_to_offsets
from studylake.sources.filesystem import Folder
from studylake.sources.scratch import application_folder

Columns = dict[str, Any]

# Target text size per batch. Temporary arrays need a few dozen times as much memory.
BATCH_BYTES = 2**20
# Per-row overhead added to the text size, so that empty texts also count towards the batch limit.
ROW_BYTES = 16

_shipped_app_ids: set[str] = set()


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that the operators expect."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each Arrow record batch, producing zero or more output batches."""
    arrow_schema = _prepare(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield from _table(columns, arrow_schema).to_batches()

    return df.mapInArrow(process_batches, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to evenly sized batches whose `text` exceeds `batch_bytes` by under one row."""

    def process_slices(batch: pa.RecordBatch) -> Iterator[Columns]:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        offsets = sizes_to_offsets(sizes)
        n_slices = -(-offsets[-1] // batch_bytes)
        starts = np.flatnonzero(
            is_run_start(offsets[:-1] * n_slices // offsets[-1])
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            yield func(batch.slice(start, end - start))

    return map_batches(df, process_slices, schema)


def map_groups(
    df: DataFrame,
    key: str | list[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Group by `key` and apply `func`. The caller must choose a key that bounds the group size."""
    arrow_schema = _prepare(df.sparkSession, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: _table(func(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str | list[str],
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by `key` and apply `func`. Either side of a group may be empty."""
    arrow_schema = _prepare(left.sparkSession, schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        tables = [
            _table(columns, arrow_schema) for columns in func(left_group, right_group)
        ]
        return pa.concat_tables(tables) if tables else arrow_schema.empty_table()

    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_cogroup, schema)
    )


def _table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.table(columns, schema=schema)


def _prepare(spark: SparkSession, schema: str) -> pa.Schema:
    _ship_package(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so that executors can import it without installing it."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, source in _iter_source_files(
            resources.files("studylake"), "studylake"
        ):
            archive.writestr(path, source)
    folder = Folder(spark, application_folder(spark))
    name = f"studylake-{uuid.uuid4().hex}.zip"
    folder.add_file(name, buffer.getvalue())
    sc.addPyFile((folder / name).uri())
    _shipped_app_ids.add(sc.applicationId)


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
