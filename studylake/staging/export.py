"""Export the staging relations as plain Parquet, partitioned by ingestion year and month."""

import uuid
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_distinct, lit

from studylake.sources import schemas
from studylake.sources.filesystem import Folder
from studylake.sources.scratch import scratch_scope
from studylake.sources.tables import empty_frame
from studylake.staging.fields import materialize_fields
from studylake.staging.relations import RELATIONS, STAGED_FIELDS, STUDIES, Relation

PARTITION_COLUMNS = ("ingest_year", "ingest_month")

# Marker kept next to backed-up partitions until all of their replacements are published.
_SWAP_FOLDER = "_swapping"


def export_staging(raw_df: DataFrame, target: str, month: date | None = None) -> None:
    """Write one dataset per relation under `target`, for all months or only the given one.

    Only the exported month partitions are overwritten. Their previous files are moved to
    `<target>/_replaced`, outside the datasets, rather than deleted. Partitions are swapped one at
    a time, so an interrupted export must be rerun. Until then, `read_export` returns a complete
    copy of each partition, either the old one or the new one.
    """
    spark = raw_df.sparkSession
    if month is not None:
        month_start = lit(month.replace(day=1))
        raw_df = raw_df.filter(
            (col("ingested_at") >= month_start.cast("timestamp_ntz"))
            & (col("ingested_at") < add_months(month_start, 1).cast("timestamp_ntz"))
        )
    root = Folder(spark, target)
    backup_dir = (
        root / f"_replaced/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    with scratch_scope(spark), root.temporary("_pending") as pending_dir:
        # Parse once for all four writes. An append-only table is already clustered by time, so
        # each task writes to only a few partitions without a shuffle.
        keep = [*STUDIES.lineage, *PARTITION_COLUMNS]
        parsed_df = materialize_fields(
            _with_partition_columns(raw_df), STAGED_FIELDS, keep
        )
        for relation in RELATIONS:
            relation.rows(parsed_df, keep=PARTITION_COLUMNS).write.parquet(
                (pending_dir / relation.name).path, partitionBy=list(PARTITION_COLUMNS)
            )
        for relation in RELATIONS:
            _publish_months(
                pending_dir / relation.name,
                root / relation.name,
                backup_dir / relation.name,
            )


def read_export(spark: SparkSession, target: str, relation: Relation) -> DataFrame:
    """Read an exported relation, including its partition columns.

    A partition that was backed up but not yet replaced is read from its backup.
    """
    empty_df = _with_partition_columns(empty_frame(spark, schemas.RAW_STUDIES))
    schema = relation.rows(empty_df, keep=PARTITION_COLUMNS).schema
    dfs = [spark.read.schema(schema).parquet(f"{target}/{relation.name}")]
    for month, backup_dir in _find_pending_swaps(
        Folder(spark, target), relation.name
    ).items():
        path = (backup_dir / month).path
        dfs.append(
            spark.read.schema(schema).option("basePath", backup_dir.path).parquet(path)
        )
    return reduce(DataFrame.unionByName, dfs)


def summarize_export(spark: SparkSession, target: str) -> DataFrame:
    """Count rows and distinct studies per relation and month in the exported files."""
    key_dfs = (
        read_export(spark, target, relation).select(
            lit(relation.name).alias("relation_name"), *PARTITION_COLUMNS, "nct_id"
        )
        for relation in RELATIONS
    )
    return (
        reduce(DataFrame.unionByName, key_dfs)
        .groupBy("relation_name", *PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"), count_distinct("nct_id").alias("study_count")
        )
    )


def _with_partition_columns(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumns(
        {"ingest_year": F.year("ingested_at"), "ingest_month": F.month("ingested_at")}
    )


def _list_month_partitions(dataset_dir: Folder) -> list[str]:
    years = (name for name in dataset_dir.names() if name.startswith("ingest_year="))
    return [
        f"{year}/{month}" for year in years for month in (dataset_dir / year).names()
    ]


def _find_pending_swaps(root: Folder, relation_name: str) -> dict[str, Folder]:
    """Map each partition missing due to an incomplete swap to its latest backup directory."""
    published = set(_list_month_partitions(root / relation_name))
    backups = {}
    for export_id in sorted((root / "_replaced").names()):
        backup_dir = root / f"_replaced/{export_id}/{relation_name}"
        if any(entry.startswith(_SWAP_FOLDER) for entry in backup_dir.names()):
            backups |= {
                month: backup_dir
                for month in _list_month_partitions(backup_dir)
                if month not in published
            }
    return backups


def _publish_months(
    pending_dir: Folder, dataset_dir: Folder, backup_dir: Folder
) -> None:
    dataset_dir.create()
    months, (marker, remove_marker) = _list_month_partitions(
        pending_dir
    ), backup_dir.reserve(_SWAP_FOLDER)
    if set(months) & set(_list_month_partitions(dataset_dir)):
        marker.create()
    for month in months:
        year = month.partition("/")[0]
        partition_dir = dataset_dir / month
        (dataset_dir / year).create()
        if partition_dir.exists():
            (backup_dir / year).create()
            partition_dir.move_to(backup_dir / month)
        (pending_dir / month).move_to(partition_dir)
    remove_marker()
