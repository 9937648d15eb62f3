"""Reader for API responses landed as one file per page: `run-<id>/page-<number>.json`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    lit,
    regexp_extract,
    try_validate_utf8,
)

from studylake.sources.filesystem import Folder
from studylake.sources.inputs import MissingTable

# The source name that existing stores use for documents from the registry's public API.
DEFAULT_SOURCE = "clinicaltrials_api_v2"

_PAGE_PATH = r"/run-(\d+)/page-(\d+)\.json\z"


def read_page_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read page files as `api_pages` rows, using the modification time as `requested_at`.

    Other files are ignored. A failed request leaves no file, and the pagination stop conditions
    treat a missing page as an error.
    """
    if not Folder(spark, landing_dir).exists():
        raise MissingTable(f"There are no landed pages at {landing_dir}")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(landing_dir)
    )
    modified_at = convert_timezone(None, lit("UTC"), col("modificationTime"))
    return files.select(
        regexp_extract("path", _PAGE_PATH, 1).try_cast("bigint").alias("run_id"),
        regexp_extract("path", _PAGE_PATH, 2).try_cast("int").alias("page_no"),
        lit(None).cast("string").alias("page_token"),
        modified_at.alias("requested_at"),
        lit(None).cast("int").alias("elapsed_ms"),
        lit(200).alias("http_status"),
        try_validate_utf8(col("content").cast("string")).alias("body"),
    ).filter(col("run_id").isNotNull() & col("page_no").isNotNull())


def infer_runs(pages: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Derive `ingest_runs` rows for pages that have no run metadata.

    Each run has no limits and starts at its earliest request.
    """
    null_int = lit(None).cast("int")
    return pages.groupBy("run_id").agg(
        lit(source).alias("source"),
        F.min("requested_at").alias("started_at"),
        *(null_int.alias(name) for name in ("page_size", "max_studies", "max_pages")),
    )
