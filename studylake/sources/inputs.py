"""Input tables of a data directory, each stored as a `<name>.parquet` file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from studylake.sources import schemas
from studylake.sources.filesystem import Folder

# Process a backlog in several micro-batches, so that a crash does not lose all progress.
FILES_PER_BATCH = 10_000


class MissingTable(FileNotFoundError):
    """Raised when a job references a table that does not exist."""


@dataclass(frozen=True)
class InputTable:
    """An input table with its declared schema."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table's current contents from `data_dir` as a batch DataFrame."""
        return self.read_path(spark, self.path(data_dir))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table from `path`, dropping partition columns that are not in the schema."""
        if not Folder(spark, path).exists():
            raise MissingTable(f"There is no {self.name} table at {path}")
        return spark.read.schema(self.schema).parquet(path).select(*self._columns())

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Read the table from `data_dir` as a stream that picks up files as they arrive."""
        path = self.path(data_dir)
        if Folder(spark, path).is_file():
            # The streaming file source requires a directory or glob, not a plain file path.
            parent, name = path.rsplit("/", 1)
            path = f"{parent}/{{{name}}}"
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.option("recursiveFileLookup", True).parquet(path)

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()


RAW_STUDIES = InputTable("raw_studies", schemas.RAW_STUDIES)
INGEST_RUNS = InputTable("ingest_runs", schemas.INGEST_RUNS)
API_PAGES = InputTable("api_pages", schemas.API_PAGES)
STUDY_FEED = InputTable("study_feed", schemas.STUDY_FEED)
KNOWN_VALUES = InputTable("known_values", schemas.KNOWN_VALUES)
