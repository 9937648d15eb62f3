"""Five-stage pipeline that turns a raw corpus into a training mix.

Each stage takes a Spark session, the previous stage's output, and the data directory containing the
labels and the benchmark. All stages except the last preserve the input columns.

Null or empty text is never flagged as duplicate or contaminated, is never redacted, and contributes
no words to the mix. The second stage keeps one row from each set of duplicates. Rows with duplicate
or null ids are evaluated independently on their own text. Empty input produces empty output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from studylake.llm.decontamination import drop_contaminated
from studylake.llm.inputs import BENCHMARK, DOCUMENTS, LABELS
from studylake.llm.jaccard import drop_near_duplicates
from studylake.llm.mixing import mix_sources
from studylake.llm.personal_data import redact_personal_data
from studylake.llm.queries import MIX_CONFIG
from studylake.llm.toxicity import drop_toxic, fit_toxicity_model
from studylake.sources.scratch import materialize_job, release

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop every document it flags."""
    return drop_toxic(docs, fit_toxicity_model(docs, LABELS.read(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each near-duplicate group (5-word shingle Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders without dropping any documents."""
    return _recompute_char_counts(redact_personal_data(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target word share, returning one row per document and `epoch`."""
    return _recompute_char_counts(mix_sources(docs, **MIX_CONFIG))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = source_docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        result = materialize_job(spark, partial(stage, spark, docs, sf_dir), name)
        if docs is not source_docs:
            release(docs)
        docs = result
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` after the text has been modified."""
    return docs.withColumn("n_chars", coalesce(length("text").cast("long"), "n_chars"))
