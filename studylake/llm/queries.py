"""Run the corpus operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from studylake.llm.decontamination import find_contamination
from studylake.llm.identifiers import KINDS
from studylake.llm.inputs import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS
from studylake.llm.jaccard import similarity_components
from studylake.llm.language import fit_language_network, identify_language
from studylake.llm.mixing import mixing_plan
from studylake.llm.ngram_scores import score_texts
from studylake.llm.personal_data import find_personal_data
from studylake.llm.repeats import remove_repeats
from studylake.llm.token_counts import count_tokens
from studylake.llm.toxicity import THRESHOLD, fit_toxicity_model, score_toxicity
from studylake.llm.vector_search import quantize, top_inner_products

# Source weights (assigned round-robin) and size limits for the whole mix and for each source.
MIX_CONFIG = {"weights": (3, 1, 2), "volume": 1.5, "max_epochs": 2}
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return similarity_components(
        DOCUMENTS.read(spark, data_dir), shingle_words=4, threshold=0.85
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _fold(5) == 0
    model = fit_toxicity_model(docs, LABELS.read(spark, data_dir).filter(~held_out))
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those detected by format."""
    detections = find_personal_data(DOCUMENTS.read(spark, data_dir))
    seed_spans = F.filter("spans", lambda span: ~span.learned)

    def count_seed_spans(kind: str) -> Column:
        return size(F.filter(seed_spans, lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return detections.select(
        "doc_id",
        *(count_seed_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contribution to the training mix, in words."""
    return mixing_plan(DOCUMENTS.read(spark, data_dir), **MIX_CONFIG).drop("key")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under a trigram model trained on four fifths of the corpus."""
    held_out = _fold(5) == 1
    scores = score_texts(DOCUMENTS.read(spark, data_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    overlap = find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment
    variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(DOCUMENTS.read(spark, data_dir), path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _fold(3) == 1
    predictions = identify_language(docs, fit_language_network(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100+ bytes and return per-document counts and a digest of what remains."""
    return remove_repeats(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten neighbours by inner product for every 100th embedding, excluding itself."""
    vectors = EMBEDDINGS.read(spark, data_dir).select(
        "vec_id", quantize(col("embedding"), 1024).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def _fold(n_folds: int) -> Column:
    """Assign each document an evaluation fold that is stable across runs and engines."""
    return crc32(col("doc_id").cast("string")) % n_folds
