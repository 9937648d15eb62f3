"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are its words and their byte prefixes, which cover inflections and compounds unseen
in training. Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters
lowercased. Features are binary (term presence), so a long text does not dilute a short insult.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from studylake.llm.arrays import Ragged, mix64, sizes_to_offsets
from studylake.llm.factorization import (
    NUM_FACTORS,
    FactorizationMachine,
    fit_factorization_machine,
)
from studylake.llm.sampling import bounded_sample
from studylake.llm.tasks import Columns, select_id_and_text, map_texts
from studylake.llm.texts import ALPHANUMERIC, Texts, hash_spans
from studylake.sources.scratch import materialize

MAX_TRAINING_ROWS = 30_000
MAX_TRAINING_BYTES = 48 * 2**20
HASH_BITS = 24
STEM_BYTES = (5, 7)
THRESHOLD = 0.5


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    n_factors: int = NUM_FACTORS,
) -> FactorizationMachine:
    """Train on at most `max_rows` labelled documents with at most `max_bytes` of text.

    `labels` has columns `doc_id` and `toxic` (0 or 1). Null labels and labels with no matching
    document are ignored. A document with multiple labels gets the maximum. Duplicate texts count
    once.
    """
    sampled_labels = materialize(
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows),
        "labels",
    )
    examples = (
        select_id_and_text(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
    )

    def featurize(batch: pa.RecordBatch) -> Columns:
        terms = _extract_terms(Texts.from_arrow(batch["text"])).distinct()
        return {
            "draw": batch["draw"],
            "toxic": batch["toxic"],
            "terms": terms.to_arrow(),
        }

    sample = bounded_sample(examples, max_rows, max_bytes)
    features, targets = _collect_training_data(
        map_texts(sample, featurize, "draw double, toxic int, terms array<int>")
    )
    # Arrow's pool would otherwise retain the freed table's memory, unavailable for training.
    pa.default_memory_pool().release_unused()
    return fit_factorization_machine(features, targets, n_factors)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return each document's toxicity probability as `score`. Null text is treated as empty."""

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], "score": _score_batch(model, batch)}

    return map_texts(
        select_id_and_text(docs), predict_batch, "doc_id long, score double"
    )


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter `docs` to rows scoring below `threshold`, keeping all columns. Does not shuffle."""

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        non_toxic = batch.filter(_score_batch(model, batch) < threshold)
        return dict(zip(non_toxic.column_names, non_toxic.columns))

    return map_texts(docs, filter_batch, docs.schema.toDDL())


def _collect_training_data(sample: DataFrame) -> tuple[Ragged, np.ndarray]:
    """Collect a bounded sample's terms and labels, sorted by `draw` and copied only once."""
    table = sample.toArrow()
    order = np.argsort(table["draw"].to_numpy())
    terms = table["terms"].to_numpy()[order]
    values = np.concatenate([np.zeros(0, np.int32), *terms])
    return (
        Ragged(values, sizes_to_offsets([len(row) for row in terms])),
        table["toxic"].to_numpy()[order],
    )


def _score_batch(model: FactorizationMachine, batch: pa.RecordBatch) -> np.ndarray:
    return model.probabilities(_extract_terms(Texts.from_arrow(batch["text"])))


def _extract_terms(texts: Texts) -> Ragged:
    """Hash each word and its stems, falling back to the whole word if it is too short to stem."""
    data, (starts, lengths) = texts.data.lower(), texts.spans(ALPHANUMERIC)
    terms = np.tile(
        hash_spans(data, starts.values, lengths)[:, None], 1 + len(STEM_BYTES)
    )
    for column, size in enumerate(STEM_BYTES, start=1):
        long_words = np.flatnonzero(lengths > size)
        stems = hash_spans(
            data, starts.values[long_words], np.full_like(long_words, size)
        )
        terms[long_words, column] = mix64(stems)
    feature_ids = (terms.ravel() >> np.uint64(64 - HASH_BITS)).astype(np.int32)
    return Ragged(feature_ids, starts.offsets * terms.shape[1])
