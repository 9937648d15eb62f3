"""Language identification with a small byte-level convolutional network.

The network embeds the bytes of a fixed-length window, then applies convolution filters of several
widths, max pooling and a softmax layer (based on Kim, "Convolutional neural networks for sentence
classification", 2014). Each text is split into consecutive windows, and its probabilities are the
length-weighted mean of the window probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from studylake.llm.arrays import Ragged, sizes_to_offsets, concat_ranges
from studylake.llm.optimizer import Adam
from studylake.llm.sampling import bounded_sample
from studylake.llm.tasks import Columns, select_id_and_text, map_texts
from studylake.llm.texts import Texts

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 8_000
MAX_TRAINING_BYTES = 2**24
TRAINING_STEPS = 800

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_LETTER = r"\p{L}"
_PADDING = 256
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WINDOWS_PER_BATCH = 48
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class ByteNetwork:
    """The network weights. Narrow filters are right-padded with zeros to the maximum width."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return probabilities of shape (n_texts, n_languages), with zeros for empty texts."""
        byte_ids = _encode_bytes(texts)
        n_windows = -(-texts.sizes // WINDOW_BYTES)
        starts = np.repeat(
            texts.offsets[:-1], n_windows
        ) + WINDOW_BYTES * concat_ranges(0, n_windows)
        ends = np.repeat(texts.offsets[1:], n_windows)
        window_probs = np.empty((len(starts), len(self.languages)))
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            _, feature_maps = self._convolve(
                _extract_windows(byte_ids, starts[batch], ends[batch])
            )
            window_probs[batch] = self._classify(feature_maps.max(axis=0))[1]
        window_probs *= np.minimum(ends - starts, WINDOW_BYTES)[:, None]
        return (
            Ragged(starts, sizes_to_offsets(n_windows)).sum(window_probs)
            / np.maximum(texts.sizes, 1)[:, None]
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters."""
        return [
            self.embeddings,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each of the `parameters`."""
        patches, feature_maps = self._convolve(windows)
        max_idx = feature_maps.argmax(axis=0)
        rows = np.arange(len(labels))[:, None]
        features, d_logits = self._classify(feature_maps.max(axis=0))
        d_logits[rows[:, 0], labels] -= 1
        d_logits /= len(labels)
        d_pooled = d_logits @ self.output.T * (features > 0)
        # Max pooling propagates the gradient only to the patch at each filter's argmax.
        d_filters = (
            np.einsum("wfp,wf->pf", patches[max_idx, rows], d_pooled) * _filter_mask()
        )
        d_inputs = (d_pooled[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        byte_ids = windows[
            rows[:, :, None], max_idx[:, :, None] + np.arange(_MAX_FILTER_WIDTH)
        ].ravel()
        d_embeddings = np.stack(
            [np.bincount(byte_ids, d, _PADDING + 1) for d in d_inputs.T], 1
        )
        return [
            d_embeddings,
            d_filters,
            d_pooled.sum(0),
            features.T @ d_logits,
            d_logits.sum(0),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and the feature maps, both indexed by (position, window)."""
        embedded = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        patches = np.ascontiguousarray(patches.swapaxes(0, 1))
        feature_maps = patches.reshape(-1, len(self.filters)) @ self.filters
        return patches, feature_maps.reshape(WINDOW_BYTES, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_language_network(
    examples: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ByteNetwork:
    """Train on a sample of the rows with a non-null `lang` and at least one letter in `text`.

    The sample is limited to `max_rows` rows and `max_bytes` of text, split evenly across
    languages. If no rows qualify, the returned network has no languages.
    """
    labeled = examples.select(
        col("lang").cast("string"), col("text").cast("string")
    ).filter(col("lang").isNotNull())
    sample = bounded_sample(labeled, max_rows, max_bytes, balance_by="lang")
    sample = sample.filter(col("text").rlike(_LETTER)).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("draw", "ascending")])
    classes = pc.value_counts(sample["lang"])
    rng = np.random.default_rng(seed)
    network = _init_network(tuple(classes.field("values").to_pylist()), rng)
    if len(classes) < 2:
        return network
    texts = Texts.from_arrow(sample["text"])
    class_sizes = classes.field("counts").to_numpy()
    byte_ids = _encode_bytes(texts)
    optimizer = Adam(network.parameters)
    for step in range(steps):
        labels = rng.integers(len(classes), size=_WINDOWS_PER_BATCH)
        rows = sizes_to_offsets(class_sizes)[labels] + rng.integers(class_sizes[labels])
        starts = rng.integers(texts.offsets[rows], texts.offsets[rows + 1])
        # Truncate some windows to mimic short texts and the final windows of long texts.
        lengths = rng.integers(WINDOW_BYTES // 8, 2 * WINDOW_BYTES, len(rows))
        windows = _extract_windows(
            byte_ids, starts, np.minimum(starts + lengths, texts.offsets[rows + 1])
        )
        optimizer.step(
            network.gradients(windows, labels), _LEARNING_RATE * (1 - step / steps)
        )
    return network


def identify_language(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Predict each document's most likely language (`lang_pred`) and its probability (`score`).

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the
    network has no languages. Ties go to the language that sorts first.
    """
    labels = np.array([*network.languages, UNDETERMINED], object)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        label_idx = np.full(len(batch), -1)
        scores = np.zeros(len(batch))
        if network.languages:
            has_letter = pc.match_substring_regex(batch["text"], _LETTER).fill_null(
                False
            )
            probs = network.probabilities(
                Texts.from_arrow(batch["text"].filter(has_letter))
            )
            rows = pc.indices_nonzero(has_letter).to_numpy()
            label_idx[rows], scores[rows] = probs.argmax(axis=1), probs.max(
                axis=1
            ).clip(0, 1)
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": labels[label_idx],
            "score": scores,
        }

    return map_texts(
        select_id_and_text(docs),
        predict_batch,
        "doc_id long, lang_pred string, score double",
    )


def _encode_bytes(texts: Texts) -> np.ndarray:
    return np.frombuffer(texts.data.lower(), np.uint8)


def _extract_windows(
    byte_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract a padded window at each start, including the extra bytes its last patches need."""
    positions = starts[:, None] + np.arange(WINDOW_BYTES + _MAX_FILTER_WIDTH - 1)
    windows = byte_ids.take(positions, mode="clip").astype(np.intp)
    windows[positions >= ends[:, None]] = _PADDING
    return windows


def _filter_mask() -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    return (
        np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE
    )


def _init_network(languages: tuple[str, ...], rng: np.random.Generator) -> ByteNetwork:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    mask = _filter_mask()
    return ByteNetwork(
        languages,
        embeddings=sample_normal(0.5, _PADDING + 1, EMBEDDING_SIZE),
        filters=sample_normal(0.2, *mask.shape) * mask,
        filter_bias=np.zeros(mask.shape[1], np.float32),
        output=sample_normal(0.1, mask.shape[1], len(languages)),
        output_bias=np.zeros(len(languages), np.float32),
    )
