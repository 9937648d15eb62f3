"""A sparse factorization machine over binary features (Rendle, "Factorization machines", 2010).

A row's logit is the sum of a bias, a weight per feature, and the inner product of the latent
factors of each feature pair. The inner products model pairwise feature interactions.

Training processes rows in batches so that temporary arrays do not grow with the row count. Each
step still accumulates over all rows in order, so the batch size does not affect the result.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from studylake.llm.arrays import Ragged
from studylake.llm.optimizer import Adam

NUM_FACTORS = 4
# Likelihood-ratio threshold at which a feature's association with the label is significant.
MIN_EVIDENCE = 12.0

_TRAINING_STEPS = 150
_REFINEMENT_STEPS = 50
_LEARNING_RATE = 0.2
_DROPOUT = 0.25
_WEIGHT_DECAY = 0.1
_FACTOR_DECAY = 0.5
# Low enough that a feature seen in a single misclassified row can become nonzero.
_L1_PENALTY = 0.06
# Factors at this scale do not affect predictions, but reveal which interactions would.
_EPSILON = 1e-6
# Also activate features whose gradient reaches this fraction of their L1 penalty, to save refits.
_NEAR_THRESHOLD_RATIO = 0.5
_VALUES_PER_BATCH = 2**20
_BATCH_VALUES = 2**18


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters for the sorted `features`; all other features have zero parameters.

    `factors` has shape (n_factors, n_features).
    """

    bias: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: Ragged) -> np.ndarray:
        """Predict the probability of label 1 for each row, ignoring duplicate features."""
        return self._forward([self.numbered(rows).distinct()], len(rows))[0]

    def numbered(self, rows: Ragged) -> Ragged:
        """Encode each row's features as indices into `features`, dropping unknown ones."""
        chunks = np.array_split(rows.values, len(rows.values) // _VALUES_PER_BATCH + 1)
        known = rows.keep(
            np.concatenate([np.isin(c, self.features, kind="table") for c in chunks])
        )
        return Ragged(np.searchsorted(self.features, known.values), known.offsets)

    def gradients(
        self, batches: Iterable[Ragged], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of the summed logistic loss for the bias, weights and factors."""
        linear_terms = self._alone()
        errors = np.zeros(len(labels))
        weight_grad = np.zeros_like(self.weights)
        factor_grad = np.zeros_like(self.factors)
        for row_slice, batch in _iter_batch_slices(batches):
            probs, factor_sums = self._forward_batch(batch, linear_terms)
            errors[row_slice] = probs - labels[row_slice]
            for grad, scale in zip((weight_grad, *factor_grad), (1, *factor_sums)):
                np.add.at(
                    grad,
                    batch.values,
                    np.repeat(errors[row_slice] * scale, batch.sizes),
                )
        return [
            errors.sum(keepdims=True),
            weight_grad,
            factor_grad - weight_grad * self.factors,
        ]

    def _forward(
        self, batches: Iterable[Ragged], n_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return probabilities and per-row factor sums, whose squares cover all feature pairs."""
        linear_terms = self._alone()
        probs = np.zeros(n_rows)
        factor_sums = np.zeros((len(self.factors), n_rows))
        for row_slice, batch in _iter_batch_slices(batches):
            probs[row_slice], factor_sums[:, row_slice] = self._forward_batch(
                batch, linear_terms
            )
        return probs, factor_sums

    def _forward_batch(
        self, batch: Ragged, linear_terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        factor_sums = [batch.sum(factor[batch.values]) for factor in self.factors]
        logits = (
            self.bias
            + batch.sum(linear_terms[batch.values])
            + sum(s * s for s in factor_sums) / 2
        )
        return 1 / (1 + np.exp(-logits.clip(-35, 35))), np.reshape(
            factor_sums, (len(factor_sums), len(batch))
        )

    def _alone(self) -> np.ndarray:
        """Return each feature's weight minus the self-interaction included in the squared sums."""
        return self.weights - np.square(self.factors).sum(axis=0) / 2


def fit_factorization_machine(
    rows: Ragged,
    labels: np.ndarray,
    n_factors: int = NUM_FACTORS,
    min_evidence: float = MIN_EVIDENCE,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit a model to rows of distinct features and 0/1 labels. With no rows, it predicts 1/3.

    Every feature has a weight and latent factors. The weaker the evidence for its main effect or
    interactions, the more strongly they are regularized. Below `min_evidence` an L1 penalty also
    applies, so that the thousands of uninformative features in a long row add no noise.

    The L1 penalty keeps a feature at zero until its gradient exceeds the penalty. Training thus
    updates only an active set, and rechecks the other features after each fit until none qualify.
    """
    rng = np.random.default_rng(seed)
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1.5)
    features, row_counts = np.unique(rows.values, return_counts=True)
    batches = [
        Ragged(np.searchsorted(features, batch.values).astype(np.int32), batch.offsets)
        for batch in rows.batches(_BATCH_VALUES)
    ]
    evidence = _label_evidence(
        row_counts, _sum_by_feature(batches, labels == 1, len(features)), base_rate
    )

    def init_model(feature_ids: np.ndarray, init_std: float) -> FactorizationMachine:
        bias = np.array([np.log(base_rate / (1 - base_rate))])
        factors = rng.normal(0, init_std, (n_factors, len(feature_ids)))
        return FactorizationMachine(
            bias, feature_ids, np.zeros(len(feature_ids)), factors
        )

    probs, factor_sums = init_model(features, _EPSILON)._forward(batches, len(rows))
    model = None
    is_active = np.zeros(len(features), bool)
    while True:
        max_grads, score_stats = _score_features(
            batches, len(features), labels, probs, factor_sums
        )
        evidence = np.maximum(evidence, score_stats)
        l1_penalty = (
            _L1_PENALTY * np.sqrt(row_counts) * np.maximum(min_evidence - evidence, 0)
        )
        meets_threshold = (1 - _DROPOUT) * max_grads >= l1_penalty
        if model is None:
            # Fit the most significant features first, as they explain away most other gradients.
            is_active |= l1_penalty == 0
        elif is_active[meets_threshold].all():
            return model
        else:
            is_active |= (
                1 - _DROPOUT
            ) * max_grads >= _NEAR_THRESHOLD_RATIO * l1_penalty
        l2_scale = (row_counts[is_active] + 2) / np.maximum(
            evidence[is_active] - min_evidence / 2, 1
        )
        prev_model = model
        model = init_model(features[is_active], 0.05)
        if prev_model is not None:
            indices = np.searchsorted(model.features, prev_model.features)
            model.factors[:, l1_penalty[is_active] > 0] = 0
            model.bias[:], model.weights[indices] = prev_model.bias, prev_model.weights
            model.factors[:, indices] = prev_model.factors
        active_batches = _select_features(batches, is_active)
        n_steps = _TRAINING_STEPS if prev_model is None else _REFINEMENT_STEPS
        _run_gradient_descent(
            model, active_batches, labels, l2_scale, l1_penalty[is_active], n_steps, rng
        )
        probs, factor_sums = model._forward(active_batches, len(rows))
        del active_batches


def _select_features(batches: list[Ragged], mask: np.ndarray) -> list[Ragged]:
    """Filter the batches to the features selected by `mask`, reindexing them from zero."""
    new_indices = np.cumsum(mask, dtype=np.int32) - 1
    filtered = (batch.keep(mask[batch.values]) for batch in batches)
    return [Ragged(new_indices[batch.values], batch.offsets) for batch in filtered]


def _iter_batch_slices(batches: Iterable[Ragged]) -> Iterator[tuple[slice, Ragged]]:
    """Yield (row slice, batch) pairs, with values cast to `np.intp` for fast indexing."""
    start = 0
    for batch in batches:
        values = batch.values.astype(np.intp, copy=False)
        yield slice(start, start + len(batch)), Ragged(values, batch.offsets)
        start += len(batch)


def _sum_by_feature(
    batches: list[Ragged], row_values: np.ndarray, n_features: int
) -> np.ndarray:
    """For each feature, sum `row_values` over the rows that contain it."""
    totals = np.zeros(n_features)
    for row_slice, batch in _iter_batch_slices(batches):
        np.add.at(
            totals,
            batch.values,
            np.repeat(row_values[row_slice].astype(float), batch.sizes),
        )
    return totals


def _run_gradient_descent(
    model: FactorizationMachine,
    batches: list[Ragged],
    labels: np.ndarray,
    l2_scale: np.ndarray,
    l1_penalty: np.ndarray,
    n_steps: int,
    rng: np.random.Generator,
) -> None:
    """Train the model in place, using feature dropout to prevent co-adaptation."""
    optimizer = Adam([model.bias, model.weights, model.factors])
    for step in range(n_steps):
        dropout_batches = (
            batch.keep(rng.random(len(batch.values)) >= _DROPOUT) for batch in batches
        )
        bias_grad, weight_grad, factor_grad = model.gradients(dropout_batches, labels)
        weight_grad = weight_grad + _WEIGHT_DECAY * l2_scale * model.weights
        factor_grad = factor_grad + _FACTOR_DECAY * l2_scale * model.factors
        learning_rate = _LEARNING_RATE * (1 - step / n_steps)
        optimizer.step([bias_grad, weight_grad, factor_grad], learning_rate)
        optimizer.shrink([0, l1_penalty, l1_penalty], learning_rate)


def _score_features(
    batches: list[Ragged],
    n_features: int,
    labels: np.ndarray,
    probs: np.ndarray,
    factor_sums: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's maximum absolute loss gradient at zero and maximum score statistic.

    The score statistic detects features that explain errors only through interactions.
    """
    errors = probs - labels

    def sum_rows(row_values: np.ndarray) -> np.ndarray:
        return _sum_by_feature(batches, row_values, n_features)

    max_grads = np.zeros(n_features)
    score_stats = np.zeros(n_features)
    for scale in (1, *factor_sums):
        abs_grad = np.abs(sum_rows(errors * scale))
        # Use the larger of the observed and expected variance so one outlier is not significant.
        observed = sum_rows((errors * scale) ** 2)
        expected = sum_rows(probs * (1 - probs) * scale**2)
        variance = np.maximum(observed, expected) + np.finfo(float).tiny
        max_grads = np.maximum(max_grads, abs_grad)
        score_stats = np.maximum(score_stats, abs_grad**2 / variance)
    return max_grads, score_stats


def _label_evidence(
    row_counts: np.ndarray, positives: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute the likelihood-ratio (G-test) statistic of each feature's labels vs. `base_rate`."""
    cells = (
        (positives, row_counts * base_rate),
        (row_counts - positives, row_counts * (1 - base_rate)),
    )
    return 2 * sum(
        observed * np.log(observed.clip(1) / expected) for observed, expected in cells
    )
