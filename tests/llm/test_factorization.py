"""Test memory usage and batching of factorization machine training on random features."""

import tracemalloc

import numpy as np

from studylake.llm import factorization
from studylake.llm.arrays import Ragged, sizes_to_offsets
from studylake.llm.factorization import fit_factorization_machine


def make_ragged(rows):
    return Ragged(
        np.concatenate(rows).astype(np.int32),
        sizes_to_offsets([len(row) for row in rows]),
    )


def test_peak_memory_is_under_four_times_input_size_with_all_features_active():
    rng = np.random.default_rng(0)
    labels = np.arange(2500) % 2
    rows = make_ragged(
        [rng.permutation(2000)[:1000] + 2000 * label for label in labels]
    )
    tracemalloc.start()
    try:
        model = fit_factorization_machine(rows, labels)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(model.features) == 4000
    assert np.array_equal(model.probabilities(rows) >= 0.5, labels)
    assert peak_bytes < 4 * rows.values.nbytes


def test_batch_size_does_not_affect_parameters(monkeypatch):
    rng = np.random.default_rng(0)
    sizes = [0, 0, 150, *range(40), 0, 200, 0]
    rows = [rng.permutation(200)[:size] for size in sizes]
    labels = np.array([int((row < 4).any()) for row in rows])
    single_batch_model = fit_factorization_machine(make_ragged(rows), labels)
    monkeypatch.setattr(factorization, "_BATCH_VALUES", 64)
    multi_batch_model = fit_factorization_machine(make_ragged(rows), labels)
    assert single_batch_model.weights.any() and single_batch_model.factors.any()
    np.testing.assert_equal(vars(multi_batch_model), vars(single_batch_model))
