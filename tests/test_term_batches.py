"""Tests for peak memory usage during term extraction on a batch of synthetic texts."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tonewatch.functions import term_batches

COPIES = 2000
TEXTS = pa.array(["good book " * 500, None, "", "a bad book"] * COPIES)


def measure_peak_memory(func, *args):
    """Return the result of `func` and its peak traced memory in bytes, including NumPy arrays."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_term_weighting_peak_memory_is_below_input_size():
    vocabulary = pa.table({"term": ["book", "bad book"], "idf": [3.0, 4.0]})
    term_batches.weigh_terms(TEXTS[:0], vocabulary, 2)
    (positions, term_ids, weights), peak_bytes = measure_peak_memory(
        term_batches.weigh_terms, TEXTS, vocabulary, 2
    )
    assert positions.tolist() == [
        4 * n + offset for n in range(COPIES) for offset in (0, 3, 3)
    ]
    assert term_ids.tolist() == [0, 0, 1] * COPIES
    assert weights == pytest.approx(np.tile([1, 0.6, 0.8], COPIES))
    assert peak_bytes < TEXTS.nbytes


def test_term_counting_peak_memory_is_below_input_size():
    assert term_batches.count_terms(TEXTS[1:3], 2).num_rows == 0
    counts, peak_bytes = measure_peak_memory(term_batches.count_terms, TEXTS, 2)
    counts_per_copy = [
        ("bad", 1, 1),
        ("bad book", 1, 1),
        ("book", 501, 2),
        ("book good", 499, 1),
    ]
    counts_per_copy += [("good", 500, 1), ("good book", 500, 1)]
    expected = [
        (term, term_freq * COPIES, doc_freq * COPIES)
        for term, term_freq, doc_freq in counts_per_copy
    ]
    assert sorted(zip(*counts.to_pydict().values())) == expected
    assert peak_bytes < TEXTS.nbytes
