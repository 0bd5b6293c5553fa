"""Rows are routed through a tree as packed bits, in chunks that fit the CPU cache."""

import tracemalloc

import numpy as np
import pytest

from riskframe.models.routing import BitRouter


@pytest.mark.parametrize("row_count, depth", [(1, 0), (1, 10), (13, 3), (200_003, 8)])
def test_routes_every_row_correctly_with_bounded_memory(row_count, depth):
    rng = np.random.default_rng(1)
    outcomes = rng.random((9, row_count)) < 0.4
    levels = [rng.integers(9, size=2**level) for level in range(depth)]
    expected = np.zeros(row_count, int)
    for splits in levels:
        expected += outcomes[splits[expected], np.arange(row_count)] * len(splits)

    router = BitRouter(np.packbits(outcomes, axis=1), row_count, depth)
    tracemalloc.start()
    paths = router.paths(levels)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(paths, expected)
    assert peak_bytes < 100_000 + 8 * row_count
    assert np.array_equal(router.paths(levels[:2]), expected % 4)
