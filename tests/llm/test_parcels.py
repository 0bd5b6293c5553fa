"""Test that shuffle routing preserves records and bucket counts do not depend on batching."""

from collections import Counter

import numpy as np
import pyarrow as pa

from riskframe.llm import repeats
from riskframe.llm.parcels import ShuffleRoute, stacked, deserialize_records


def test_routing_preserves_values_and_order_for_all_column_types():
    rng = np.random.default_rng(0)
    sorted_ints = np.sort(rng.integers(-(2**63), 2**63 - 1, 500))
    unsorted_columns = [
        rng.integers(0, 2**64 - 1, 500, np.uint64),
        rng.random(500) < 0.5,
    ]
    matrix = rng.integers(0, 2, (500, 6), np.uint8)
    columns = [rng.integers(0, 9, 500), sorted_ints, *unsorted_columns, matrix]
    routed_rows = pa.Table.from_batches(
        ShuffleRoute(9, 3).post(0, [columns])
    ).to_pylist()
    assert [row["address"] for row in routed_rows] == list(range(9))
    for row in routed_rows:
        *numeric_columns, strings = deserialize_records(row["parcel"])
        for received, sent in zip(
            [*numeric_columns, strings.decoded()], columns, strict=True
        ):
            assert np.array_equal(received, sent[columns[0] == row["address"]])


def test_destinations_per_sender_do_not_exceed_fan_out():
    (batch,) = ShuffleRoute(100_000, 50, fan_out=64).post(7, [[np.arange(100_000)]])
    assert len(batch) <= 64


def test_batched_counting_is_consistent_for_all_occurrences_of_a_hash(monkeypatch):
    monkeypatch.setattr(repeats, "_PLACES_AT_ONCE", 50)
    hashes = np.random.default_rng(0).zipf(1.3, 2000)
    batches = [
        [
            np.zeros_like(positions),
            np.zeros(len(positions), bool),
            hashes[positions],
            positions,
        ]
        for positions in np.split(np.arange(2000), 100)
    ]
    _, positions, is_frequent = stacked(
        repeats._count_duplicate_hashes(10, iter(batches))
    )
    counts = Counter(hashes)
    expected = {
        (position, counts[h] >= 10)
        for position, h in enumerate(hashes)
        if counts[h] > 1
    }
    assert set(zip(positions.tolist(), is_frequent.tolist())) == expected
