"""Find the positions in a corpus whose hash also occurs at another position.

Positions are shuffled by hash and counted, with skew handling for hot keys. When a hash already
meets the frequency threshold within a shard, one flagged position is sent to the hash's bucket and
the rest are partitioned by shard instead. A bucket flushes a hash's positions as soon as their
count reaches the global threshold.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from riskframe.llm.arrays import run_start_mask
from riskframe.llm.parcels import Records, batch_tables, stacked
from riskframe.llm.shards import Shard, ShardedTexts, hash_to_bucket, build_replies

_PLACES_AT_ONCE = 1 << 21


class HashedPositions(NamedTuple):
    """Hashed positions in a shard, identified by ascending, caller-defined ``numbers``.

    The upper 32 bits of ``hashes`` select a bucket. Only ``checks`` is shuffled there to compare
    contents: use the lower 32 bits if false positives are acceptable, otherwise a second hash.
    """

    numbers: np.ndarray
    hashes: np.ndarray
    checks: np.ndarray


def find_duplicate_positions(
    texts: ShardedTexts,
    find: Callable[[Shard], HashedPositions],
    replies: DataFrame | None = None,
    frequent: int = 2,
    frequent_in_shard: int = 2,
) -> DataFrame:
    """Run an exchange that replies to each position from ``find`` whose hash is not unique.

    The reply is 1 if the hash occurs at least ``frequent`` times overall or ``frequent_in_shard``
    times in any one shard, and 0 otherwise. All positions with the same hash get the same reply,
    and some receive it twice.
    """
    send_fn = partial(_emit_hash_records, find, frequent_in_shard)
    return texts.exchange(send_fn, partial(_count_duplicate_hashes, frequent), replies)


def _emit_hash_records(
    find: Callable[[Shard], HashedPositions], enough: int, shard: Shard, n_buckets: int
) -> Iterator[Records]:
    local_positions, hashes, checksums = find(shard)
    order, is_first, counts = _sum_weights_by_key(
        hashes, np.ones(len(hashes), np.int32)
    )
    is_known_frequent = np.zeros(len(hashes), bool)
    is_known_frequent[order[counts >= enough]] = True
    buckets = hash_to_bucket(hashes, n_buckets)
    buckets[order[(counts >= enough) & ~is_first]] = shard.number
    yield [buckets, is_known_frequent, checksums, shard.places(local_positions)]


def _count_duplicate_hashes(
    frequent: int, tables: Iterator[Records]
) -> Iterator[Records]:
    carryover = []
    for batch in batch_tables(tables, _PLACES_AT_ONCE):
        is_known_frequent, keys, positions = stacked(
            [*carryover, *(table[1:] for table in batch)]
        )
        order, is_first, counts = _sum_weights_by_key(
            keys, np.where(is_known_frequent, frequent, 1)
        )
        is_frequent = counts >= frequent
        yield build_replies(positions[order[is_frequent]], is_frequent[is_frequent])
        keep_mask = ~is_frequent | is_first
        carryover = [
            [
                is_frequent[keep_mask],
                keys[order[keep_mask]],
                positions[order[keep_mask]],
            ]
        ]
    is_rare_duplicate = ~is_frequent & (counts > 1)
    yield build_replies(
        positions[order[is_rare_duplicate]], is_frequent[is_rare_duplicate]
    )


def _sum_weights_by_key(
    keys: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the argsort of ``keys`` and, in that order, a run-start mask and each key's total."""
    order = np.argsort(keys)
    is_first = run_start_mask(keys[order])
    totals = np.add.reduceat(weights[order], np.flatnonzero(is_first))
    return order, is_first, totals[np.cumsum(is_first) - 1]
