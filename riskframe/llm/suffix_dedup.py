"""Remove byte strings that occur in an earlier document, using a distributed suffix merge sort.

The suffix array is sparse but misses no matches. Every window of ``min_match`` bytes has an
*anchor*: the start of its minimum-hash seed (a substring two fifths of the window's length).
Identical windows have their anchors at the same relative offset, so only suffixes that start at an
anchor need sorting, and only if their seed occurs more than once.

1. Tasks sort these suffixes into runs, front-code them, and shuffle them into buckets by seed. Each
   suffix is truncated after its last window and followed by its windows' bytes before the anchor.
2. Each bucket merges its runs with a loser tree, which also yields the longest common prefix (LCP)
   array.
3. Two suffixes share a window if their LCP and the matching bytes before them add up to
   ``min_match``. That window is removed from all but the earliest document.

A frequent seed would cause bucket skew. Its windows are instead sorted as separate suffixes and
partitioned by a hash of all their bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from riskframe.llm import arrays
from riskframe.llm.arrays import (
    SPANS_TYPE,
    Ranges,
    concat_ranges,
    run_start_indices,
    run_start_mask,
)
from riskframe.llm.corpus import NULL_ID_RANK
from riskframe.llm.hashing import sliding_uint64, prefix_hashes
from riskframe.llm.parcels import Records, stacked
from riskframe.llm.repeats import HashedPositions, find_duplicate_positions
from riskframe.llm.shards import Shard, ShardedTexts, hash_to_bucket, build_replies
from riskframe.llm.sorted_runs import as_byte_strings, merge_runs, common_prefix_lengths

# These sizes limit per-task memory use and do not affect results.
_SHARD_BYTES = 20 << 20
_MERGES_PER_SHARD = 2
_ANCHOR_BLOCK = 1 << 15
_RUN_SUFFIXES = 1 << 19
_FREQUENT_IN_SHARD = 64


@dataclass(frozen=True)
class _SortKeyLayout:
    """Sort key layout: the suffix, the preceding bytes reversed, and their unpadded lengths."""

    min_match: int

    @property
    def seed(self) -> int:
        return max(1, self.min_match * 2 // 5)

    @property
    def reach(self) -> int:
        """Maximum distance in bytes from the start of a window to its anchor."""
        return self.min_match - self.seed

    @property
    def width(self) -> int:
        return self.min_match + self.reach + 2


class _Suffixes(NamedTuple):
    """Suffix start offsets in a shard, and how far their windows extend before and after them."""

    at: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_Suffixes":
        return _Suffixes(*(column[indexer] for column in self))


def remove_earlier_strings(
    docs: DataFrame, min_match: int = 50, frequent_seed: int = 16_384
) -> DataFrame:
    """Remove every window of ``min_match`` bytes that also occurs in a document with a smaller id.

    Texts are compared exactly, as UTF-8 bytes. Matches may overlap, never cross document
    boundaries, and are detected on the original input. ``frequent_seed`` is the count threshold at
    which a seed's suffixes are distributed across all tasks; it does not affect the result.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal
    ``removed`` byte ranges, and the ``kept`` bytes, which may contain partial characters. Null text
    is treated as empty, and text shorter than ``min_match`` is unchanged. Rows with the same id are
    not deduplicated against each other, so duplicate rows get the same result. Null ids sort last.
    Very long texts are sorted in runs of bounded size. Other columns are ignored, and empty input
    returns no rows.
    """
    if not 2 <= min_match <= 255:
        raise ValueError("min_match must be between 2 and 255 bytes")
    layout = _SortKeyLayout(min_match)
    texts = ShardedTexts.of(docs, _SHARD_BYTES)
    duplicate_seeds = find_duplicate_positions(
        texts, partial(_hash_seeds, layout), None, frequent_seed, _FREQUENT_IN_SHARD
    )
    matches = texts.exchange(
        partial(_emit_sorted_runs, layout),
        partial(_merge_and_match, layout),
        replies=duplicate_seeds,
        buckets_per_shard=_MERGES_PER_SHARD,
        combine=_merge_intermediate_runs,
    )
    schema = (
        f"doc_id long, n_bytes long, n_removed long, removed {SPANS_TYPE}, kept binary"
    )
    return texts.results(_remove_duplicate_spans, schema, matches)


def _find_anchors(layout: _SortKeyLayout, shard: Shard) -> _Suffixes:
    """Return the suffixes that start at each window's minimizer (leftmost minimum-hash seed)."""
    uint64_view = sliding_uint64(shard.data)
    anchor_blocks = [np.empty((2, 0), np.int64)]
    n_windows = len(shard.data) - layout.min_match + 1
    for start in range(0, n_windows, _ANCHOR_BLOCK):
        end = min(start + _ANCHOR_BLOCK, n_windows) + layout.reach
        hashes = prefix_hashes(uint64_view, slice(start, end), layout.seed)
        minimizers = hashes << 16 | np.arange(end - start, dtype=np.uint64)
        span = 1
        while span <= layout.reach:
            step = min(span, layout.reach + 1 - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        changes = np.flatnonzero(run_start_mask(minimizers))
        anchor_blocks.append(
            (start + changes, start + (minimizers[changes] & 0xFFFF).astype(np.int64))
        )
    first_window, positions = stacked(anchor_blocks)
    first_window = first_window[run_start_mask(positions)]
    positions = positions[run_start_mask(positions)]
    last_window = np.append(first_window, n_windows)[1:] - 1

    rows = arrays.positions_to_rows(shard.offsets, positions)
    starts = np.maximum(first_window, shard.offsets[rows])
    ends = np.minimum(last_window + layout.min_match, shard.offsets[rows + 1])
    anchors = _Suffixes(
        positions,
        (positions - starts).astype(np.uint8),
        (ends - positions).astype(np.uint8),
    )
    return anchors.take(ends - starts >= layout.min_match)


def _hash_seeds(layout: _SortKeyLayout, shard: Shard) -> HashedPositions:
    hashes = prefix_hashes(
        sliding_uint64(shard.data), _find_anchors(layout, shard).at, layout.seed
    )
    return HashedPositions(np.arange(len(hashes)), hashes, hashes.astype(np.uint32))


def _emit_sorted_runs(
    layout: _SortKeyLayout, shard: Shard, n_buckets: int
) -> Iterator[Records]:
    """Yield sorted runs of (bucket, location, document rank, sort key, resolved length) records.

    A suffix that duplicates one from an earlier document in the same run is resolved locally and
    needs no merge. Its range is emitted as a record without a key, which the bucket echoes back.
    """
    uint64_view = sliding_uint64(shard.data)
    doc_ranks = shard.doc_ids.fill_null(NULL_ID_RANK).to_numpy()
    padded = np.pad(shard.data, (layout.reach, layout.min_match))
    contexts = sliding_window_view(padded, layout.reach + layout.min_match)
    duplicate_ranges = [np.empty((3, 0), np.int64)]

    def sort_and_deduplicate(
        suffixes: _Suffixes,
    ) -> Iterator[tuple[_Suffixes, np.ndarray, np.ndarray]]:
        for start in range(0, len(suffixes.at), _RUN_SUFFIXES):
            run = suffixes.take(slice(start, start + _RUN_SUFFIXES))
            keys = _build_sort_keys(layout, contexts[run.at], run)
            order = np.argsort(as_byte_strings(keys), kind="stable")
            keys = keys[order]
            ranks = doc_ranks[arrays.positions_to_rows(shard.offsets, run.at)][order]
            is_duplicate = (
                ranks > ranks[run_start_indices(run_start_mask(as_byte_strings(keys)))]
            )
            positions, before, after = run.take(np.sort(order[is_duplicate]))
            lengths = before.astype(np.int64) + after
            duplicate_ranges.append(
                Ranges.within(shard.offsets, positions - before, lengths).merged()
            )
            yield run.take(order[~is_duplicate]), ranks[~is_duplicate], keys[
                ~is_duplicate
            ]

    def emit_records(suffixes: _Suffixes, prefix_length: int) -> Iterator[Records]:
        for run, ranks, keys in sort_and_deduplicate(suffixes):
            buckets = hash_to_bucket(
                prefix_hashes(uint64_view, run.at, prefix_length), n_buckets
            )
            yield [
                buckets,
                shard.places(run.at),
                ranks,
                keys,
                np.zeros(len(keys), np.int32),
            ]

    anchors, (anchor_indices, is_frequent) = (
        _find_anchors(layout, shard),
        shard.replied(),
    )
    yield from emit_records(
        anchors.take(np.sort(anchor_indices[is_frequent == 0])), layout.seed
    )
    for (positions, before, after), _, _ in sort_and_deduplicate(
        anchors.take(np.unique(anchor_indices[is_frequent == 1]))
    ):
        starts = concat_ranges(
            positions - before, before.astype(np.int64) + after - layout.min_match + 1
        )
        window_lengths = np.full(len(starts), layout.min_match, np.uint8)
        yield from emit_records(
            _Suffixes(starts, np.zeros_like(window_lengths), window_lengths),
            layout.min_match,
        )

    rows, starts, ends = Ranges(*stacked(duplicate_ranges)).merged()
    locations = shard.places(shard.offsets[rows] + starts)
    lengths = (ends - starts).astype(np.int32)
    empty_keys = np.zeros((len(rows), layout.width), np.uint8)
    yield [
        np.full(len(rows), shard.number, np.int32),
        locations,
        doc_ranks[rows],
        empty_keys,
        lengths,
    ]


def _build_sort_keys(
    layout: _SortKeyLayout, contexts: np.ndarray, suffixes: _Suffixes
) -> np.ndarray:
    before, after = np.hsplit(contexts, [layout.reach])
    before = before[:, ::-1]
    before *= np.arange(layout.reach, dtype=np.uint8) < suffixes.before[:, None]
    after *= np.arange(layout.min_match, dtype=np.uint8) < suffixes.after[:, None]
    return np.column_stack([after, before, suffixes.before, suffixes.after])


def _merge_intermediate_runs(runs: list[Records]) -> Records:
    """Combine sorted runs into one, as an intermediate stage of the multi-level merge."""
    *columns, keys, resolved_lengths = stacked(runs)
    order, _ = merge_runs(keys, [len(run[0]) for run in runs])
    return [column[order] for column in (*columns, keys.decoded(), resolved_lengths)]


def _merge_and_match(
    layout: _SortKeyLayout, tables: Iterator[Records]
) -> Iterator[Records]:
    """Merge a bucket's runs and reply with the start location and length of each range to remove."""
    runs = list(tables)
    _, locations, doc_ranks, keys, resolved_lengths = stacked(runs)
    yield build_replies(
        locations[resolved_lengths > 0], resolved_lengths[resolved_lengths > 0]
    )
    order, lcp = merge_runs(keys, [len(run[0]) for run in runs])
    locations = locations[order]
    doc_ranks = doc_ranks[order]

    is_new_key = lcp < layout.width
    key_starts = np.flatnonzero(is_new_key)
    key_ids = np.cumsum(is_new_key) - 1
    key_tails = keys.decoded(layout.min_match)[order[key_starts]]
    min_ranks = np.minimum.reduceat(doc_ranks, key_starts)
    extents = _matched_extents(layout, lcp[key_starts], key_tails, min_ranks)[key_ids]
    is_duplicate = doc_ranks > min_ranks[key_ids]
    before, after = (
        np.where(is_duplicate[:, None], key_tails[key_ids, -2:], extents)
        .astype(np.int32)
        .T
    )
    yield build_replies((locations - before)[after > 0], (before + after)[after > 0])


def _matched_extents(
    layout: _SortKeyLayout,
    lcp: np.ndarray,
    key_tails: np.ndarray,
    doc_ranks: np.ndarray,
) -> np.ndarray:
    """Count the bytes before and after each sorted suffix's start that match earlier documents.

    Windows that start ``n_before`` bytes before their suffixes are equal if they fall in the same
    interval of both the suffix LCP array and the LCP array of the reversed preceding bytes. All of
    a suffix's windows contain its first byte, so their union is a single contiguous range.
    """
    extents = np.zeros((len(lcp), 2), np.uint8)
    same_seed_as_prev = lcp >= layout.seed
    candidates = np.flatnonzero(same_seed_as_prev | np.roll(same_seed_as_prev, -1))
    lcp = lcp[candidates]
    key_tails = key_tails[candidates]
    doc_ranks = doc_ranks[candidates]
    backward_order = np.argsort(as_byte_strings(key_tails))
    backward_lcp = common_prefix_lengths(key_tails[backward_order])
    backward_group_ids = np.empty(len(candidates), np.int64)
    for n_before in range(layout.reach + 1):
        n_after = layout.min_match - n_before
        backward_group_ids[backward_order] = np.cumsum(backward_lcp < n_before)
        window_ids = np.cumsum(lcp < n_after) << 32 | backward_group_ids
        full_windows = np.flatnonzero(
            (key_tails[:, -2] >= n_before) & (key_tails[:, -1] >= n_after)
        )
        full_windows = full_windows[np.argsort(window_ids[full_windows], kind="stable")]
        is_group_start = run_start_mask(window_ids[full_windows])
        min_ranks = np.minimum.reduceat(
            doc_ranks[full_windows], np.flatnonzero(is_group_start)
        )
        duplicates = candidates[
            full_windows[
                doc_ranks[full_windows] > min_ranks[np.cumsum(is_group_start) - 1]
            ]
        ]
        extents[duplicates] = np.maximum(extents[duplicates], (n_before, n_after))
    return extents


def _remove_duplicate_spans(shard: Shard) -> pa.Table:
    removed = Ranges.within(shard.offsets, *shard.replied()).merged()
    return pa.table(
        {
            "doc_id": shard.doc_ids,
            "n_bytes": np.diff(shard.offsets),
            "n_removed": removed.row_totals(len(shard.doc_ids)),
            "removed": arrays.to_list_array(
                removed.rows, removed.spans(), len(shard.doc_ids)
            ),
            "kept": arrays.remove_byte_ranges(shard.data, shard.offsets, removed),
        }
    )
