"""Flat NumPy views of Arrow batches, and vectorised range operations on them."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

SPANS_TYPE = "array<struct<start: int, end: int>>"


def split_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2 << 20
) -> Batches:
    """Split batches so each has at most ``max_bytes`` of ``text``, excluding its last row."""
    for batch in batches:
        _, offsets = to_flat_bytes(batch["text"])
        split_points = np.flatnonzero(
            run_start_mask(offsets[:-1] // max_bytes)
        ).tolist()
        for start, end in pairwise([*split_points, len(batch)]):
            yield batch.slice(start, end - start)


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of :func:`to_flat_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(
    rows: np.ndarray, values: pa.Array | np.ndarray, n_rows: int
) -> pa.Array:
    """Group values into one list per row, given their row indices in ascending order."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Map positions in a flat buffer to row indices, given the row ``offsets``."""
    return np.searchsorted(offsets, positions, "right") - 1


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """For each row, return the index of the first row in its run."""
    return np.maximum.accumulate(
        np.where(is_run_start, np.arange(len(is_run_start)), 0)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


class Ranges(NamedTuple):
    """Half-open ranges of positions, each within one row of a batch."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def within(
        cls, offsets: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
    ) -> "Ranges":
        """Build row-relative ranges from ``starts`` in a flat buffer with row ``offsets``."""
        rows = positions_to_rows(offsets, starts)
        return cls(rows, starts - offsets[rows], starts - offsets[rows] + lengths)

    def spans(self) -> pa.StructArray:
        """Convert the ranges to elements of ``SPANS_TYPE``."""
        bounds = [pa.array(self.starts, pa.int32()), pa.array(self.ends, pa.int32())]
        return pa.StructArray.from_arrays(bounds, ["start", "end"])

    def merged(self) -> "Ranges":
        """Merge overlapping and adjacent ranges within each row, and return them sorted."""
        row_prefix = self.rows.astype(np.int64) << 32
        starts = np.sort(row_prefix + self.starts)
        ends = np.sort(row_prefix + self.ends)
        is_new_range = np.ones(len(starts), bool)
        is_new_range[1:] = starts[1:] > ends[:-1]
        starts = starts[is_new_range]
        ends = ends[np.roll(is_new_range, -1)]
        return Ranges(starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF)

    def positions(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand the ranges into the row index and position of every element."""
        lengths = self.ends - self.starts
        return np.repeat(self.rows, lengths), concat_ranges(self.starts, lengths)

    def row_totals(self, n_rows: int) -> np.ndarray:
        """Return the total length of each row's ranges."""
        return np.bincount(self.rows, self.ends - self.starts, n_rows).astype(np.int64)


def remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, ranges: Ranges
) -> pa.Array:
    """Return a binary array without the given byte ranges, which must be sorted and disjoint."""
    row_offsets = offsets[ranges.rows]
    boundaries = np.column_stack(
        [row_offsets + ranges.starts, row_offsets + ranges.ends]
    ).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    return to_binary_array(
        data[keep_mask],
        offsets - lengths_to_offsets(ranges.row_totals(len(offsets) - 1)),
    )
