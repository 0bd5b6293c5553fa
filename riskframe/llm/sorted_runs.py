"""Front-coded runs of sorted byte strings, with a k-way merge using an LCP-aware loser tree.

The merge follows Bingmann, Eberle and Sanders, "Engineering parallel string sorting" (Algorithmica
2017). All strings have the same ``width``. ``shared`` holds the length of each string's longest
common prefix (LCP) with the previous string.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

from riskframe.llm.arrays import run_start_indices, lengths_to_offsets


def as_byte_strings(matrix: np.ndarray) -> np.ndarray:
    """Return the rows of a byte matrix as fixed-width strings that NumPy sorts bytewise."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def common_prefix_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return each row's LCP length with the previous row, or 0 for the first row."""
    is_mismatch = np.ones((len(matrix), matrix.shape[1] + 1), bool)
    np.not_equal(matrix[1:], matrix[:-1], out=is_mismatch[1:, :-1])
    return is_mismatch.argmax(axis=1).astype(np.int16)


@dataclass(frozen=True)
class FrontCoded:
    """Strings stored as LCP lengths (``shared``) and the remaining suffixes (``tails``)."""

    width: int
    shared: np.ndarray
    tails: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "FrontCoded":
        """Encode the rows of a byte matrix."""
        width = matrix.shape[1]
        lcps = common_prefix_lengths(matrix)
        return cls(
            width, lcps, matrix[np.arange(width, dtype=np.int16) >= lcps[:, None]]
        )

    @classmethod
    def joined(cls, runs: Sequence["FrontCoded"]) -> "FrontCoded":
        """Concatenate the runs in order."""
        lcps, suffixes = zip(*((run.shared, run.tails) for run in runs))
        return cls(runs[0].width, np.concatenate(lcps), np.concatenate(suffixes))

    def decoded(self, start: int = 0) -> np.ndarray:
        """Decode every string from byte offset ``start`` onwards into a byte matrix."""
        base_offsets = lengths_to_offsets(self.width - self.shared)[:-1] - self.shared
        matrix = np.empty((len(self.shared), self.width - start), np.uint8)
        for column in range(start, self.width):
            source_rows = run_start_indices(self.shared <= column)
            matrix[:, column - start] = self.tails[base_offsets[source_rows] + column]
        return matrix


def merge_runs(runs: FrontCoded, sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Merge concatenated sorted runs of the given ``sizes`` without decoding them.

    Returns the string indices in sorted order, and their LCP lengths in that order.

    Each tree node stores the loser of its last comparison and its LCP with the winner. The next
    string in a run is compared only with strings that lost to its predecessor, so both LCPs are
    relative to that predecessor. The longer LCP wins without a string comparison. On a tie, only
    the bytes after the common prefix are compared, and these are always in the stored suffix.
    """
    width = runs.width
    input_lcps = runs.shared.tolist()
    suffix_bytes = runs.tails.tobytes()
    suffix_bounds = pairwise(lengths_to_offsets(width - runs.shared).tolist())
    suffixes = [int.from_bytes(suffix_bytes[start:end]) for start, end in suffix_bounds]
    masks = [(1 << 8 * (width - lcp)) - 1 for lcp in range(width + 1)]
    run_ends = list(accumulate(sizes))
    run_ids = np.repeat(np.arange(len(sizes)), sizes).tolist()
    exhausted, empty = -1, -2
    losers = [empty] * len(sizes)
    loser_lcps = [0] * len(sizes)

    def sift_up(run: int, candidate: int) -> tuple[int, int]:
        lcp = input_lcps[candidate] if candidate < run_ends[run] else exhausted
        node = (run + len(sizes)) >> 1
        while node:
            other, other_lcp = losers[node], loser_lcps[node]
            if other == empty:
                losers[node], loser_lcps[node] = candidate, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], candidate, lcp = (
                    candidate,
                    lcp,
                    other,
                    other_lcp,
                )
            elif other_lcp == lcp != exhausted:
                key = suffixes[candidate] & masks[lcp]
                other_key = suffixes[other] & masks[lcp]
                loser_lcps[node] = width - ((key ^ other_key).bit_length() + 7 >> 3)
                if other_key < key:
                    losers[node], candidate = candidate, other
            node >>= 1
        return candidate, lcp

    order, output_lcps, winner, lcp = [], [], empty, exhausted
    for run, size in enumerate(sizes):
        winner, lcp = sift_up(run, run_ends[run] - size)
    while lcp != exhausted:
        order.append(winner)
        output_lcps.append(lcp)
        winner, lcp = sift_up(run_ids[winner], winner + 1)
    return np.array(order, np.int64), np.array(output_lcps, np.int16)
