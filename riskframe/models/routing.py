"""Vectorized tree traversal using bitmaps that store each split's outcome as one bit per row."""

from collections.abc import Sequence

import numpy as np

# Size limit that keeps the node membership bitmaps of a whole level in CPU cache.
_MAX_MEMBERSHIP_BYTES = 2**19


class BitRouter:
    """Routes ``row_count`` rows through any tree of up to ``depth`` levels.

    ``bitmaps`` has one packed bitmap per split, with bits set for rows that go to the right child.
    The cost doubles with every level, so this is best suited to shallow trees.
    """

    def __init__(self, bitmaps: np.ndarray, row_count: int, depth: int) -> None:
        num_chunks = -(-bitmaps.shape[1] * 2**depth // _MAX_MEMBERSHIP_BYTES)
        self.parts = list(
            map(np.ascontiguousarray, np.array_split(bitmaps, num_chunks, axis=1))
        )
        self.space = np.empty(2**depth * self.parts[0].shape[1], "u1")
        self.row_count = row_count
        self.path_type = np.min_scalar_type(2**depth).type

    def paths(self, splits_by_level: Sequence[np.ndarray]) -> np.ndarray:
        """Encode each row's path as an integer with one bit per level, set for a right branch.

        The least significant bit is the branch at the root. Each array in ``splits_by_level`` maps
        a path prefix to the index of the next split.
        """
        paths = np.zeros(self.row_count, self.path_type)
        branch_bits = np.hstack(
            [self._turns(bitmaps, splits_by_level) for bitmaps in self.parts]
        )
        for level, bits in enumerate(branch_bits):
            paths += np.unpackbits(bits, count=self.row_count) * self.path_type(
                2**level
            )
        return paths

    def _turns(
        self, bitmaps: np.ndarray, splits_by_level: Sequence[np.ndarray]
    ) -> np.ndarray:
        num_bytes = bitmaps.shape[1]
        branch_bits = np.empty((len(splits_by_level), num_bytes), "u1")
        membership = self.space[: 2 ** len(splits_by_level) * num_bytes].reshape(
            -1, num_bytes
        )
        membership[0] = 255
        for level, splits in enumerate(splits_by_level):
            left = membership[: len(splits)]
            right = membership[len(splits) : 2 * len(splits)]
            bitmaps.take(splits, axis=0, out=right, mode="wrap")
            right &= left
            np.bitwise_or.reduce(right, out=branch_bits[level])
            if level < len(splits_by_level) - 1:
                left ^= right
        return branch_bits
