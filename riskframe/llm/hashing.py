"""Vectorised hashing of words, word windows and byte strings over a batch of texts."""

from typing import NamedTuple

import numpy as np
import xxhash

# SplitMix64 constants: odd multipliers with well-distributed bits.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB

# Words longer than this are rare enough to hash individually.
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_1
    values = (values ^ (values >> 27)) * MIX_2
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def prefix_hashes(
    windows: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the ``length`` bytes at each start, given ``windows`` from :func:`sliding_uint64`."""
    acc = np.uint64(0)
    for offset in range(0, length, 8):
        excess_bytes = max(0, offset + 8 - length)
        acc = (
            (acc ^ (acc >> 32)) + (windows[offset:][starts] << 8 * excess_bytes)
        ) * GOLDEN
    return mix64(acc)


class Words(NamedTuple):
    """Byte ranges of the words in a batch, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def where(cls, is_word_byte: np.ndarray, offsets: np.ndarray) -> "Words":
        """Find words as maximal runs in the ``is_word_byte`` mask, split at text boundaries."""
        is_continuation = np.zeros(len(is_word_byte) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
        return cls(starts, ends, np.searchsorted(starts, offsets))

    @classmethod
    def between_whitespace(cls, data: np.ndarray, offsets: np.ndarray) -> "Words":
        """Split texts into words on ASCII whitespace."""
        return cls.where(
            (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))), offsets
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.first)

    def hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each word, vectorised across words in 8-byte chunks."""
        windows = sliding_uint64(data)
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * GOLDEN
        pending = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            excess_bytes = np.maximum(0, offset + 8 - lengths[pending]).astype(
                np.uint64
            )
            chunk = windows[self.starts[pending] + offset] << 8 * excess_bytes
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = np.flatnonzero(lengths > offset + 8)
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh64_intdigest(
                data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes


class KarpRabin:
    """Polynomial rolling hash over a token sequence. Hashes any window in constant time."""

    def __init__(self, tokens: np.ndarray, base: int = GOLDEN):
        powers = np.cumprod(np.full(len(tokens), base, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(tokens), pow(base, -1, 2**64), np.uint64)
        )
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * powers, out=self._sums[1:])

    def windows(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash the window of ``length`` tokens at each start position."""
        return mix64(
            (self._sums[starts + length] - self._sums[starts]) * self._inverses[starts]
        )
