"""Deduplicate long word sequences using difference-cover anchors.

A difference cover modulo ``period`` is a set of residues whose pairwise differences produce every
residue. For any two start positions of a duplicate, some shift smaller than ``period`` therefore
maps both into the cover. This makes it sufficient to hash an *anchor* of ``window - period + 1``
words at cover positions only (a quarter of all positions for a window of 35): two identical windows
always contain an aligned pair of identical anchors.

Each duplicate anchor is then expanded to the windows that contain it, and those windows are counted
in a second pass. Occurrences are never compared pairwise, so the cost is linear in the number of
copies of a passage.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm import arrays
from riskframe.llm.arrays import SPANS_TYPE, Ranges
from riskframe.llm.hashing import MIX_2, KarpRabin, Words
from riskframe.llm.repeats import HashedPositions, find_duplicate_positions
from riskframe.llm.shards import Shard, ShardedTexts

# Periods of the form q * q + q + 1, which can be covered by q + 1 residues (Singer difference sets).
_PERFECT_PERIODS = (1, 3, 7, 13, 21, 31)

# Bytes of text that a task processes at a time.
_SHARD_BYTES = 10 << 20


@dataclass(frozen=True)
class Cover:
    """Difference cover that defines the anchor positions and length for a given window size."""

    window: int
    period: int
    residues: tuple[int, ...]

    @classmethod
    def for_window(cls, window: int) -> "Cover":
        """Return the sparsest cover whose anchors stay selective (at least a third of the window)."""
        if window < 1:
            raise ValueError("A window has at least one word")
        period = max(p for p in _PERFECT_PERIODS if 3 * (p - 1) <= 2 * window)
        candidates = (
            (0, *rest)
            for size in count()
            for rest in combinations(range(1, period), size)
        )
        covers = (
            c
            for c in candidates
            if len({(a - b) % period for a in c for b in c}) == period
        )
        return cls(window, period, next(covers))

    @property
    def anchor_words(self) -> int:
        """Anchor length in words, sized to fit in a window after any shift below the period."""
        return self.window - self.period + 1


def remove_repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including the first, even if they overlap or are in the same document. Duplicates are
    detected on the original input. Two windows are equal if two independent 64-bit hashes match.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, the ``removed``
    word ranges, and the remaining ``text`` with its whitespace preserved. Null or empty text has no
    words, and text shorter than the window is unchanged. Repeated rows count as duplicates of each
    other regardless of their ids. Memory use for a very long text is proportional to its own length
    only. Other columns are ignored, and empty input returns no rows.
    """
    cover = Cover.for_window(window)
    texts = ShardedTexts.of(docs, _SHARD_BYTES)
    duplicate_anchors = find_duplicate_positions(texts, partial(_find_anchors, cover))
    duplicate_windows = find_duplicate_positions(
        texts, partial(_expand_anchors_to_windows, cover), duplicate_anchors
    )
    schema = (
        f"doc_id long, n_words long, n_removed long, removed {SPANS_TYPE}, text string"
    )
    return texts.results(
        partial(_remove_duplicate_spans, window), schema, duplicate_windows
    )


def _find_anchors(cover: Cover, shard: Shard) -> HashedPositions:
    words = Words.between_whitespace(shard.data, shard.offsets)
    rows = np.flatnonzero(words.counts() >= cover.window)
    n_positions = words.counts()[rows] - cover.anchor_words + 1
    rows, positions = Ranges(rows, np.zeros_like(rows), n_positions).positions()
    in_cover = np.isin(np.arange(cover.period), cover.residues)[
        positions % cover.period
    ]
    starts = words.first[rows[in_cover]] + positions[in_cover]
    hashes = KarpRabin(words.hashes(shard.data)).windows(starts, cover.anchor_words)
    return HashedPositions(starts, hashes, hashes.astype(np.uint32))


def _expand_anchors_to_windows(cover: Cover, shard: Shard) -> HashedPositions:
    """Hash the windows that contain a duplicate anchor, emitting each window once."""
    words = Words.between_whitespace(shard.data, shard.offsets)
    rows, anchors, _ = Ranges.within(
        words.first, np.sort(shard.replied()[0]), cover.anchor_words
    )
    min_starts = np.maximum(anchors - (cover.period - 1), 0)
    max_starts = np.minimum(anchors, words.counts()[rows] - cover.window)
    rows, positions = Ranges(rows, min_starts, max_starts + 1).merged().positions()

    word_hashes = words.hashes(shard.data)
    starts = words.first[rows] + positions
    hashes = KarpRabin(word_hashes).windows(starts, cover.window)
    return HashedPositions(
        starts, hashes, KarpRabin(word_hashes, MIX_2).windows(starts, cover.window)
    )


def _remove_duplicate_spans(window: int, shard: Shard) -> pa.Table:
    words = Words.between_whitespace(shard.data, shard.offsets)
    removed = Ranges.within(words.first, np.sort(shard.replied()[0]), window).merged()
    word_offsets = words.first[removed.rows]
    byte_offsets = shard.offsets[removed.rows]
    byte_starts = words.starts[word_offsets + removed.starts] - byte_offsets
    byte_ends = words.ends[word_offsets + removed.ends - 1] - byte_offsets
    deduped_texts = arrays.remove_byte_ranges(
        shard.data, shard.offsets, Ranges(removed.rows, byte_starts, byte_ends)
    )
    return pa.table(
        {
            "doc_id": shard.doc_ids,
            "n_words": words.counts(),
            "n_removed": removed.row_totals(len(deduped_texts)),
            "removed": arrays.to_list_array(
                removed.rows, removed.spans(), len(deduped_texts)
            ),
            "text": deduped_texts.view(pa.string()),
        }
    )
