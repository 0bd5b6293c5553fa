"""Harmonic bin packing of tokenised documents into training sequences (Lee and Lee, JACM 1985).

A piece is in size class ``k`` if its length is above ``capacity / (k + 1)`` and at most
``capacity / k``. A sequence of class ``k`` is emitted once it holds ``k`` pieces. This needs no
search and no coordination between workers, so each task packs its own partition without a
shuffle.

Harmonic packing alone can leave up to half of a sequence as padding. A document that would
underfill its slot is therefore split into a few pieces that each nearly fill one.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.arrays import Batches, split_by_text_size
from riskframe.llm.corpus import ROW_KEY, select_keyed_texts
from riskframe.llm.tasks import map_batches
from riskframe.llm.vocabularies import ID_TYPE, broadcast_tokenizer

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")

# A sequence id holds the partition id in its high bits and a counter in this many low bits.
_COUNTER_BITS = 36


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def part(self, start: int, length: int) -> "_Piece":
        """Copy a slice, so that a buffered piece does not keep its whole document in memory."""
        ids = self.ids[start : start + length].copy()
        return _Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.02,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and pack the ids into sequences of ``capacity`` tokens.

    Each document is split into the fewest pieces whose slots have a padding ratio of at most
    ``max_padding``. With 0.5, only documents longer than a sequence are split. Sequences still
    open at the end of a task are merged, so this final flush yields at most one short sequence.

    Returns one row per sequence: ``sequence_id``, ``length``, ``ids`` (little-endian uint32,
    padded to ``capacity`` unless the length is a power of two) and its ``pieces``. The output is
    deterministic for a given partitioning of ``docs``, including across task retries.

    A null or empty text yields only ``end_id``, and a very long one fills whole sequences. Every
    row is packed, including duplicates and rows with a null id. Other columns are ignored, and
    empty input returns no rows.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "The capacity must be positive, and the padding a share below 1"
        )
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    piece_type = ", ".join(f"{name}: long" for name in _PIECE_FIELDS)
    return (
        select_keyed_texts(docs)
        .sortWithinPartitions(ROW_KEY)
        .select("doc_id", "text", F.spark_partition_id().alias("worker"))
        .transform(
            map_batches,
            partial(
                _pack_batches,
                tokenizer,
                build_split_plan(capacity, max_padding),
                end_id,
                pad_id,
            ),
            f"sequence_id long, length long, ids binary, pieces array<struct<{piece_type}>>",
        )
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per piece, with that piece's slice of ``ids``."""
    bytes_per_id = ID_TYPE.itemsize
    piece_ids = F.substring(
        "ids", (bytes_per_id * F.col("offset") + 1), bytes_per_id * F.col("length")
    )
    return sequences.select(F.inline("pieces"), "sequence_id", "ids").withColumn(
        "ids", piece_ids
    )


def build_split_plan(capacity: int, max_padding: float) -> list[tuple[int, ...]]:
    """Build a lookup from each length up to ``capacity`` to the piece lengths to split it into.

    A slot size is the maximum length of a size class. A length that fits its slot within
    ``max_padding`` is not split. Otherwise, as few full slots as possible are split off, with ties
    broken by maximising the shortest piece.
    """

    def padding_ratio(lengths: tuple[int, ...]) -> float:
        return 1 - sum(lengths) / sum(
            capacity // (capacity // length) for length in lengths
        )

    def split_cost(lengths: tuple[int, ...]) -> tuple:
        return max(padding_ratio(lengths), max_padding), len(lengths), -min(lengths)

    def get_smaller_slot_sizes(length: int) -> list[int]:
        size_classes = range(
            capacity // length + 1, min(capacity, 4 * capacity // length) + 1
        )
        return sorted({capacity // k for k in size_classes}, reverse=True)

    plan = min_padding_plan = {length: (length,) for length in range(1, capacity + 1)}
    while any(padding_ratio(lengths) > max_padding for lengths in plan.values()):
        candidate_splits = {
            length: [
                best,
                *(
                    (slot, *min_padding_plan[length - slot])
                    for slot in get_smaller_slot_sizes(length)
                ),
            ]
            for length, best in min_padding_plan.items()
        }
        plan = {
            n: min([plan[n], *splits], key=split_cost)
            for n, splits in candidate_splits.items()
        }
        min_padding_plan = {
            n: min(splits, key=padding_ratio) for n, splits in candidate_splits.items()
        }
    return [(), *plan.values()]


def _pack_batches(
    tokenizer: Broadcast,
    plan: list[tuple[int, ...]],
    end_id: int,
    pad_id: int,
    batches: Batches,
) -> Batches:
    capacity, partition_id, n_emitted = len(plan) - 1, 0, 0
    end_token = np.array([end_id], ID_TYPE)

    def generate_pieces() -> Iterator[_Piece]:
        nonlocal partition_id
        for batch in split_by_text_size(batches):
            partition_id = batch["worker"][0].as_py()
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            ):
                ids = np.concatenate([tokenizer.value.encode(text), end_token])
                lengths = [capacity] * (len(ids) // capacity) + list(
                    plan[len(ids) % capacity]
                )
                document = _Piece(doc_id, 0, len(ids), ids)
                yield from map(document.part, accumulate(lengths, initial=0), lengths)

    sequences = _pack_by_size_class(generate_pieces(), capacity)
    while sequence_batch := list(islice(sequences, 256)):
        yield _to_record_batch(
            sequence_batch,
            (partition_id << _COUNTER_BITS) + n_emitted,
            capacity,
            pad_id,
        )
        n_emitted += len(sequence_batch)


def _pack_by_size_class(
    pieces: Iterable[_Piece], capacity: int
) -> Iterator[list[_Piece]]:
    open_bins = defaultdict(list)
    for piece in pieces:
        k = capacity // len(piece.ids)
        open_bins[k].append(piece)
        if len(open_bins[k]) == k:
            yield open_bins.pop(k)

    sequence, remaining = [], capacity
    for piece in (piece for k in sorted(open_bins) for piece in open_bins[k]):
        if len(piece.ids) >= remaining:
            yield [*sequence, piece.part(0, remaining)]
            piece, sequence, remaining = piece.part(remaining, capacity), [], capacity
        if len(piece.ids):
            sequence.append(piece)
            remaining -= len(piece.ids)
    if sequence:
        yield sequence


def _to_record_batch(
    sequences: list[list[_Piece]], first_id: int, capacity: int, pad_id: int
) -> pa.RecordBatch:
    lengths, padded_ids, piece_metadata = [], [], []
    for pieces in sequences:
        *offsets, length = accumulate((len(piece.ids) for piece in pieces), initial=0)
        padding = np.full(
            0 if length.bit_count() == 1 else capacity - length, pad_id, ID_TYPE
        )
        lengths.append(length)
        padded_ids.append(
            np.concatenate([*(piece.ids for piece in pieces), padding]).tobytes()
        )
        piece_metadata.append(
            [
                (p.doc_id, p.start, len(p.ids), p.doc_tokens, offset)
                for p, offset in zip(pieces, offsets)
            ]
        )
    piece_type = pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS])
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(sequences)),
            "length": lengths,
            "ids": padded_ids,
            "pieces": pa.array(piece_metadata, pa.list_(piece_type)),
        }
    )
