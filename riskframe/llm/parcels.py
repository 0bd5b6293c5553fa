"""Batched shuffle for records that are too numerous and too small to be individual Spark rows.

Substring deduplication produces a record every few bytes. As rows, these would be several times
the size of the corpus. Each task therefore batches its records by destination address into
compressed payloads (the ``parcel`` column). When there are so many addresses that payloads would
be tiny, records are first routed to a relay for a range of addresses, so that no task writes to
more than ``FAN_OUT`` destinations at a time.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from riskframe.llm.arrays import Batches, run_start_mask
from riskframe.llm.sorted_runs import FrontCoded
from riskframe.llm.tasks import map_batches

# Equal-length columns. The first holds each record's destination address.
Records = Sequence[np.ndarray | FrontCoded]

# Up to this fan-out, small payloads add about 25% to the shuffle cost. A relay hop doubles it.
FAN_OUT = 8192

MESSAGE_TYPE = "address int, parcel binary"
MESSAGE_SCHEMA = pa.schema({"address": pa.int32(), "parcel": pa.binary()})


def stacked(tables: Iterable[Records]) -> Records:
    """Concatenate tables with the same schema row-wise."""
    return [
        (
            FrontCoded.joined(chunks)
            if isinstance(chunks[0], FrontCoded)
            else np.concatenate(chunks)
        )
        for chunks in zip(*tables)
    ]


def batch_tables(
    tables: Iterable[Records], size: int = 1 << 19
) -> Iterator[list[Records]]:
    """Group consecutive tables into batches of about ``size`` records."""
    batch, n_records = [], 0
    for table in tables:
        batch.append(table)
        n_records += len(table[0])
        if n_records >= size:
            yield batch
            batch, n_records = [], 0
    if batch:
        yield batch


@dataclass(frozen=True)
class ShuffleRoute:
    """Routing plan for ``n_addresses`` destinations. Relays ``combine`` the tables they forward.

    Routing depends only on a record's sender and address, so a task retried after executor loss
    sends every record to the same destination.
    """

    n_addresses: int
    partitions: int
    fan_out: int = FAN_OUT
    combine: Callable[[list[Records]], Records] = stacked

    def post(self, sender: int, tables: Iterable[Records], hop: int = 0) -> Batches:
        """Serialize each table into one message per destination, preserving record order."""
        stride = self._strides()[hop]
        n_ranges = math.ceil(self.n_addresses / stride)
        relays_per_range = 1 if stride == 1 else max(1, self.partitions // n_ranges)
        for columns in tables:
            targets = (columns[0].astype(np.int64) // stride).astype(
                np.min_scalar_type(n_ranges)
            )
            order = np.argsort(targets, kind="stable")
            group_starts = np.flatnonzero(run_start_mask(targets[order]))
            addresses = (
                targets[order[group_starts]].astype(np.int32) * relays_per_range
                + sender % relays_per_range
            )
            groups = (
                order[start:end] for start, end in pairwise([*group_starts, len(order)])
            )
            payloads = [
                _serialize_records([column[indices] for column in columns])
                for indices in groups
            ]
            yield pa.record_batch([addresses, payloads], MESSAGE_SCHEMA)

    def delivered(self, messages: DataFrame) -> DataFrame:
        """Shuffle each message from :meth:`post` to the partition of its final address."""
        for hop in range(1, len(self._strides())):
            messages = process_messages(
                self._shuffled(messages), partial(self._relay, hop)
            )
        return self._shuffled(messages)

    def _relay(self, hop: int, address: int, tables: Iterator[Records]) -> Batches:
        return self.post(address, map(self.combine, batch_tables(tables)), hop)

    def _shuffled(self, messages: DataFrame) -> DataFrame:
        return messages.repartitionById(self.partitions, "address")

    def _strides(self) -> list[int]:
        """Return, for each hop, the number of final addresses that one address covers."""
        strides = [1]
        while strides[0] * self.fan_out < self.n_addresses:
            strides.insert(0, strides[0] * self.fan_out)
        return strides


def process_messages(
    messages: DataFrame, react: Callable[[int, Iterator[Records]], Batches]
) -> DataFrame:
    """Call ``react`` on the stream of tables delivered to each address and return its messages."""
    sorted_messages = messages.sortWithinPartitions("address")
    return map_batches(
        sorted_messages, partial(_process_message_batches, react), MESSAGE_TYPE
    )


def deserialize_records(parcel: bytes) -> Records:
    """Decompress and decode a message payload. Byte matrices stay front-coded."""
    columns = []
    for column in pickle.loads(zstandard.decompress(parcel)):
        if not isinstance(column, FrontCoded):
            dtype, is_delta_encoded, byte_planes = column
            byte_planes = np.frombuffer(byte_planes, np.uint8).reshape(
                np.dtype(dtype).itemsize, -1
            )
            column = byte_planes.T.copy().view(dtype).ravel()
            column = column.cumsum(dtype=dtype) if is_delta_encoded else column
        columns.append(column)
    return columns


def _serialize_records(columns: Records) -> bytes:
    """Encode and compress columns into a message payload.

    Numeric columns are delta-encoded if ascending, which makes most bytes zero, and are stored as
    byte planes.
    """

    def encode_column(column: np.ndarray) -> FrontCoded | tuple:
        if column.ndim == 2:
            return FrontCoded.of(column)
        is_ascending = column.dtype != bool and bool((column[1:] >= column[:-1]).all())
        values = (
            np.diff(column, prepend=column.dtype.type(0)) if is_ascending else column
        )
        return (
            column.dtype.str,
            is_ascending,
            values[:, None].view(np.uint8).T.tobytes(),
        )

    return zstandard.compress(pickle.dumps(list(map(encode_column, columns))), 1)


def _process_message_batches(
    react: Callable[[int, Iterator[Records]], Batches], batches: Batches
) -> Batches:
    messages = (
        message for batch in batches for message in zip(*batch.to_pydict().values())
    )
    for address, group in groupby(messages, itemgetter(0)):
        yield from react(
            address, (deserialize_records(payload) for _, payload in group)
        )
