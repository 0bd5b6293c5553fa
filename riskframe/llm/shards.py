"""Partition a corpus into shards of a few megabytes for multi-pass record exchanges.

In each pass, shards send records to buckets and buckets reply to the shards. Every pass reuses the
same shuffle output, so the texts cross the network only once. A shard's texts are always read in
the same order, so a corpus position is just a shard id and a shard-local position.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm import parcels
from riskframe.llm.arrays import Batches, to_flat_bytes
from riskframe.llm.corpus import text_or_empty
from riskframe.llm.parcels import MESSAGE_SCHEMA, MESSAGE_TYPE, Records, ShuffleRoute
from riskframe.llm.tasks import ship_library
from riskframe.session import get_shuffle_partitions
from riskframe.sources.scratch import materialize

# Per-row overhead in bytes, so that empty texts also count towards shard size.
_ROW_BYTES = 16

# Identical rows are collapsed once their total size exceeds this fraction of a shard.
_COLLAPSE_FRACTION = 1 / 16


class Shard(NamedTuple):
    """A group of documents with concatenated texts and the ``replies`` from the previous pass."""

    number: int
    doc_ids: pa.Array
    copies: pa.Array
    data: np.ndarray
    offsets: np.ndarray
    replies: list[Records]

    def places(self, local_positions: np.ndarray) -> np.ndarray:
        """Convert shard-local positions to the global positions used by :func:`build_replies`."""
        return self.number << 32 | local_positions

    def replied(self) -> Records:
        """Return the shard-local positions that received a reply, and the reply values."""
        empty_records = [np.empty(0, np.int64)] * 3
        return parcels.stacked([empty_records, *self.replies])[1:]


def build_replies(positions: np.ndarray, values: np.ndarray) -> Records:
    """Build records that route each value back to its shard and shard-local position."""
    order = np.argsort(positions)
    return [positions[order] >> 32, positions[order].astype(np.uint32), values[order]]


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket using its upper 32 bits."""
    return ((hashes >> 32) * n_buckets >> 32).astype(np.int32)


@dataclass(frozen=True)
class ShardedTexts:
    """Documents hash-partitioned by id and text, so duplicate texts also spread across shards.

    Rows with the same id and text hash to the same shard. To avoid skew, large groups of them are
    collapsed into a few representative rows on different shards, each recording the number of
    ``copies`` it represents.
    """

    rows: DataFrame
    n_shards: int
    partitions: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int) -> "ShardedTexts":
        """Shard ``docs`` with a target size of ``shard_bytes`` and equal shard counts per task."""
        ship_library(docs.sparkSession)
        n_partitions = get_shuffle_partitions(docs.sparkSession)
        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        texts = texts.withColumn("row_hash", F.xxhash64("doc_id", "text"))
        size = F.sum(F.octet_length("text") + _ROW_BYTES).alias("size")
        sizes = materialize(
            texts.groupBy("row_hash").agg(F.count("*").alias("n"), size), "sizes"
        )
        is_hot_key = (F.col("n") > 2) & (
            F.col("size") > _COLLAPSE_FRACTION * shard_bytes
        )
        n_bytes, n_hot_keys = sizes.agg(F.sum("size"), F.count_if(is_hot_key)).first()
        n_shards = n_partitions * math.ceil((n_bytes or 1) / shard_bytes / n_partitions)

        rows = texts.withColumns({"stand_in": F.lit(0), "copies": F.lit(1)})
        if n_hot_keys:
            hot_keys = materialize(sizes.where(is_hot_key).select("row_hash"), "heavy")
            collapsed = _build_representative_rows(
                texts.join(hot_keys, "row_hash", "left_semi"), shard_bytes
            )
            rows = rows.join(hot_keys, "row_hash", "left_anti").unionByName(collapsed)
        shard_id = F.pmod(F.pmod("row_hash", n_shards) + F.col("stand_in"), n_shards)
        rows = rows.select(
            shard_id.cast("int").alias("address"), "doc_id", "text", "copies"
        )
        return cls(
            rows.repartitionById(n_partitions, "address"), n_shards, n_partitions
        )

    def exchange(
        self,
        send_fn: Callable[[Shard, int], Iterable[Records]],
        reply_fn: Callable[[Iterator[Records]], Iterable[Records]],
        replies: DataFrame | None = None,
        buckets_per_shard: int = 1,
        combine: Callable[[list[Records]], Records] = parcels.stacked,
    ) -> DataFrame:
        """Run one request-reply pass between shards and buckets, and return the replies.

        ``send_fn`` receives each shard and the bucket count; ``reply_fn`` receives each bucket's
        records. ``replies`` comes from the previous pass. For ``combine``, see
        :class:`ShuffleRoute`.
        """
        request_route = ShuffleRoute(
            self.n_shards * buckets_per_shard, self.partitions, parcels.FAN_OUT, combine
        )
        reply_route = ShuffleRoute(self.n_shards, self.partitions, parcels.FAN_OUT)

        def send_requests(shard: Shard) -> pa.Table:
            messages = request_route.post(
                shard.number, send_fn(shard, request_route.n_addresses)
            )
            return pa.Table.from_batches(messages, MESSAGE_SCHEMA)

        def send_replies(bucket: int, tables: Iterator[Records]) -> Batches:
            return reply_route.post(bucket, reply_fn(tables))

        requests = request_route.delivered(
            self._apply(send_requests, MESSAGE_TYPE, replies)
        )
        return reply_route.delivered(parcels.process_messages(requests, send_replies))

    def results(
        self,
        shard_fn: Callable[[Shard], pa.Table],
        schema: str,
        replies: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``shard_fn`` to each shard and expand its output to one row per original row.

        ``shard_fn`` must return one row per text in the shard.
        """

        def apply_with_copies(shard: Shard) -> pa.Table:
            return shard_fn(shard).append_column("copies", shard.copies)

        result = self._apply(apply_with_copies, f"{schema}, copies int", replies)
        return result.withColumn(
            "copies", F.explode(F.sequence(F.lit(1), "copies"))
        ).drop("copies")

    def _apply(
        self,
        shard_fn: Callable[[Shard], pa.Table],
        schema: str,
        replies: DataFrame | None,
    ) -> DataFrame:
        """Apply ``shard_fn`` to each shard, cogrouped with its ``replies`` if provided."""

        def apply_with_replies(
            key: tuple, texts: pa.Table, messages: pa.Table
        ) -> pa.Table:
            texts = texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            doc_ids, copies, text = (
                texts[name].combine_chunks() for name in ("doc_id", "copies", "text")
            )
            tables = [
                parcels.deserialize_records(payload)
                for payload in messages["parcel"].to_pylist()
            ]
            return shard_fn(
                Shard(key[0].as_py(), doc_ids, copies, *to_flat_bytes(text), tables)
            )

        def apply_without_replies(key: tuple, texts: pa.Table) -> pa.Table:
            return apply_with_replies(key, texts, MESSAGE_SCHEMA.empty_table())

        shards = self.rows.groupBy("address")
        if replies is None:
            return shards.applyInArrow(apply_without_replies, schema)
        return shards.cogroup(replies.groupBy("address")).applyInArrow(
            apply_with_replies, schema
        )


def _build_representative_rows(duplicates: DataFrame, shard_bytes: int) -> DataFrame:
    """Collapse identical rows into one representative per ``shard_bytes``.

    At least two are kept, so they are still detected as duplicates.
    """
    counts = duplicates.groupBy("row_hash", "doc_id", "text").count()
    total = F.col("count")
    target_count = F.ceil(total * (F.octet_length("text") + _ROW_BYTES) / shard_bytes)
    return (
        counts.withColumn(
            "n", F.least(total, F.greatest(target_count, F.lit(2))).cast("int")
        )
        .withColumn("stand_in", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        .withColumn("copies", F.expr("int((`count` + stand_in) div n)"))
        .drop("count", "n")
    )
