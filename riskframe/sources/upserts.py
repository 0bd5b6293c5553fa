"""Keyed merge-on-read Parquet tables whose upsert cost is proportional to the change size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.operators.grouping import latest_per_key
from riskframe.operators.joins import can_broadcast, lookup
from riskframe.sources.literals import literal_table
from riskframe.sources.schemas import LONG, extend
from riskframe.sources.versions import FULL, VERSION_COLUMN, VersionedDirectory

# Version kind for a compacted delta, which supersedes all deltas since the last full snapshot.
COMPACTED = "folded"
# Minimum ratio of delta rows to snapshot rows at which compaction rewrites the whole table.
REWRITE_RATIO = 0.25


@dataclass(frozen=True)
class MergeRule:
    """A strategy for merging rows from several numbered versions into the current rows.

    ``reduce`` must process each ``key`` independently and be associative: merging some of the
    versions first must give the same result.
    """

    key: Sequence[str]
    reduce: Callable[[DataFrame], DataFrame]


def keep_latest(key: Sequence[str], order_by: Sequence[str] = ()) -> MergeRule:
    """Build a rule that keeps the latest row per key by ``order_by``, breaking ties by version."""
    return MergeRule(
        key, lambda df: latest_per_key(df, key, [*order_by, VERSION_COLUMN])
    )


def keep_latest_set(key: Sequence[str], order_by: Sequence[str] = ()) -> MergeRule:
    """Like :func:`keep_latest`, for keys with multiple rows that are always replaced together."""
    order_cols = [*order_by, VERSION_COLUMN]

    def merge(df: DataFrame) -> DataFrame:
        latest_keys = latest_per_key(df.select(*key, *order_cols), key, order_cols)
        return lookup(df, latest_keys, latest_keys.columns, "left_semi")

    return MergeRule(key, merge)


def combine(key: Sequence[str], **aggregates: Callable[[str], Column]) -> MergeRule:
    """Build a rule that merges partial aggregates per key, with one function per column."""
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregates.items()]
    return MergeRule(key, lambda df: df.groupBy(*key).agg(*agg_exprs))


@dataclass(frozen=True)
class UpsertTable:
    """A full snapshot plus subsequent deltas, merged on read using the ``merge`` rule.

    Versions superseded by a later snapshot are retained for readers that are still using them.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: MergeRule
    compact_after: int = 32

    def replace(self, df: DataFrame) -> None:
        """Publish ``df`` as a full snapshot. It must already contain only current rows."""
        self._publish(df, FULL)

    def upsert(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Publish a batch of changes atomically. An interrupted write is not visible to readers.

        An already published ``batch_id`` is skipped, so replays do not double-count sums.
        """
        kind = "changes" if batch_id is None else f"batch-{batch_id}"
        if batch_id is None or kind not in self._versions.published().values():
            self._publish(changes, kind)
        if len(self._live_versions()) > self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Compact pending deltas into one version, or rewrite the snapshot if they are large.

        This avoids rewriting a large table for a few small batches.
        """
        snapshot, deltas = self._full_and_changes()
        if (
            not snapshot
            or self._scan(deltas).count()
            >= REWRITE_RATIO * self._scan(snapshot).count()
        ):
            self.rewrite()
        elif len(deltas) > 1:
            self._publish(self.merge.reduce(self._scan(deltas)), COMPACTED)

    def rewrite(self) -> None:
        """Merge any pending deltas into a new full snapshot containing only the current rows."""
        snapshot, deltas = self._full_and_changes()
        if deltas:
            self.replace(self.merge.reduce(self._scan([*snapshot, *deltas])))

    def read(self) -> DataFrame:
        """Return the current rows, reading unchanged keys directly from the snapshot.

        This requires broadcasting the changed keys. If there are too many, all rows are merged.
        """
        snapshot, deltas = self._full_and_changes()
        snapshot_df = self._scan(snapshot)
        delta_df = self._scan(deltas)
        if not deltas:
            return snapshot_df.to(self.schema)
        if not snapshot or not can_broadcast(delta_df):
            return self.merge.reduce(self._scan([*snapshot, *deltas])).to(self.schema)
        key = F.struct(*self.merge.key)
        changed_keys = F.broadcast(delta_df.select(key.alias("_changed")))
        matched_df, unmatched_df = (
            snapshot_df.join(changed_keys, key == F.col("_changed"), how)
            for how in ("semi", "anti")
        )
        merged_df = self.merge.reduce(matched_df.unionByName(delta_df))
        return unmatched_df.to(self.schema).unionByName(merged_df.to(self.schema))

    def _full_and_changes(self) -> tuple[list[int], list[int]]:
        versions = self._live_versions()
        snapshot = [version for version, kind in versions.items() if kind == FULL]
        return snapshot, [version for version in versions if version not in snapshot]

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        read_schema = extend(self.schema, **{VERSION_COLUMN: LONG})
        if not versions:
            return literal_table(self.spark, [], read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*map(self._versions.path, versions))

    def _publish(self, df: DataFrame, kind: str) -> None:
        with self._versions.publish(kind) as version_path:
            df.to(self.schema).write.parquet(version_path)

    def _live_versions(self) -> dict[int, str]:
        published = self._versions.published()
        latest_by_kind = {kind: version for version, kind in published.items()}
        snapshot = latest_by_kind.get(FULL, 0)
        first_delta = max(snapshot, latest_by_kind.get(COMPACTED, 0))
        return {
            v: kind
            for v, kind in published.items()
            if v == snapshot or v >= first_delta
        }

    @cached_property
    def _versions(self) -> VersionedDirectory:
        return VersionedDirectory(self.spark, self.path)
