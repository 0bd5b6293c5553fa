"""Skew-tolerant many-to-one joins, and point-in-time totals without a range join."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from riskframe.session import get_shuffle_partitions
from riskframe.sources.scratch import materialize

# A lookup table of this many narrow rows takes a few megabytes on each executor.
MAX_BROADCAST_ROWS = 100_000

# Only the most frequent keys are salted. Any other key has under 0.1% of the rows.
MAX_SALTED_KEYS = 1000

# Bloom filter size in 64-bit words. Rejects 90% of non-matching rows, even with three million keys.
SIEVE_WORDS = 2**18

_EXTRA_KEY = "_extra_key"
_SALTS = "_salts"


def can_broadcast(table: DataFrame) -> bool:
    """Check if a narrow table is small enough to broadcast. Counting stops just past the limit."""
    return table.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``table`` that has at most one row per key.

    Adaptive query execution (AQE) broadcasts ``table`` if its runtime size allows, and otherwise
    splits skewed partitions of ``rows`` across tasks. However, it can only split a join that has
    its own shuffles. A plain join to an aggregate reuses the aggregate's partitioning, which pins
    a hot key to one task. A redundant extra join key leaves the result unchanged, but gives the
    join a partitioning that no upstream or downstream operator shares. Null keys never match, so
    the extra key also salts those rows, using a hash of the first atomic non-key column.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    atomic_columns = [f.name for f in rows.schema if isinstance(f.dataType, AtomicType)]
    null_key_salt = F.hash(
        next((name for name in atomic_columns if name not in join_keys), join_keys[0])
    )
    has_null_key = reduce(or_, map(F.isnull, join_keys))
    return (
        rows.withColumn(_EXTRA_KEY, F.when(has_null_key, null_key_salt).otherwise(0))
        .join(
            table.withColumn(_EXTRA_KEY, has_null_key.cast("int")),
            [*join_keys, _EXTRA_KEY],
            how,
        )
        .drop(_EXTRA_KEY)
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key_counts_df: DataFrame,
    salt_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to ``table``, salting hot keys in proportion to their row counts.

    Unlike :func:`lookup`, this does not rely on AQE, which detects skew from compressed bytes.
    ``key_counts_df`` has the join keys and the ``count`` of each in ``rows``; it affects only the
    salting, never the result. For each hot key, ``rows`` are assigned a salt by hashing
    ``salt_columns``, and the matching ``table`` rows are replicated for every salt. Only the
    bounded list of hot keys is broadcast.
    """
    join_keys = [name for name in key_counts_df.columns if name != "count"]
    row_fraction = F.col("count") / F.sum("count").over(Window.partitionBy(F.lit(0)))
    hot_key_salt_count = F.ceil(
        row_fraction * 4 * get_shuffle_partitions(rows.sparkSession)
    ).cast("int")
    hot_keys_df = key_counts_df.orderBy(F.desc("count"), *join_keys).limit(
        MAX_SALTED_KEYS
    )
    hot_keys_df = F.broadcast(
        hot_keys_df.select(*join_keys, hot_key_salt_count.alias(_SALTS))
    )

    salt_count = F.coalesce(_SALTS, F.lit(1))
    row_hash = F.hash(*salt_columns)
    salt = F.when(reduce(or_, map(F.isnull, join_keys)), row_hash).otherwise(
        F.pmod(row_hash, salt_count)
    )
    rows = (
        rows.join(hot_keys_df, join_keys, "left")
        .withColumn(_EXTRA_KEY, salt)
        .drop(_SALTS)
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    table = (
        table.join(hot_keys_df, join_keys, "left")
        .withColumn(_EXTRA_KEY, exploded_salts)
        .drop(_SALTS)
    )
    return rows.join(table, [*join_keys, _EXTRA_KEY], how).drop(_EXTRA_KEY)


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the ``rows`` that match a row of ``keys_df`` on all of its columns."""
    return lookup(rows, keys_df.distinct(), keys_df.columns, "left_semi").select(
        *rows.columns
    )


def bloom_semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Run a selective :func:`semi_join`, Bloom-filtering ``rows`` before the shuffle."""
    keys_df = materialize(keys_df.distinct(), "keys")
    # Force a sort-merge join: stored keys compress so well that Spark would broadcast millions.
    return semi_join(bloom_prefilter(rows, keys_df), keys_df.hint("merge"))


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the :func:`semi_join` result without shuffling ``rows``.

    Each key's hash sets three bits in a fixed-size Bloom filter, which is broadcast. A row passes
    only if all its bits are set, so rows with the same key are kept or dropped together. More keys
    raise the false positive rate, but there are no false negatives.
    """
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys_df.columns)
    )
    word_index = F.pmod(key_hash, SIEVE_WORDS)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_match = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return rows.join(F.broadcast(bloom_filter_df), might_match, "left_semi")


def with_match_flag(rows: DataFrame, keys_df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: 1 if a row matches a row of ``keys_df`` on all of its columns, else 0."""
    flags_df = keys_df.distinct().withColumn(name, F.lit(1))
    return lookup(rows, flags_df, keys_df.columns).fillna(0, [name])


def with_prior_totals(
    rows: DataFrame, events_df: DataFrame, key: str, few_keys: bool = False
) -> DataFrame:
    """Add cumulative totals of ``events_df`` per ``key`` over the months strictly before ``ym``.

    Both sides have the columns ``key`` and ``ym``. Every other column of ``events_df`` is a measure
    whose total is added under the same name, or null if there is no earlier event.

    Both sides are first aggregated to one row per key and month, so even the hottest key's running
    sum covers only one row per month. ``rows`` is read twice.

    Only totals for the keys and months in ``rows`` are kept. With ``few_keys``, they are
    materialized and counted first. If they are small enough to broadcast, the join does not
    shuffle ``rows``; AQE would only discover that after the shuffle.
    """
    grain = [key, "ym"]
    measures = [name for name in events_df.columns if name not in grain]
    preceding_window = (
        Window.partitionBy(key).orderBy("ym").rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = (
        rows.select(*grain, F.lit(True).alias("_asked"))
        .unionByName(events_df, allowMissingColumns=True)
        .dropna(subset=grain)
        .groupBy(*grain)
        .agg(
            F.max("_asked").alias("_asked"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select(
            *grain,
            "_asked",
            *(F.sum(name).over(preceding_window).alias(name) for name in measures),
        )
        .where("_asked")
        .drop("_asked")
    )
    if few_keys:
        totals_df = materialize(
            totals_df.where(reduce(or_, map(F.isnotnull, measures))), "prior-totals"
        )
        totals_df = F.broadcast(totals_df) if can_broadcast(totals_df) else totals_df
    return lookup(rows, totals_df, grain)
