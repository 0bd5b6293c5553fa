"""Per-key aggregations that pre-aggregate each input partition before shuffling by key."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.values import ColumnOrName, as_column


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all ``columns`` are non-null. Unlike ``dropna``, it pushes down."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine one-row DataFrames with different columns into a single row, without a cross join."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def hash_sample(
    rows: DataFrame, key: Sequence[str], sample_size: int, row_count: int
) -> DataFrame:
    """Deterministically sample about ``sample_size`` of ``row_count`` rows, or all if fewer."""
    return rows.where(F.pmod(F.xxhash64(*key), max(row_count, 1)) < sample_size)


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``order``.

    Nulls in ``order`` rank lowest, and null keys are grouped like any other key.

    Spark plans this as a group limit on both sides of the shuffle, so each input partition
    shuffles at most one row per key.
    """
    latest_first_window = Window.partitionBy(*key).orderBy(
        *(as_column(column).desc() for column in order)
    )
    return (
        rows.withColumn("_recency", F.row_number().over(latest_first_window))
        .where(F.col("_recency") == 1)
        .drop("_recency")
    )


def partial_maxima(rows: DataFrame, key: Sequence[str], tasks: int) -> DataFrame:
    """Return the maximum of each non-key column, per key and input partition.

    Spark's partial aggregation sorts a whole input partition to find the maximum struct. Here that
    sort is spread over ``tasks`` tasks. A hot key stays as distributed as it was in the input.
    """
    return (
        rows.withColumn("_source", F.spark_partition_id())
        .repartition(tasks, *key, "_source")
        .transform(maxima, [*key, "_source"])
        .drop("_source")
    )


def maxima(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the maximum of each non-key column, per key."""
    value_columns = [name for name in rows.columns if name not in key]
    return rows.groupBy(*key).agg(*(F.max(name).alias(name) for name in value_columns))


def latest_value(
    value_column: str, date_column: str, condition: Column | None = None
) -> Column:
    """Return an aggregate for ``value_column`` in the group's latest row, even if it is null.

    A null date counts as the latest, and ties go to the greatest value, so the result does not
    depend on arrival order. ``condition`` filters the rows considered. Supports streaming.
    """
    return latest_value_struct(value_column, date_column, condition)[value_column]


def latest_value_struct(
    value_column: str, date_column: str, condition: Column | None = None
) -> Column:
    """Like :func:`latest_value`, but return a struct that is null only if no row qualifies."""
    candidate = F.struct(
        F.col(date_column).isNull().alias("undated"), date_column, value_column
    )
    return F.max(candidate if condition is None else F.when(condition, candidate))
