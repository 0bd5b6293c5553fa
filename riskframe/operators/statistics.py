"""Distribution summaries of a ``value`` column.

Spark's built-in ``percentile`` collects all distinct values of a group in one task. The exact
operators here compute value counts first and rank the distinct values across tasks, so groups can
be any size. The approximate operators shuffle only sketches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.values import flag, row_sum, total
from riskframe.operators.grouping import all_not_null
from riskframe.operators.joins import can_broadcast, lookup
from riskframe.operators.ordering import with_positions
from riskframe.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5

# Maximum rank error of an approximate quantile, as a fraction of the row count.
RANK_ERROR = 0.001


def describe(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return count, mean, sample stddev, min, max and interpolated quartiles per group."""
    ranked_df = _rank_distinct_values(rows, by)
    value = F.col("value")
    frequency = F.col("repeats")
    means_df = ranked_df.groupBy("group").agg(
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean")
    )
    sum_of_squares = F.sum(F.pow(value - F.col("mean"), 2) * frequency)
    return (
        _with_group_stats(ranked_df, means_df, by)
        .groupBy("group")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.max("mean").alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(frequency) - 1)).alias("std"),
            F.min(value).alias("min_value"),
            *(_quantile(p).alias(name) for name, p in QUARTILES.items()),
            F.max(value).alias("max_value"),
        )
        .select(
            "group.*", "row_count", "mean", "std", "min_value", *QUARTILES, "max_value"
        )
    )


def box_statistics(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return quartiles, whiskers (the extremes within 1.5 IQR) and the outlier count per group."""
    ranked_df = _rank_distinct_values(rows, by)
    quartiles_df = ranked_df.groupBy("group").agg(
        *(_quantile(p).alias(name) for name, p in QUARTILES.items())
    )
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = F.col("value").between(
        F.col("q1") - max_whisker_length, F.col("q3") + max_whisker_length
    )
    return (
        _with_group_stats(ranked_df, quartiles_df, by)
        .groupBy("group", *QUARTILES)
        .agg(
            F.sum("repeats").alias("row_count"),
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            total(F.when(~is_inlier, F.col("repeats"))).alias("outliers"),
        )
        .select(
            "group.*",
            "row_count",
            *QUARTILES,
            "whisker_low",
            "whisker_high",
            "outliers",
        )
    )


def histogram(rows: DataFrame, bins: int = 10) -> DataFrame:
    """Count rows in equal-width bins from the minimum to the maximum value, inclusive.

    Empty bins have a count of 0. A single distinct value gets a range of width 1, and input with
    no non-null values produces no bins.
    """
    counts_df = materialize(
        rows.where(all_not_null("value")).groupBy("value").count(), "value-counts"
    )
    low, high = counts_df.agg(F.min("value"), F.max("value")).first()
    num_output_bins = 0 if low is None else bins
    if low == high:
        low, high = (low or 0) - 0.5, (high or 0) + 0.5
    value_range = float(high - low)

    bin_number = F.least(
        F.floor((F.col("value") - low) * bins / value_range) + 1, F.lit(bins)
    )
    all_bins_df = rows.sparkSession.range(
        1, num_output_bins + 1, numPartitions=1
    ).select("id", F.lit(0))
    return (
        counts_df.select(bin_number.alias("bin"), "count")
        .union(all_bins_df)
        .groupBy(F.col("bin").cast("int").alias("bin"))
        .agg(F.sum("count").alias("row_count"))
        .select(
            "bin",
            (low + (F.col("bin") - 1) * value_range / bins).alias("bin_low"),
            (low + F.col("bin") * value_range / bins).alias("bin_high"),
            "row_count",
        )
        .orderBy("bin")
    )


def approx_quartiles(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's exact count and non-interpolated quartiles within ``RANK_ERROR``."""
    estimates = F.percentile_approx(
        "value", list(QUARTILES.values()), int(1 / RANK_ERROR)
    )
    return rows.groupBy(*by).agg(
        F.count("value").alias("row_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
    )


def with_approx_deciles(rows: DataFrame, column: str) -> DataFrame:
    """Add ``decile`` (1 to 10) using edges within ``RANK_ERROR``. Equal values share a decile."""
    rows = materialize(rows, "banded")
    edges = rows.approxQuantile(
        column, [decile / 10 for decile in range(1, 10)], RANK_ERROR
    )
    return rows.withColumn(
        "decile", row_sum([F.lit(1), *(flag(F.col(column) > e) for e in edges)])
    )


def _rank_distinct_values(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's distinct values with their count (``repeats``) and first ``position``."""
    counts_df = (
        rows.where(all_not_null("value"))
        .groupBy(*by, "value")
        .agg(F.count("*").alias("repeats"))
    )
    ranked_df = with_positions(counts_df, ["value"], by, weight="repeats")
    return ranked_df.withColumn("group", F.struct(*by))


def _with_group_stats(
    ranked_df: DataFrame, stats_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join the ranked values to ``stats_df``, which has one row per group.

    The statistics are materialized and counted first. Adaptive query execution would only choose a
    broadcast after shuffling the values by group, which sends each whole group to a single task.
    """
    stats_df = materialize(stats_df, "group-figures") if by else stats_df
    should_broadcast = not by or can_broadcast(stats_df)
    return lookup(
        ranked_df,
        F.broadcast(stats_df) if should_broadcast else stats_df,
        "group",
        "inner",
    )


def _quantile(p: float) -> Column:
    """Return an aggregate that linearly interpolates ranked values at position ``p * (n - 1)``."""
    target_position = (F.col("population") - 1) * p
    lower_value = F.max(
        F.when(F.col("position") <= F.floor(target_position), F.col("value"))
    )
    upper_value = F.max(
        F.when(F.col("position") <= F.ceil(target_position), F.col("value"))
    )
    return lower_value + (upper_value - lower_value) * F.max(
        target_position - F.floor(target_position)
    )
