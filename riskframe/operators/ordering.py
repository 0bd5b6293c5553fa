"""Exact global ranks and running aggregates without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.values import ColumnOrName, as_column, or_zero
from riskframe.sources.scratch import materialize

_ID_BITS = 64


def with_positions(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add ``position`` (the zero-based rank within the group) and ``population`` (the group size).

    ``order`` must be unique within each ``by`` group. If ``weight`` is given, that column is summed
    instead of counting rows.

    The rows are range-partitioned about evenly, so a large group spans several partitions, and each
    partition is counted independently. Only one subtotal per partition and group is accumulated
    across partitions. The partitioned data is materialized because the range bounds are sampled
    and must not change between the two reads or after an executor is lost.
    """
    partitioned_df = df.repartitionByRange(*by, *order)
    if weight:
        materialized_df = _materialize_range_partitions(partitioned_df, by)
        partition_window = Window.partitionBy("_part").orderBy(*order)
        local_position = F.sum(weight).over(
            partition_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        joined_df = materialized_df.join(
            _compute_partition_offsets(materialized_df, by, F.sum(weight)), "_part"
        )
    else:
        # The generated IDs are consecutive within a partition, which avoids a second shuffle.
        sorted_df = partitioned_df.sortWithinPartitions(*by, *order)
        materialized_df = _materialize_range_partitions(
            sorted_df.withColumn("_id", F.monotonically_increasing_id()), by
        )
        local_position = F.col("_id") - F.col("_first_id")
        offsets_df = _compute_partition_offsets(
            materialized_df, by, F.count("*"), F.min("_id").alias("_first_id")
        )
        # Materialize the offsets so Spark knows their size when deciding whether to broadcast.
        joined_df = materialized_df.join(materialize(offsets_df, "offsets"), "_part")
    position = F.col("_offset") + or_zero(local_position)
    return joined_df.select(*df.columns, position.alias("position"), "population")


def rank_bucket(
    position: ColumnOrName, population: ColumnOrName, num_buckets: int = 10
) -> Column:
    """Assign positions 0 to n - 1 to equal-width, right-closed buckets 1 to ``num_buckets``.

    Unlike ``ntile``, this spreads the larger buckets out: 25 rows give 3,2,3,2,3,2,2,3,2,3.
    It fails unless there are more rows than buckets, since the bucket edges would repeat.
    """
    position = as_column(position)
    max_position = as_column(population) - 1
    bucket = F.greatest(
        F.lit(1),
        integer_divide(position * num_buckets + max_position - 1, max_position),
    )
    too_few_rows_error = F.raise_error(
        f"{num_buckets} rank buckets need at least {num_buckets + 1} rows"
    )
    return (
        F.when(max_position >= num_buckets, bucket)
        .otherwise(too_few_rows_error)
        .cast("int")
    )


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, which stays exact for counts too large for a double."""
    return F.call_function("div", dividend, divisor)


def with_preceding_max(
    df: DataFrame,
    id_column: str,
    value_column: str,
    output_column: str,
    block_bits: int = 16,
) -> DataFrame:
    """Add ``output_column``: the maximum of ``value_column`` over all rows with a smaller ID.

    ``id_column`` must hold unique 64-bit IDs. IDs that differ only in their lowest ``block_bits``
    bits form a block, so no block can exceed ``2 ** block_bits`` rows. Each block is scanned
    independently, and the maximum before each block is computed recursively from the block maxima.
    """

    def compute_prefix_max(level_df: DataFrame, id_bits: int) -> DataFrame:
        preceding_window = Window.orderBy(id_column).rowsBetween(
            Window.unboundedPreceding, -1
        )
        if id_bits <= block_bits:
            return level_df.withColumn(
                output_column, F.max(value_column).over(preceding_window)
            )
        block_id = F.shiftright(id_column, block_bits)
        block_max_df = level_df.groupBy(block_id.alias(id_column)).agg(
            F.max(value_column).alias(value_column)
        )
        if level_df is df:
            block_max_df = materialize(block_max_df, "block-maxima")
        preceding_max_df = compute_prefix_max(
            block_max_df, id_bits - block_bits
        ).select(
            F.col(id_column).alias("_block"), F.col(output_column).alias("_carried")
        )
        local_max = F.max(value_column).over(preceding_window.partitionBy("_block"))
        return (
            level_df.withColumn("_block", block_id)
            .join(preceding_max_df, "_block")
            .select(
                *level_df.columns,
                F.greatest(local_max, "_carried").alias(output_column),
            )
        )

    return compute_prefix_max(df, _ID_BITS)


def _materialize_range_partitions(
    partitioned_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Materialize the rows and add ``_part``, a struct of the group keys and range partition ID."""
    materialized_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id()), "ranges"
    )
    return materialized_df.withColumn("_part", F.struct(*by, "_range"))


def _compute_partition_offsets(
    df: DataFrame, by: Sequence[str], size_agg: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute each ``_part``'s offset within its group, and the group total, using ``size_agg``."""
    group_window = Window.partitionBy(*(F.col("_part")[name] for name in by))
    sizes_df = df.groupBy("_part").agg(size_agg.alias("_size"), *extra_aggs)
    return sizes_df.withColumns(
        {
            "_offset": F.sum("_size").over(group_window.orderBy("_part"))
            - F.col("_size"),
            "population": F.sum("_size").over(group_window),
        }
    )
