"""Monthly completeness and freshness metrics for the coverage extracts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.dates import month_number, month_start
from riskframe.functions.values import total
from riskframe.lapse.coverage import monthly_changes
from riskframe.operators.ordering import with_preceding_max
from riskframe.sources.literals import literal_table
from riskframe.sources.monthly import MonthlyTable
from riskframe.sources.schemas import INT, schema

# 2 ** 14 registers give a standard error of 0.8% in 8 KB.
SKETCH_PRECISION = 14


def compute_control_totals(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the row count, distinct policy count and sum insured used to reconcile outputs."""
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("policyid").alias("policy_count"),
        total("sumins").alias("sumins"),
    )


def compute_landing_totals(landed: DataFrame) -> DataFrame:
    """Compute control totals of streamed changes; ``change_count < row_count`` means duplicates."""
    return landed.groupBy("ym").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("change_id").alias("change_count"),
        F.count_distinct("policyid").alias("policy_count"),
        total("sumins").alias("sumins"),
    )


def compute_monthly_totals(table: MonthlyTable, months: Iterable[int]) -> DataFrame:
    """Compute control totals for each of ``months``, with zeros for months that have no data."""
    months = sorted(set(months))
    month_spine = literal_table(table.spark, [(ym,) for ym in months], schema(ym=INT))
    stored = table.read(months).withColumnRenamed(table.month_column, "ym")
    return (
        month_spine.withColumn("month_start", month_start("ym"))
        .join(compute_control_totals(stored, "ym"), "ym", "left")
        .fillna(0)
    )


def find_late_postings(changes: DataFrame) -> DataFrame:
    """Count each month's late-arriving changes: those posted after a change from a later month.

    A month-end extract would have missed these rows, so the month needs a rerun.
    """
    postings = monthly_changes(changes).select(
        "change_id", "policyid", "ym", month_number("ym").alias("month")
    )
    delay = F.greatest(F.col("month_reached") - F.col("month"), F.lit(0))
    return (
        with_preceding_max(postings, "change_id", "month", "month_reached")
        .groupBy("ym")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(delay > 0).alias("late_rows"),
            F.count_distinct(F.when(delay > 0, F.col("policyid"))).alias(
                "late_policies"
            ),
            F.max(delay).alias("max_delay_months"),
        )
    )


def estimate_distinct_counts(changes: DataFrame) -> DataFrame:
    """Estimate distinct policies and clients changed per month, and cumulative distinct clients.

    Only HyperLogLog sketches are shuffled, and the running count merges one sketch per month.
    """
    running_window = Window.orderBy("ym").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    clients_to_date = F.hll_union_agg("clients").over(running_window)
    return (
        monthly_changes(changes)
        .groupBy("ym")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("policyid", SKETCH_PRECISION).alias("policies"),
            F.hll_sketch_agg("lifcnum", SKETCH_PRECISION).alias("clients"),
        )
        .select(
            "ym",
            "row_count",
            F.hll_sketch_estimate("policies").alias("policy_count"),
            F.hll_sketch_estimate("clients").alias("client_count"),
            F.hll_sketch_estimate(clients_to_date).alias("clients_to_date"),
        )
    )
