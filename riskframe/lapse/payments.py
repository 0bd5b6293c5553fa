"""Point-in-time premium payment history for each policy at each month end."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.dates import (
    month_from_number,
    month_number,
    month_start,
    year_month,
)
from riskframe.functions.values import total
from riskframe.months import MonthRange, add_months
from riskframe.operators.grouping import all_not_null
from riskframe.session import compute_task_count
from riskframe.sources.schemas import DOUBLE, INT, LONG, schema

WINDOW_MONTHS = 12

PAYMENT_HISTORY = schema(
    ym=INT,
    policyid=LONG,
    bills=LONG,
    unpaid_bills=LONG,
    late_bills=LONG,
    max_days_late=INT,
    billed=DOUBLE,
    collected=DOUBLE,
)


def build_payment_history(payments: DataFrame, months: MonthRange) -> DataFrame:
    """Aggregate the bills due in a trailing 12-month window, per month and policy.

    A bill counts as paid only from its payment month onward, so later payments never change an
    earlier month's row. While it is unpaid, its days late are counted up to the month end.

    Bills are pre-aggregated by due and paid date, which bounds the row count of large group schemes.
    They are exploded to their twelve months only after the last shuffle, whose partitions are sized
    for the exploded row count.
    """
    lookback = MonthRange(add_months(months.start, 1 - WINDOW_MONTHS), months.end)
    bills = payments.where(
        all_not_null("policyid") & lookback.period.contains("due_date")
    )
    estimated_rows = bills.count() * min(len(list(months)), WINDOW_MONTHS)
    date_cols = (F.to_date(name).alias(name) for name in ("due_date", "paid_date"))
    daily_totals = bills.groupBy("policyid", *date_cols).agg(
        F.count("*").alias("bills"),
        F.sum("amount_due").alias("amount_due"),
        F.sum("amount_paid").alias("amount_paid"),
    )
    due_month = month_number(year_month("due_date"))
    start = F.greatest(due_month, month_number(F.lit(months.start)))
    end = F.least(due_month + (WINDOW_MONTHS - 1), month_number(F.lit(months.end)))
    is_paid = F.coalesce(year_month("paid_date") <= F.col("ym"), F.lit(False))
    delay_end_date = F.when(is_paid, F.col("paid_date")).otherwise(
        F.last_day(month_start("ym"))
    )
    return (
        daily_totals.repartition(
            compute_task_count(payments.sparkSession, estimated_rows), "policyid"
        )
        .withColumn("month", F.explode(F.when(start <= end, F.sequence(start, end))))
        .withColumn("ym", month_from_number("month"))
        .withColumns({"paid": is_paid, "delay": F.datediff(delay_end_date, "due_date")})
        .groupBy("ym", "policyid")
        .agg(
            F.sum("bills").alias("bills"),
            total(F.when(~F.col("paid"), F.col("bills"))).alias("unpaid_bills"),
            total(F.when(F.col("delay") > 0, F.col("bills"))).alias("late_bills"),
            F.greatest(F.max("delay"), F.lit(0)).alias("max_days_late"),
            total("amount_due").alias("billed"),
            total(F.when(F.col("paid"), F.col("amount_paid"))).alias("collected"),
        )
    )
