"""Monthly rider counts and sums insured per policy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.values import or_zero, recode, row_sum, total
from riskframe.operators.grouping import all_not_null
from riskframe.sources.schemas import DOUBLE, INT, LONG, schema

# The feature column that each rider type counts toward.
RIDER_GROUPS = {
    "ADD": "accident_r",
    "CIR": "ci_r",
    "HCR": "health_r",
    "HSR": "health_r",
    "TLR": "term_r",
}
NAMED_GROUPS = tuple(dict.fromkeys(RIDER_GROUPS.values()))
OTHER_GROUP = "other_r"
RIDER_COLUMNS = (*NAMED_GROUPS, OTHER_GROUP)

PRODUCT_HISTORY = schema(
    ym=INT,
    policyid=LONG,
    **dict.fromkeys(RIDER_COLUMNS, LONG),
    sumins=DOUBLE,
    rider_flag=LONG
)


def rider_group(group: Column) -> Column:
    """``group`` if it is a named one, else that of all other riders; null on a basic cover."""
    return F.when(group.isin(*NAMED_GROUPS), group).when(
        all_not_null("rider_type"), OTHER_GROUP
    )


def product_history(changes: DataFrame, *more_aggregates: Column) -> DataFrame:
    """Per month and policy, the riders by group and the sum insured over that month's changes.

    A group without rows is null rather than 0, and ``rider_flag`` totals the groups. It is one
    aggregate, so a group scheme's rows shrink before the shuffle.
    """
    in_group = (
        F.sum(F.when(F.col("rider_group") == group, or_zero("rider_flag"))).alias(group)
        for group in RIDER_COLUMNS
    )
    return (
        changes.where(all_not_null("policyid"))
        .withColumn("rider_group", rider_group(recode("rider_type", RIDER_GROUPS)))
        .groupBy("ym", "policyid")
        .agg(*in_group, total("sumins").alias("sumins"), *more_aggregates)
        .withColumn("rider_flag", row_sum(RIDER_COLUMNS))
    )
