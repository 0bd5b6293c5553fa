"""Aggregation and reshaping recipes. Rows with a null grouping key are excluded."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.values import flag, total
from riskframe.operators.grouping import all_not_null
from riskframe.operators.statistics import describe
from riskframe.sources.extracts import Extracts
from riskframe.underwriting.baskets import baskets

# In force, lapsed, surrendered and cancelled.
COVER_STATUSES = ("IF", "LA", "SU", "CF")


def _group_by_non_null(df: DataFrame, *keys: str) -> GroupedData:
    return df.where(all_not_null(*keys)).groupBy(*keys)


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum claim amounts per policy, returning 0 if all of its amounts are null."""
    return _group_by_non_null(Extracts(spark, data_dir).claims, "polno").agg(
        total("totalamount").alias("claimed")
    )


GROUP_SUM_SQL = """
SELECT polno, coalesce(sum(totalamount), 0) AS claimed
FROM claims WHERE polno IS NOT NULL GROUP BY polno
"""


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many times each question was asked and answered."""
    return _group_by_non_null(
        Extracts(spark, data_dir).answers, "question_locator"
    ).agg(F.count("*").alias("asked"), F.count("answer").alias("answered"))


GROUP_COUNT_SQL = """
SELECT question_locator, count(*) AS asked, count(answer) AS answered
FROM answers WHERE question_locator IS NOT NULL GROUP BY question_locator
"""


def group_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum requested sum assured per component code."""
    return _group_by_non_null(
        Extracts(spark, data_dir).components, "component_code"
    ).agg(F.min("sum_assured").alias("smallest"), F.max("sum_assured").alias("largest"))


GROUP_MIN_MAX_SQL = """
SELECT component_code, min(sum_assured) AS smallest, max(sum_assured) AS largest
FROM components WHERE component_code IS NOT NULL GROUP BY component_code
"""


def group_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each claimant has any accident claim and whether they have any paid claim."""
    return _group_by_non_null(Extracts(spark, data_dir).claims, "la_num").agg(
        F.max(flag(F.col("accident") == "Y")).alias("any_accident"),
        F.max(flag(F.col("claimstatus") == "Paid")).alias("any_paid"),
    )


GROUP_ANY_SQL = """
SELECT la_num, if(bool_or(accident = 'Y'), 1, 0) AS any_accident,
    if(bool_or(claimstatus = 'Paid'), 1, 0) AS any_paid
FROM claims WHERE la_num IS NOT NULL GROUP BY la_num
"""


def group_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each life's raw rider codes into a comma-separated string, keeping duplicates."""
    riders = Extracts(spark, data_dir).components.where(
        all_not_null("la_info_id", "component_code")
    )
    return baskets(riders, "la_info_id").select("la_info_id", "basket")


GROUP_CONCAT_SQL = """
SELECT la_info_id, string_agg(component_code, ',' ORDER BY component_code) AS basket
FROM components WHERE la_info_id IS NOT NULL AND component_code IS NOT NULL GROUP BY la_info_id
"""


def group_concat_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each policy's distinct historical cover statuses, separated by commas."""
    changes = Extracts(spark, data_dir).coverages.where(all_not_null("statcode"))
    statuses = F.array_join(F.sort_array(F.collect_set("statcode")), ",")
    return _group_by_non_null(changes, "policyid").agg(statuses.alias("statuses"))


GROUP_CONCAT_DISTINCT_SQL = """
SELECT policyid, string_agg(DISTINCT statcode, ',' ORDER BY statcode) AS statuses
FROM coverages WHERE policyid IS NOT NULL AND statcode IS NOT NULL GROUP BY policyid
"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate claims across all columns."""
    return Extracts(spark, data_dir).claims.distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM claims"


def pivot_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot total sum insured per cover code by status; missing combinations are null."""
    by_code = _group_by_non_null(Extracts(spark, data_dir).coverages, "crtable")
    sums = by_code.pivot("statcode", list(COVER_STATUSES)).sum("sumins")
    return sums.withColumnsRenamed(
        {code: f"sumins_{code.lower()}" for code in COVER_STATUSES}
    )


PIVOT_SUM_SQL = """
SELECT crtable,
    sum(sumins) FILTER (statcode = 'IF') AS sumins_if,
    sum(sumins) FILTER (statcode = 'LA') AS sumins_la,
    sum(sumins) FILTER (statcode = 'SU') AS sumins_su,
    sum(sumins) FILTER (statcode = 'CF') AS sumins_cf
FROM coverages WHERE crtable IS NOT NULL GROUP BY crtable
"""


def crosstab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accident and non-accident claims per claim type, with their combined total."""
    return (
        _group_by_non_null(Extracts(spark, data_dir).claims, "claimtype")
        .agg(
            F.count_if(F.col("accident") == "Y").alias("accidents"),
            F.count_if(F.col("accident") == "N").alias("other_causes"),
        )
        .withColumn("total", F.col("accidents") + F.col("other_causes"))
    )


CROSSTAB_COUNTS_SQL = """
SELECT claimtype, count(*) FILTER (accident = 'Y') AS accidents,
    count(*) FILTER (accident = 'N') AS other_causes,
    count(*) FILTER (accident IN ('Y', 'N')) AS total
FROM claims WHERE claimtype IS NOT NULL GROUP BY claimtype
"""


def unpivot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each legacy decision's four client columns into rows, keeping nulls."""
    decisions = Extracts(spark, data_dir).legacy_decisions
    client_cols = [name for name in decisions.columns if name.startswith("client_num")]
    return decisions.unpivot(
        ["proposal_num", "decision_code"], client_cols, "cell", "client"
    )


UNPIVOT_COLUMNS_SQL = """
SELECT proposal_num, decision_code, cell, client FROM legacy_decisions
UNPIVOT INCLUDE NULLS (client FOR cell IN (client_num1, client_num2, client_num3, client_num4))
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new engine's runs by final decision."""
    runs = Extracts(spark, data_dir).engine_outcomes
    return _group_by_non_null(runs, "final_decision").agg(F.count("*").alias("runs"))


VALUE_COUNTS_SQL = """
SELECT final_decision, count(*) AS runs
FROM engine_outcomes WHERE final_decision IS NOT NULL GROUP BY final_decision
"""


def global_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, total amount, mean amount and accident rate across all claims."""
    return Extracts(spark, data_dir).claims.agg(
        F.count("*").alias("claims"),
        total("totalamount").alias("claimed"),
        F.avg("totalamount").alias("mean_claim"),
        F.avg(flag(F.col("accident") == "Y")).alias("accident_rate"),
    )


GLOBAL_AGGREGATES_SQL = """
SELECT count(*) AS claims, coalesce(sum(totalamount), 0) AS claimed, avg(totalamount) AS mean_claim,
    avg(if(accident = 'Y', 1, 0)) AS accident_rate
FROM claims
"""


def group_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, of claim amounts per claim type."""
    claims = Extracts(spark, data_dir).claims.where(all_not_null("claimtype"))
    return describe(claims.withColumnRenamed("totalamount", "value"), by=["claimtype"])


GROUP_DESCRIBE_SQL = """
SELECT claimtype, count(*) AS row_count, avg(totalamount) AS mean, stddev_samp(totalamount) AS std,
    min(totalamount) AS min_value, quantile_cont(totalamount, 0.25) AS q1,
    quantile_cont(totalamount, 0.5) AS median, quantile_cont(totalamount, 0.75) AS q3,
    max(totalamount) AS max_value
FROM claims WHERE claimtype IS NOT NULL AND totalamount IS NOT NULL GROUP BY claimtype
"""
