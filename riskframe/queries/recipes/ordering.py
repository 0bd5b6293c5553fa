"""Latest-record, running total and ranking recipes. No window spans a skewed key's raw rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.dates import year_month
from riskframe.operators import grouping
from riskframe.operators.grouping import all_not_null
from riskframe.operators.ordering import rank_bucket, with_positions
from riskframe.sources.extracts import Extracts


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record (highest ``customer_id``) for each client."""
    records = Extracts(spark, data_dir).customer_records.where(
        all_not_null("client_code")
    )
    return grouping.latest_per_key(records, ["client_code"], order=["customer_id"])


LATEST_PER_KEY_SQL = """
SELECT * FROM customer_records WHERE customer_id IN (
    SELECT max(customer_id) FROM customer_records WHERE client_code IS NOT NULL GROUP BY client_code
)
"""


def _load_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    policies = Extracts(spark, data_dir).policies.where(
        all_not_null("agentid_agsale", "issue_date")
    )
    return policies.groupBy(
        F.col("agentid_agsale").alias("agent_code"),
        year_month("issue_date").alias("ym"),
    ).agg(F.count("*").alias("sold"))


_MONTHLY_SALES_SQL = """
WITH sales AS (
    SELECT agentid_agsale AS agent_code, strftime(issue_date, '%Y%m')::INT AS ym, count(*) AS sold
    FROM policies WHERE agentid_agsale IS NOT NULL AND issue_date IS NOT NULL GROUP BY 1, 2
)
"""


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's monthly policy sales and their running total."""
    running_total = F.sum("sold").over(Window.partitionBy("agent_code").orderBy("ym"))
    return _load_monthly_sales(spark, data_dir).withColumn(
        "sold_to_date", running_total
    )


RUNNING_SUM_SQL = f"""
{_MONTHLY_SALES_SQL}
SELECT *, (SELECT sum(sold) FROM sales WHERE agent_code = s.agent_code AND ym <= s.ym)::BIGINT
    AS sold_to_date
FROM sales s
"""


def lag_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's monthly sales with the count from their previous month with a sale."""
    previous_sales = F.lag("sold").over(Window.partitionBy("agent_code").orderBy("ym"))
    return _load_monthly_sales(spark, data_dir).withColumn(
        "sold_before", previous_sales
    )


LAG_VALUE_SQL = f"""
{_MONTHLY_SALES_SQL}
SELECT *, (SELECT arg_max(sold, ym) FROM sales WHERE agent_code = s.agent_code AND ym < s.ym)
    AS sold_before
FROM sales s
"""


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's cumulative sales by month as a share of their total sales."""
    total_sales = F.sum("sold").over(Window.partitionBy("agent_code"))
    return running_sum(spark, data_dir).withColumn(
        "share_of_book", F.col("sold_to_date") / total_sales
    )


SHARE_OF_TOTAL_SQL = f"""
SELECT *, sold_to_date / max(sold_to_date) OVER (PARTITION BY agent_code) AS share_of_book
FROM ({RUNNING_SUM_SQL})
"""


def global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each proposal version an exact, zero-based global rank by yearly premium."""
    premiums = (
        Extracts(spark, data_dir)
        .proposals.where(all_not_null("ape"))
        .select("proposal_id", "ape")
    )
    return with_positions(premiums, order=["ape", "proposal_id"])


GLOBAL_RANK_SQL = """
SELECT proposal_id, ape, row_number() OVER (ORDER BY ape, proposal_id) - 1 AS position,
    count(*) OVER () AS population
FROM proposals WHERE ape IS NOT NULL
"""


def rank_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each proposal version an exact decile by yearly premium."""
    decile = rank_bucket("position", "population").alias("decile")
    return global_rank(spark, data_dir).select("proposal_id", "ape", decile)


RANK_BUCKETS_SQL = f"""
SELECT proposal_id, ape, min(k)::INT AS decile
FROM (SELECT *, unnest(range(1, 11)) AS k FROM ({GLOBAL_RANK_SQL}))
WHERE position <= k * (population - 1) // 10 GROUP BY proposal_id, ape
"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort components by sum assured in descending order, with nulls last."""
    components = Extracts(spark, data_dir).components
    return components.select("component_id", "component_code", "sum_assured").orderBy(
        F.desc_nulls_last("sum_assured"), "component_id"
    )


SORT_ROWS_SQL = """
SELECT component_id, component_code, sum_assured FROM components
ORDER BY sum_assured DESC NULLS LAST, component_id
"""


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 requested covers by sum assured. Each task keeps only its local top 20."""
    return sort_rows(spark, data_dir).limit(20)


TOP_K_SQL = f"{SORT_ROWS_SQL} LIMIT 20"
