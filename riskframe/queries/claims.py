"""Queries on claims and their labels."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources.extracts import Extracts
from riskframe.underwriting import experience
from riskframe.underwriting.claims import (
    LABELS,
    label_claims,
    aggregate_labels_by_client,
    add_claim_timing,
)

_CLAIM_COLUMNS = ("polno", "agentnumber", "la_num", "claimtype", "eventdate", "ym")


def claim_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of months from policy issue to each claim event."""
    data = Extracts(spark, data_dir)
    timing_df = add_claim_timing(data.claims, data.policies)
    return timing_df.select(*_CLAIM_COLUMNS, "issue_date", "month_diff", "derived")


CLAIM_TIMING_SQL = """
SELECT * FROM (
    SELECT polno, agentnumber, la_num, claimtype, eventdate,
        strftime(eventdate, '%Y%m')::INT AS ym, issue_date,
        coalesce(c.month_diff, ceil((epoch_us(eventdate) - epoch_us(issue_date)) / 2629746e6) + 0)
            AS month_diff,
        (c.month_diff IS NULL)::INT AS derived
    FROM claims c LEFT JOIN policies ON policyid = polno
)
WHERE polno IS NOT NULL AND eventdate IS NOT NULL AND month_diff IS NOT NULL
"""


def claim_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each claim as early or not, and as medical, death or other."""
    data = Extracts(spark, data_dir)
    labeled_claims = label_claims(data.claims, data.policies)
    return labeled_claims.select(
        *_CLAIM_COLUMNS, "month_diff", "claim12", "claim24", "ds_claimtype", *LABELS
    )


CLAIM_LABELS_SQL = f"""
SELECT polno, agentnumber, la_num, claimtype, eventdate, ym, month_diff,
    (month_diff BETWEEN 0 AND 12)::INT AS claim12,
    (month_diff BETWEEN 0 AND 24)::INT AS claim24,
    if(NOT regexp_matches(claimtype, 'MED|CIL'), 'life', 'medci') AS ds_claimtype,
    if(regexp_matches(claimtype, 'MED|CIL'), claim24, 0) AS label1,
    if(claimtype LIKE '%TPD%', 0, label1) AS label2,
    if(claimtype = 'DTH ', claim24, 0) AS label3,
    claim24 - label3 AS label4
FROM ({CLAIM_TIMING_SQL})
"""


def client_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four early-claim labels for each client with a claim."""
    data = Extracts(spark, data_dir)
    labeled_claims = label_claims(data.claims, data.policies)
    return aggregate_labels_by_client(labeled_claims).select("client_code", *LABELS)


CLIENT_LABELS_SQL = f"""
SELECT la_num AS client_code, max(label1) AS label1, max(label2) AS label2, max(label3) AS label3,
    max(label4) AS label4
FROM ({CLAIM_LABELS_SQL}) WHERE la_num IS NOT NULL GROUP BY la_num
"""


def top_agents_by_early_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 agents by number of early medical claims."""
    data = Extracts(spark, data_dir)
    return experience.get_top_agents(
        label_claims(data.claims, data.policies), data.policies
    )


TOP_AGENTS_BY_EARLY_CLAIMS_SQL = f"""
SELECT *, early_claims / nullif(policies_sold, 0) AS claims_per_policy
FROM (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, agentnumber))::INT AS agent_rank,
        agentnumber AS agent_code, count(*) AS early_claims, count(DISTINCT la_num) AS claimants,
        (SELECT count(*) FROM policies WHERE agentid_agsale = agentnumber) AS policies_sold
    FROM ({CLAIM_LABELS_SQL}) WHERE label1 = 1 AND agentnumber IS NOT NULL GROUP BY agentnumber
)
WHERE agent_rank <= 20
"""


def early_claim_emergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative early medical claim rates over each monthly issue cohort's first 24 months."""
    data = Extracts(spark, data_dir)
    return experience.compute_claim_emergence(
        label_claims(data.claims, data.policies), data.policies
    )


EARLY_CLAIM_EMERGENCE_SQL = f"""
SELECT strftime(issue_date, '%Y%m')::INT AS issue_ym, step::INT AS policy_month,
    count(*) AS cohort_policies,
    count(*) FILTER (first_month = step) AS first_claims,
    count(*) FILTER (first_month <= step) AS cumulative_claims,
    cumulative_claims / cohort_policies AS cumulative_rate
FROM (SELECT *, unnest(range(25)) AS step FROM policies WHERE issue_date IS NOT NULL)
LEFT JOIN (
    SELECT polno, min(ceil(month_diff)) AS first_month
    FROM ({CLAIM_LABELS_SQL}) WHERE label1 = 1 GROUP BY polno
) ON polno = policyid
GROUP BY issue_ym, step
"""
