"""Data quality queries on the model's inputs and labels."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.queries.applications import (
    AGE_AND_BMI_SQL,
    APPLICATION_SPINE_SQL,
    APPLICATIONS_SQL,
    TOBACCO_FEATURES_SQL,
)
from riskframe.queries.claims import CLAIM_LABELS_SQL, CLIENT_LABELS_SQL
from riskframe.queries.features import CLEAN_FEATURES_SQL, RAW_FEATURES_SQL
from riskframe.queries.parameters import RUN_DATE
from riskframe.sources.extracts import Extracts
from riskframe.underwriting import audits, experience
from riskframe.underwriting.applications import applicants
from riskframe.underwriting.claims import label_claims, aggregate_labels_by_client
from riskframe.underwriting.features import build_core_features, raw_features
from riskframe.underwriting.questionnaire import with_questionnaire_features


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each model column's nulls before cleaning, with its null handling (fill or drop)."""
    return audits.profile_nulls(raw_features(Extracts(spark, data_dir), RUN_DATE))


FEATURE_NULL_PROFILE_SQL = f"""
SELECT column_name, row_count, row_count - filled AS null_count,
    null_count / nullif(row_count, 0) AS null_share,
    if(column_name IN ('married_status', 'uw_decision', 'l12m_smoked', 'label1', 'average_income',
        'daily_alcohol_consumption', 'avg_daily_cig', 'agsale_pol_bad', 'agsale_risk_score',
        'productline_risk_score', 'job_historical_riskscore'), 'fill', 'drop') AS on_null
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ({RAW_FEATURES_SQL}))
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
"""


def application_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the life records dropped by each filter and those that reach the model table."""
    data = Extracts(spark, data_dir)
    return audits.summarize_attrition(
        audits.classify_life_outcomes(data, build_core_features(data))
    )


APPLICATION_ATTRITION_SQL = f"""
WITH saved AS (FROM proposals WHERE updated_date IS NOT NULL AND proposal_num IS NOT NULL),
newest AS (SELECT max(proposal_id) AS proposal_id FROM saved GROUP BY proposal_num),
funnel(stage, outcome, entering) AS (
    SELECT 1, 'no_proposal', count(*) FROM lives
    UNION ALL SELECT 2, 'draft', count(*) FROM lives JOIN proposals USING (proposal_id)
    UNION ALL SELECT 3, 'superseded', count(*) FROM lives JOIN saved USING (proposal_id)
    UNION ALL SELECT 4, 'no_life_seq', count(*) FROM lives JOIN newest USING (proposal_id)
    UNION ALL SELECT 5, 'repeated_life', count(life_seq) FROM lives JOIN newest USING (proposal_id)
    UNION ALL SELECT 6, 'bad_birth_date', count(*) FROM ({APPLICATIONS_SQL})
    UNION ALL SELECT 7, 'missing_feature', count(*) FROM ({AGE_AND_BMI_SQL})
    UNION ALL SELECT 8, 'kept', count(*) FROM ({CLEAN_FEATURES_SQL})
)
SELECT stage, outcome, entering - lead(entering, 1, 0) OVER (ORDER BY stage) AS row_count
FROM funnel
"""


def broken_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and orphaned values of each foreign key in the raw extracts."""
    return audits.check_referential_integrity(Extracts(spark, data_dir))


def _foreign_key_audit_sql(source: str, target: str) -> str:
    return f"""
    SELECT '{source}' AS link, count(*) AS row_count, count(*) - count(value) AS null_rows,
        count(value) FILTER (NOT known) AS orphan_rows,
        count(DISTINCT value) FILTER (NOT known) AS orphan_keys
    FROM (
        SELECT {source} AS value,
            EXISTS (FROM {target.split(".")[0]} WHERE {target} = {source}) AS known
        FROM {source.split(".")[0]}
    )
    """


BROKEN_LINK_AUDIT_SQL = "UNION ALL".join(
    _foreign_key_audit_sql(*fk) for fk in audits.FOREIGN_KEYS.items()
)


def repeated_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicate rows in each extract that has no primary key."""
    return audits.count_duplicate_rows(Extracts(spark, data_dir))


REPEATED_ROW_AUDIT_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS row_count,
        (SELECT count(*) FROM {name}) - count(*) AS surplus_rows, max(copies) AS most_copies
    FROM (SELECT *, count(*) AS copies FROM {name} GROUP BY ALL)
    """ for name in audits.UNKEYED_EXTRACTS)


def tobacco_disclosure_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications that deny tobacco use the client disclosed less than a year earlier."""
    data = Extracts(spark, data_dir)
    return audits.find_tobacco_conflicts(
        with_questionnaire_features(applicants(data), data.answers)
    )


TOBACCO_DISCLOSURE_CONFLICTS_SQL = f"""
WITH replies AS (
    SELECT * FROM ({APPLICATION_SPINE_SQL})
    JOIN ({TOBACCO_FEATURES_SQL}) USING (proposal_num, life_seq)
)
SELECT d.proposal_num, d.life_seq, d.client_code, d.ym, max(a.ym) AS admitted_ym
FROM replies d JOIN replies a USING (client_code)
WHERE d.l12m_smoked = 'No' AND a.l12m_smoked = 'Yes'
    AND date_diff('month', a.proposal_date, d.proposal_date) BETWEEN 1 AND 11
GROUP BY ALL
"""


def label_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a positive label comes from another policy or a claim before the proposal."""
    data = Extracts(spark, data_dir)
    return audits.audit_label_leakage(
        applicants(data), label_claims(data.claims, data.policies)
    )


LABEL_LEAKAGE_AUDIT_SQL = f"""
SELECT ym, count(*) AS applications, count(*) FILTER (claims > 0) AS positives,
    count(*) FILTER (own > 0) AS own_policy, count(*) FILTER (earlier > 0) AS any_before,
    count(*) FILTER (earlier > 0 AND earlier = claims) AS all_before
FROM (
    SELECT a.ym, count(la_num) AS claims, count(*) FILTER (polno = policy_num) AS own,
        count(*) FILTER (eventdate < proposal_date) AS earlier
    FROM ({APPLICATION_SPINE_SQL}) a
    LEFT JOIN ({CLAIM_LABELS_SQL}) ON la_num = client_code AND label1 = 1
    WHERE a.ym IS NOT NULL GROUP BY proposal_num, life_seq, a.ym
)
GROUP BY ym
"""


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into connected components of the owner-insured graph, with claimant counts."""
    data = Extracts(spark, data_dir)
    edges = experience.build_ownership_edges(applicants(data), data.customer_records)
    labels = aggregate_labels_by_client(label_claims(data.claims, data.policies))
    return experience.find_connected_client_groups(edges, labels)


LINKED_CLIENT_GROUPS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([s.client_code, o.client_code]) AS a,
        unnest([o.client_code, s.client_code]) AS b
    FROM ({APPLICATION_SPINE_SQL}) s JOIN customer_records o ON o.customer_id = s.po_id
    WHERE s.client_code IS NOT NULL AND o.client_code IS NOT NULL
), reach(client_code, reached) AS (
    SELECT a, a FROM links
    UNION SELECT b, reached FROM reach JOIN links ON a = client_code WHERE reached < b
), members AS (SELECT client_code, min(reached) AS group_id FROM reach GROUP BY client_code)
SELECT client_code, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    count(*) FILTER (label1 = 1) OVER (PARTITION BY group_id) AS group_claimants
FROM members LEFT JOIN ({CLIENT_LABELS_SQL}) USING (client_code)
"""
