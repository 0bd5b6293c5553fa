"""Queries on underwriting decisions and how they compare with subsequent claims."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.queries.applications import APPLICATION_SPINE_SQL
from riskframe.queries.claims import CLAIM_TIMING_SQL, CLIENT_LABELS_SQL
from riskframe.queries.products import HEALTH_PRODUCT_FLAG_SQL
from riskframe.sources.extracts import Extracts
from riskframe.underwriting import decisions, experience, labels
from riskframe.underwriting.applications import APPLICATION_KEY
from riskframe.underwriting.claims import LABELS

_RISK_FLAGS = ("earlyclaim", "uwrisk", "me_requested")


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag applications with an early claim, an adverse decision or a requested medical exam."""
    flagged = labels.build_flagged_applications(Extracts(spark, data_dir))
    return flagged.select(*APPLICATION_KEY, *_RISK_FLAGS)


RISK_FLAGS_SQL = f"""
SELECT proposal_num, a.life_seq,
    if(client_code IN (SELECT la_num FROM ({CLAIM_TIMING_SQL}) WHERE month_diff BETWEEN 0 AND 24),
        1, 0) AS earlyclaim,
    if(a.uw_decision IN ('CA', 'PP', 'PP1', 'PP2', 'PP3', 'DC', 'DC1', 'ME/IS'), 1, 0) AS uwrisk,
    if(la_info_id IN (
        SELECT la_info_id FROM (SELECT la_info_id, unnest(exams) AS exam FROM lives)
        WHERE exam.status IS DISTINCT FROM 'Inactive'
    ), 1, 0) AS me_requested
FROM ({APPLICATION_SPINE_SQL}) a
"""


def legacy_decision_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and unpivot the legacy engine's decisions into a result and flags per life."""
    return decisions.get_legacy_outcomes(Extracts(spark, data_dir).legacy_decisions)


LEGACY_DECISION_OUTCOMES_SQL = r"""
WITH kept AS (
    FROM legacy_decisions WHERE proposal_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY proposal_num, decision_code ORDER BY
        underwriten_date DESC NULLS FIRST, decision_data DESC NULLS LAST,
        client_num1 DESC NULLS LAST, client_num2 DESC NULLS LAST,
        client_num3 DESC NULLS LAST, client_num4 DESC NULLS LAST) = 1
), results AS (
    SELECT proposal_num, left(decision_code, 1) AS life, regexp_replace(
        string_agg(decision_data, ',' ORDER BY underwriten_date NULLS LAST, decision_code),
        '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS result
    FROM kept WHERE decision_data IS NOT NULL GROUP BY 1, 2
), cells AS (
    SELECT proposal_num, underwriten_date, unnest(['1', '2', '3', '4']) AS life,
        unnest([client_num1, client_num2, client_num3, client_num4]) AS cell
    FROM kept
)
SELECT DISTINCT proposal_num, life::INT AS life_seq, underwriten_date,
    repeat('0', 8 - length(cell)) || cell AS clientcode, result AS old_decisionengine_result,
    contains(result, 'Standard')::INT AS old_decisionengine_xpress,
    contains(result, 'Refer')::INT AS old_decisionengine_refer,
    contains(result, 'Decline')::INT AS old_decisionengine_decline
FROM cells JOIN results USING (proposal_num, life) WHERE cell IS DISTINCT FROM ' '
"""


def legacy_policy_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all policies, flagging those the legacy system accepted only on special terms."""
    flagged = decisions.with_special_terms_flag(Extracts(spark, data_dir).policies)
    return flagged.select("policyid", "datime", "xpressdcs", "old_decisionengine_uwdec")


LEGACY_POLICY_FLAG_SQL = """
SELECT policyid, datime, xpressdcs,
    if(xpressdcs IN ('RAT', 'EAL', 'RHS', 'REX', 'RER', 'RCI'), 1, 0) AS old_decisionengine_uwdec
FROM policies
"""


def engine_outcome_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new engine's runs by application, flagging those that produced no codes."""
    runs = decisions.get_engine_runs(Extracts(spark, data_dir).engine_outcomes)
    return runs.select(
        *APPLICATION_KEY, "app_key", "created_date", "final_decision", "no_code"
    )


ENGINE_OUTCOME_FLAGS_SQL = """
SELECT proposal_number AS proposal_num, client_id AS life_seq,
    printf('%09d%d', proposal_number, client_id) AS app_key, created_date, final_decision,
    if(supporting_code = 'No supporting code' AND requirement_code IS NULL AND me_code IS NULL
        AND is_code IS NULL AND adjustment IS NULL, 1, 0) AS no_code
FROM engine_outcomes WHERE proposal_number IS NOT NULL AND client_id IS NOT NULL
"""


def labeled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications with risk flags, both engines' decisions, product types and labels."""
    return labels.build_labeled_applications(Extracts(spark, data_dir)).select(
        *APPLICATION_KEY,
        "client_code",
        *_RISK_FLAGS,
        "p3_decisionengine_decision",
        *decisions.LEGACY_COLUMNS,
        "pmkt_component_type",
        "ds_ps_ismedci",
        *LABELS,
    )


LABELED_APPLICATIONS_SQL = f"""
SELECT proposal_num, life_seq, client_code, earlyclaim, uwrisk, me_requested,
    final_decision AS p3_decisionengine_decision, old_decisionengine_result,
    old_decisionengine_xpress, old_decisionengine_refer, old_decisionengine_decline,
    pmkt_component_type, ds_ps_ismedci, label1, label2, label3, label4
FROM ({APPLICATION_SPINE_SQL})
JOIN ({RISK_FLAGS_SQL}) USING (proposal_num, life_seq)
JOIN ({HEALTH_PRODUCT_FLAG_SQL}) USING (proposal_num, life_seq)
LEFT JOIN (
    FROM ({ENGINE_OUTCOME_FLAGS_SQL})
    QUALIFY row_number() OVER (PARTITION BY proposal_num, life_seq
        ORDER BY created_date DESC NULLS FIRST, final_decision DESC NULLS LAST) = 1
) USING (proposal_num, life_seq)
LEFT JOIN (
    SELECT DISTINCT * EXCLUDE (underwriten_date, clientcode) FROM ({LEGACY_DECISION_OUTCOMES_SQL})
) USING (proposal_num, life_seq)
LEFT JOIN ({CLIENT_LABELS_SQL}) USING (client_code)
"""


def claim_rate_by_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute early-claim rates by decision (express or manual) and medical exam flag."""
    flagged = labels.build_flagged_applications(Extracts(spark, data_dir))
    return experience.compute_claim_rates_by_decision(flagged)


CLAIM_RATE_BY_DECISION_SQL = f"""
SELECT coalesce(uw_decision, 'xpress') AS uw_decision, me_requested, count(*) AS applications,
    count(*) / sum(count(*)) OVER () AS share, sum(earlyclaim)::BIGINT AS early_claims,
    count(*) FILTER (label1 = 1) AS positives, positives / applications AS positive_rate
FROM ({APPLICATION_SPINE_SQL})
JOIN ({RISK_FLAGS_SQL}) USING (proposal_num, life_seq)
LEFT JOIN ({CLIENT_LABELS_SQL}) USING (client_code)
GROUP BY 1, 2
"""


def decision_engine_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate legacy and new engine decisions, with early-claim counts for each pair."""
    return experience.compute_engine_agreement(
        labels.build_decided_applications(Extracts(spark, data_dir))
    )


DECISION_ENGINE_AGREEMENT_SQL = f"""
SELECT CASE WHEN old_decisionengine_result IS NULL THEN 'none'
        WHEN old_decisionengine_decline = 1 THEN 'Decline'
        WHEN old_decisionengine_refer = 1 THEN 'Refer'
        WHEN old_decisionengine_xpress = 1 THEN 'Standard' ELSE 'other' END AS old_verdict,
    coalesce(p3_decisionengine_decision, 'none') AS new_verdict,
    count(*) AS applications, count(*) FILTER (label1 = 1) AS positives,
    count(*) / sum(count(*)) OVER (PARTITION BY old_verdict) AS share_of_old
FROM ({LABELED_APPLICATIONS_SQL}) GROUP BY old_verdict, new_verdict
"""
