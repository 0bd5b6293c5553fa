"""Join and union recipes. Null join keys never match, and any key may be skewed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.dates import year_month
from riskframe.operators.grouping import latest_value, all_not_null, union_by_name
from riskframe.operators.joins import (
    lookup,
    semi_join,
    with_match_flag,
    with_prior_totals,
)
from riskframe.queries.applications import APPLICATIONS_SQL
from riskframe.sources.extracts import Extracts
from riskframe.underwriting.applications import (
    APPLICATION_KEY,
    get_current_applications,
)
from riskframe.underwriting.decisions import get_engine_runs
from riskframe.underwriting.questionnaire import DRINKING_BAND, DRINKING_DAYS


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join claims to policies to add the selling agent, or null if no policy matches."""
    extracts = Extracts(spark, data_dir)
    policy_agents = extracts.policies.select(
        F.col("policyid").alias("polno"), "agentid_agsale"
    )
    return lookup(
        extracts.claims.select("polno", "eventdate", "agentnumber"),
        policy_agents,
        "polno",
    )


JOIN_LEFT_SQL = """
SELECT polno, eventdate, agentnumber, agentid_agsale
FROM claims LEFT JOIN policies ON policyid = polno
"""


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join riders to lives to add the proposal version and life sequence number."""
    extracts = Extracts(spark, data_dir)
    riders = extracts.components.select("la_info_id", "component_id", "component_code")
    lives = extracts.lives.select("la_info_id", "proposal_id", "life_seq")
    return lookup(riders, lives, "la_info_id", "inner")


JOIN_INNER_SQL = """
SELECT la_info_id, component_id, component_code, proposal_id, life_seq
FROM components JOIN lives USING (la_info_id)
"""


def join_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the new engine's runs to underwriter decisions on the composite application key."""
    extracts = Extracts(spark, data_dir)
    runs = get_engine_runs(extracts.engine_outcomes).select(
        *APPLICATION_KEY, "final_decision"
    )
    uw_decisions = get_current_applications(extracts).select(
        *APPLICATION_KEY, "uw_decision"
    )
    return lookup(runs, uw_decisions, APPLICATION_KEY)


JOIN_MULTI_KEY_SQL = f"""
SELECT proposal_number AS proposal_num, client_id AS life_seq, final_decision, uw_decision
FROM engine_outcomes
LEFT JOIN ({APPLICATIONS_SQL}) a ON a.proposal_num = proposal_number AND a.life_seq = client_id
WHERE proposal_number IS NOT NULL AND client_id IS NOT NULL
"""


def join_natural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest raw answers to the two alcohol questions for lives that have both."""
    answers = Extracts(spark, data_dir).answers
    join_keys = ["proposal_number", "client_id"]

    def get_latest_answers(question: str, output_col: str) -> DataFrame:
        question_answers = answers.where(F.col("question_locator").contains(question))
        return question_answers.groupBy(*join_keys).agg(
            latest_value("answer", "created_date").alias(output_col)
        )

    return get_latest_answers(DRINKING_DAYS, "days_answer").join(
        get_latest_answers(DRINKING_BAND, "amount_answer"), join_keys
    )


def _latest_answer_sql(question: str, output_col: str) -> str:
    return f"""(
    SELECT DISTINCT ON (proposal_number, client_id) proposal_number, client_id, answer AS {output_col}
    FROM answers WHERE contains(question_locator, '{question}')
    ORDER BY created_date DESC NULLS FIRST, answer DESC NULLS LAST
    )"""


JOIN_NATURAL_SQL = f"""
SELECT * FROM {_latest_answer_sql(DRINKING_DAYS, "days_answer")}
NATURAL JOIN {_latest_answer_sql(DRINKING_BAND, "amount_answer")}
"""


def join_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter answers to those with a matching proposal using a semi join."""
    extracts = Extracts(spark, data_dir)
    proposal_keys = extracts.proposals.select(
        F.col("proposal_num").alias("proposal_number")
    )
    return semi_join(extracts.answers, proposal_keys)


JOIN_SEMI_SQL = """
SELECT * FROM answers WHERE proposal_number IN (SELECT proposal_num FROM proposals)
"""


def join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims with no matching policy using an anti join."""
    extracts = Extracts(spark, data_dir)
    policy_keys = extracts.policies.select(F.col("policyid").alias("polno"))
    return lookup(extracts.claims, policy_keys, "polno", "left_anti")


JOIN_ANTI_SQL = (
    "SELECT * FROM claims WHERE NOT EXISTS (FROM policies WHERE policyid = polno)"
)


def join_exists_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each policy has a claim, without duplicating policy rows."""
    extracts = Extracts(spark, data_dir)
    claim_policy_keys = extracts.claims.select(F.col("polno").alias("policyid"))
    return with_match_flag(
        extracts.policies.select("policyid"), claim_policy_keys, "has_claim"
    )


JOIN_EXISTS_FLAG_SQL = """
SELECT policyid, (EXISTS (FROM claims WHERE polno = policyid))::INT AS has_claim FROM policies
"""


def join_prior_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy, sum the claim amounts on its agent's business before the issue month."""
    extracts = Extracts(spark, data_dir)
    sales = extracts.policies.select(
        "agentid_agsale", year_month("issue_date").alias("ym"), "policyid"
    )
    agent_claims = extracts.claims.select(
        F.col("agentnumber").alias("agentid_agsale"),
        year_month("eventdate").alias("ym"),
        F.col("totalamount").alias("claimed_before"),
    )
    return with_prior_totals(sales, agent_claims, "agentid_agsale")


JOIN_PRIOR_TOTAL_SQL = """
SELECT agentid_agsale, strftime(issue_date, '%Y%m')::INT AS ym, policyid, (
    SELECT sum(totalamount) FROM claims
    WHERE agentnumber = agentid_agsale AND eventdate < date_trunc('month', issue_date)
) AS claimed_before
FROM policies
"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the decisions from the legacy and new engines into one log."""
    extracts = Extracts(spark, data_dir)
    legacy_decisions = extracts.legacy_decisions.withColumnsRenamed(
        {"underwriten_date": "created_date", "decision_data": "final_decision"}
    )
    engine_outcomes = extracts.engine_outcomes.withColumnRenamed(
        "proposal_number", "proposal_num"
    )
    return union_by_name(
        df.select(
            F.lit(engine).alias("engine"),
            "proposal_num",
            "created_date",
            "final_decision",
        )
        for engine, df in {"old": legacy_decisions, "new": engine_outcomes}.items()
    )


UNION_ALL_SQL = """
SELECT 'old' AS engine, proposal_num, underwriten_date AS created_date,
    decision_data AS final_decision
FROM legacy_decisions
UNION ALL SELECT 'new', proposal_number, created_date, final_decision FROM engine_outcomes
"""


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null client codes across customer records, coverages and claims."""
    extracts = Extracts(spark, data_dir)
    return (
        extracts.customer_records.select("client_code")
        .union(extracts.coverages.select("lifcnum"))
        .union(extracts.claims.select("la_num"))
        .where(all_not_null("client_code"))
        .distinct()
    )


UNION_DISTINCT_SQL = """
SELECT * FROM (
    SELECT client_code FROM customer_records
    UNION SELECT lifcnum FROM coverages UNION SELECT la_num FROM claims
) WHERE client_code IS NOT NULL
"""
