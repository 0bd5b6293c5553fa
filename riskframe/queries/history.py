"""Queries for historical features of an application's agent, occupation, basket and client."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.lapse.coverage import snapshot_client_covers
from riskframe.operators.joins import lookup
from riskframe.plans.features import store_agent_claims
from riskframe.queries.applications import APPLICATION_SPINE_SQL, APPLICATIONS_SQL
from riskframe.queries.claims import CLAIM_LABELS_SQL, CLAIM_TIMING_SQL
from riskframe.queries.parameters import RUN_DATE
from riskframe.queries.products import (
    APPLICATION_BASKETS_SQL,
    CLIENT_BASKETS_SQL,
    TOTAL_SUM_ASSURED_SQL,
    WEIGHTED_EXPOSURE_SQL,
)
from riskframe.rates import RateCard
from riskframe.session import run_concurrently
from riskframe.sources.extracts import Extracts
from riskframe.sources.scratch import materialize, materialize_all, new_scratch_path
from riskframe.underwriting import agents, baskets, history, products
from riskframe.underwriting.applications import (
    APPLICATION_KEY,
    applicants,
    get_current_applications,
)
from riskframe.underwriting.claims import label_claims

_AGENT_MONTH_COLUMNS = (*APPLICATION_KEY, "agent_code", "ym")

_LAST_POLICIES_SQL = """
SELECT agentid_agsale AS agent_code, date_trunc('month', issue_date) AS issue_month, agsale_pol_bad
FROM policies
QUALIFY row_number() OVER (
    PARTITION BY agentid_agsale, issue_month ORDER BY issue_date DESC, policyid DESC) = 1
"""


def agent_bad_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selling agent's bad-policy count as of their last policy in the proposal month."""
    data = Extracts(spark, data_dir)
    counts = agents.get_bad_policy_counts(data.policies)
    enriched = agents.with_agent_month(get_current_applications(data), counts)
    return enriched.select(*_AGENT_MONTH_COLUMNS, "agsale_pol_bad")


AGENT_BAD_POLICIES_SQL = f"""
SELECT proposal_num, life_seq, a.agent_code, ym, agsale_pol_bad
FROM ({APPLICATIONS_SQL}) a
LEFT JOIN ({_LAST_POLICIES_SQL}) p
    ON p.agent_code = a.agent_code AND issue_month = date_trunc('month', proposal_date)
"""


def agent_monthly_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each agent's claim count for every month with applications, and read it back."""
    return store_agent_claims(
        Extracts(spark, data_dir), new_scratch_path(spark, "agents")
    ).read()


AGENT_MONTHLY_CLAIMS_SQL = f"""
SELECT ym, agentnumber AS agent_code, count(la_num) AS claims
FROM ({CLAIM_TIMING_SQL})
WHERE agentnumber IS NOT NULL AND ym IN (SELECT ym FROM ({APPLICATIONS_SQL}))
GROUP BY ym, agentnumber
"""


def agent_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims on the selling agent's policies in the proposal month."""
    data = Extracts(spark, data_dir)
    monthly_claims = agents.count_claims_by_agent_month(
        label_claims(data.claims, data.policies)
    )
    scored = agents.with_agent_month(
        get_current_applications(data), agents.compute_risk_scores(monthly_claims)
    )
    return scored.select(*_AGENT_MONTH_COLUMNS, "agsale_risk_score")


AGENT_RISK_SCORE_SQL = f"""
SELECT proposal_num, life_seq, agent_code, ym, claims AS agsale_risk_score
FROM ({APPLICATIONS_SQL}) LEFT JOIN ({AGENT_MONTHLY_CLAIMS_SQL}) USING (agent_code, ym)
"""


def lagged_agent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agent features using only data from before the proposal month, to avoid leakage."""
    data = Extracts(spark, data_dir)
    spine, monthly_claims = materialize_all(
        applications=get_current_applications(data).select(*_AGENT_MONTH_COLUMNS),
        agent_claims=agents.count_claims_by_agent_month(
            label_claims(data.claims, data.policies)
        ),
    )
    lagged = agents.with_lagged_agent_features(spine, monthly_claims, data.policies)
    return lagged.select(
        *_AGENT_MONTH_COLUMNS, "prev_pol_bad", "prev_month_claims", "prior_claims"
    )


LAGGED_AGENT_FEATURES_SQL = f"""
WITH timed AS ({CLAIM_TIMING_SQL}),
apps AS (
    SELECT *, date_trunc('month', proposal_date) - INTERVAL 1 MONTH AS previous
    FROM ({APPLICATIONS_SQL})
)
SELECT proposal_num, life_seq, a.agent_code, ym, agsale_pol_bad AS prev_pol_bad,
    (SELECT count(la_num) FROM timed
        WHERE agentnumber = a.agent_code AND date_trunc('month', eventdate) = previous)
        AS prev_month_claims,
    (SELECT count(la_num) FROM timed WHERE agentnumber = a.agent_code AND timed.ym < a.ym)
        AS prior_claims
FROM apps a
LEFT JOIN ({_LAST_POLICIES_SQL}) p ON p.agent_code = a.agent_code AND issue_month = previous
"""


def occupation_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count early medical claims in prior months by clients with each applicant's occupation."""
    data = Extracts(spark, data_dir)
    occupations = materialize(
        history.client_occupations(data.client_occupations), "occupations"
    )
    labeled_claims = label_claims(data.claims, data.policies)
    columns = (*APPLICATION_KEY, "ym", "cleaned_occpcode")
    applicant_occupations, claim_counts = materialize_all(
        applicants=lookup(applicants(data), occupations, "client_code").select(
            *columns
        ),
        claims=history.count_claims_by_occupation(labeled_claims, occupations),
    )
    scored = history.with_occupation_risk(applicant_occupations, claim_counts)
    return scored.select(*columns, "job_historical_riskscore")


OCCUPATION_RISK_SCORE_SQL = f"""
WITH occupations AS (
    SELECT try_cast(clntnum AS BIGINT) AS client_code, max(cleaned_occpcode) AS cleaned_occpcode
    FROM client_occupations WHERE regexp_full_match(clntnum, '[0-9]+') GROUP BY 1
), events AS (
    SELECT cleaned_occpcode AS occupation, ym AS event_ym, label1
    FROM ({CLAIM_LABELS_SQL}) JOIN occupations ON client_code = la_num
)
SELECT proposal_num, life_seq, ym, cleaned_occpcode,
    (SELECT sum(label1) FROM events WHERE occupation = cleaned_occpcode AND event_ym < ym)::BIGINT
        AS job_historical_riskscore
FROM ({APPLICATION_SPINE_SQL}) LEFT JOIN occupations USING (client_code)
"""


def product_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count early medical claims in prior months by holders of each application's basket."""
    data = Extracts(spark, data_dir)
    columns = (*APPLICATION_KEY, "ym", "basket")

    def build_application_baskets() -> DataFrame:
        spine = products.materialize_with_basic_component(
            get_current_applications(data), data.components, "ym"
        )
        covers = products.build_life_covers(
            spine, data.components, RateCard(data.product_sheets)
        )
        app_baskets = baskets.with_basket(spine, covers)
        return materialize(
            app_baskets.select(*columns, "basket_length", "basket_key"), "baskets"
        )

    def count_basket_claims() -> DataFrame:
        early_claims = label_claims(data.claims, data.policies).where("label1 = 1")
        early_claims = materialize(
            early_claims.select("la_num", "ym", "label1"), "claims"
        )
        claimants = history.get_early_claimants(early_claims)
        holdings = snapshot_client_covers(
            data.coverages, claimants, RUN_DATE, others_too=True
        )
        return materialize(
            history.count_claims_by_basket(early_claims, holdings), "basket-claims"
        )

    scored = history.with_product_risk(
        *run_concurrently(spark, [build_application_baskets, count_basket_claims])
    )
    return scored.select(*columns, "productline_risk_score")


PRODUCT_RISK_SCORE_SQL = f"""
WITH events AS (
    SELECT basket AS held, ym AS event_ym
    FROM ({CLAIM_LABELS_SQL}) JOIN ({CLIENT_BASKETS_SQL}) ON client_code = la_num WHERE label1 = 1
)
SELECT proposal_num, life_seq, ym, basket,
    (SELECT count(*) FROM events WHERE held = basket AND event_ym < ym) AS productline_risk_score
FROM ({APPLICATIONS_SQL}) LEFT JOIN ({APPLICATION_BASKETS_SQL}) USING (proposal_num, life_seq)
"""


def client_prior_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the cover the same client applied for in the months before each application."""
    data = Extracts(spark, data_dir)
    columns = (*APPLICATION_KEY, "client_code", "ym")
    spine = products.materialize_with_basic_component(
        applicants(data), data.components, "client_code", "ym"
    )
    rates = RateCard(data.product_sheets)
    covers = products.build_life_covers(spine, data.components, rates)
    exposure = (
        products.with_total_sum_assured(spine, data.components)
        .transform(products.with_weighted_exposure, covers, rates.exposure_factors())
        .select(*columns, "total_sa", "manually_uab")
    )
    prior_exposure = history.with_prior_exposure(materialize(exposure, "exposure"))
    return prior_exposure.select(
        *columns, "prior_applications", "prior_sa", "prior_uab"
    )


CLIENT_PRIOR_EXPOSURE_SQL = f"""
WITH exposed AS (
    FROM ({APPLICATION_SPINE_SQL})
    JOIN ({TOTAL_SUM_ASSURED_SQL}) USING (proposal_num, life_seq)
    JOIN ({WEIGHTED_EXPOSURE_SQL}) USING (proposal_num, life_seq)
)
SELECT a.proposal_num, a.life_seq, a.client_code, a.ym, count(e.ym) AS prior_applications,
    coalesce(sum(e.total_sa), 0) AS prior_sa, coalesce(sum(e.manually_uab), 0) AS prior_uab
FROM exposed a LEFT JOIN exposed e ON e.client_code = a.client_code AND e.ym < a.ym
GROUP BY ALL
"""
