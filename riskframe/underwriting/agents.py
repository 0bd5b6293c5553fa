"""Features of the selling agent.

With ``lag_months`` = 0, the features cover the whole proposal month, which leaks data that is not
available at decision time. A lag of 1 or more uses only completed months.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.dates import shift_month, year_month
from riskframe.months import Period, month_of
from riskframe.operators.grouping import latest_per_key, all_not_null
from riskframe.operators.joins import lookup, with_prior_totals

AGENT_MONTH_KEY = ("ym", "agent_code")


def count_claims_by_agent_month(labeled_claims: DataFrame) -> DataFrame:
    """Count total and early medical claims with a known insured, per event month and agent.

    Supports streaming DataFrames.
    """
    return (
        labeled_claims.where(all_not_null("agentnumber"))
        .groupBy("ym", F.col("agentnumber").alias("agent_code"))
        .agg(
            F.count("la_num").alias("claims"),
            F.count_if(all_not_null("la_num") & (F.col("label1") == 1)).alias(
                "early_claims"
            ),
        )
    )


def get_bad_policy_counts(policies: DataFrame) -> DataFrame:
    """Return ``agsale_pol_bad`` from the latest policy issued per month and agent."""
    issued = policies.where(all_not_null("agentid_agsale", "issue_date")).withColumns(
        {"ym": year_month("issue_date"), "agent_code": F.col("agentid_agsale")}
    )
    latest_issued = latest_per_key(issued, AGENT_MONTH_KEY, ["issue_date", "policyid"])
    return latest_issued.select(*AGENT_MONTH_KEY, "agsale_pol_bad")


def compute_risk_scores(monthly_claims: DataFrame) -> DataFrame:
    """Return the claim count from :func:`count_claims_by_agent_month` as ``agsale_risk_score``."""
    return monthly_claims.select(
        *AGENT_MONTH_KEY, F.col("claims").alias("agsale_risk_score")
    )


def compute_monthly_metrics(
    monthly_claims: DataFrame, policies: DataFrame, month_filter: Column | None = None
) -> DataFrame:
    """Combine :func:`get_bad_policy_counts` and :func:`compute_risk_scores` into one lookup table.

    ``month_filter`` is a predicate on ``ym``. It is applied to both inputs because Spark cannot
    push it down through the full outer join.
    """
    predicate = F.lit(True) if month_filter is None else month_filter
    counts = get_bad_policy_counts(policies)
    scores = compute_risk_scores(monthly_claims)
    return counts.where(predicate).join(
        scores.where(predicate), list(AGENT_MONTH_KEY), "full"
    )


def is_month_relevant(period: Period, lag_months: int = 0) -> Column:
    """Return whether the metrics for month ``ym`` can apply to a proposal in ``period``."""
    return shift_month("ym", lag_months).between(
        month_of(period.start), month_of(period.end)
    )


def with_agent_month(
    applications: DataFrame, figures: DataFrame, lag_months: int = 0
) -> DataFrame:
    """Add the monthly agent metrics in ``figures``. Missing months are null, not forward-filled."""
    lagged = figures.withColumn("ym", shift_month("ym", lag_months))
    return lookup(applications, lagged, AGENT_MONTH_KEY)


def with_lagged_agent_features(
    applications: DataFrame,
    monthly_claims: DataFrame,
    policies: DataFrame,
    lag_months: int = 1,
) -> DataFrame:
    """Add the agent's lagged bad-policy and claim counts, and cumulative claims before ``ym``."""
    history = monthly_claims.select(
        *AGENT_MONTH_KEY, F.col("claims").alias("prior_claims")
    )
    metrics = compute_monthly_metrics(monthly_claims, policies).withColumnsRenamed(
        {"agsale_pol_bad": "prev_pol_bad", "agsale_risk_score": "prev_month_claims"}
    )
    return (
        with_prior_totals(applications, history, "agent_code")
        .transform(with_agent_month, metrics, lag_months)
        .fillna(0, ["prev_month_claims", "prior_claims"])
    )
