"""Early-claim experience by decision, engine, agent, cohort and connected client group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.dates import year_month
from riskframe.functions.values import total
from riskframe.operators.graph import connected_components
from riskframe.operators.grouping import all_not_null
from riskframe.operators.joins import lookup
from riskframe.sources.scratch import materialize
from riskframe.underwriting.decisions import EXPRESS


def compute_claim_rates_by_decision(flagged_applications: DataFrame) -> DataFrame:
    """Compute application counts and early-claim rates by underwriting decision and exam flag."""
    application_count = F.col("applications")
    return (
        flagged_applications.fillna({"uw_decision": EXPRESS})
        .groupBy("uw_decision", "me_requested")
        .agg(
            F.count("*").alias("applications"),
            F.sum("earlyclaim").alias("early_claims"),
            total("label1").alias("positives"),
        )
        .select(
            "uw_decision",
            "me_requested",
            "applications",
            (
                application_count / F.sum(application_count).over(Window.partitionBy())
            ).alias("share"),
            "early_claims",
            "positives",
            (F.col("positives") / application_count).alias("positive_rate"),
        )
    )


def compute_engine_agreement(decided_applications: DataFrame) -> DataFrame:
    """Count applications and positives by strictest legacy verdict and new engine verdict."""
    old_verdict = (
        F.when(F.col("old_decisionengine_result").isNull(), "none")
        .when(F.col("old_decisionengine_decline") == 1, "Decline")
        .when(F.col("old_decisionengine_refer") == 1, "Refer")
        .when(F.col("old_decisionengine_xpress") == 1, "Standard")
        .otherwise("other")
    )
    new_verdict = F.coalesce("p3_decisionengine_decision", F.lit("none"))
    old_verdict_total = F.sum("applications").over(Window.partitionBy("old_verdict"))
    return (
        decided_applications.groupBy(
            old_verdict.alias("old_verdict"), new_verdict.alias("new_verdict")
        )
        .agg(F.count("*").alias("applications"), total("label1").alias("positives"))
        .withColumn("share_of_old", F.col("applications") / old_verdict_total)
    )


def get_top_agents(
    labeled_claims: DataFrame, policies: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` agents by early medical claims, with their claims per policy sold."""
    rank_order = (F.desc("early_claims"), F.asc("agent_code"))
    sales = policies.groupBy(F.col("agentid_agsale").alias("agent_code")).agg(
        F.count("*").alias("policies_sold")
    )
    return (
        labeled_claims.where((F.col("label1") == 1) & all_not_null("agentnumber"))
        .groupBy(F.col("agentnumber").alias("agent_code"))
        .agg(
            F.count("*").alias("early_claims"),
            F.count_distinct("la_num").alias("claimants"),
        )
        .join(sales, "agent_code", "left")
        .fillna(0, ["policies_sold"])
        .orderBy(*rank_order)
        .limit(top_n)
        .select(
            F.row_number().over(Window.orderBy(*rank_order)).alias("agent_rank"),
            "*",
            F.try_divide("early_claims", "policies_sold").alias("claims_per_policy"),
        )
    )


def with_agent_claim_total(applications: DataFrame, claims: DataFrame) -> DataFrame:
    """Add ``agent_claims``: the agent's all-time count of claims with a known insured."""
    totals = claims.groupBy(F.col("agentnumber").alias("agent_code")).agg(
        F.count("la_num").alias("agent_claims")
    )
    return lookup(applications, totals, "agent_code").fillna(0, ["agent_claims"])


def compute_claim_emergence(
    labeled_claims: DataFrame, policies: DataFrame, months: int = 24
) -> DataFrame:
    """Count policies' first early medical claims by issue-month cohort and policy month."""
    first_claims = (
        labeled_claims.where(F.col("label1") == 1)
        .groupBy(F.col("polno").alias("policyid"))
        .agg(F.ceil(F.min("month_diff")).alias("first_month"))
    )
    monthly_counts = F.array(
        *(F.count_if(F.col("first_month") == m) for m in range(months + 1))
    )
    cumulative_window = Window.partitionBy("issue_ym").orderBy("policy_month")
    return (
        policies.where(all_not_null("issue_date"))
        .join(first_claims, "policyid", "left")
        .groupBy(year_month("issue_date").alias("issue_ym"))
        .agg(F.count("*").alias("cohort_policies"), monthly_counts.alias("by_month"))
        .select("*", F.posexplode("by_month").alias("policy_month", "first_claims"))
        .select("issue_ym", "policy_month", "cohort_policies", "first_claims")
        .withColumn("cumulative_claims", F.sum("first_claims").over(cumulative_window))
        .withColumn(
            "cumulative_rate", F.col("cumulative_claims") / F.col("cohort_policies")
        )
    )


def build_ownership_edges(
    applicants: DataFrame, customer_records: DataFrame
) -> DataFrame:
    """Build graph edges between each insured client (``a``) and the proposal's owner (``b``)."""
    owners = customer_records.select(
        F.col("customer_id").alias("po_id"), F.col("client_code").alias("b")
    )
    insured = applicants.select("po_id", F.col("client_code").alias("a"))
    return (
        lookup(insured, owners, "po_id", "inner")
        .select("a", "b")
        .where(all_not_null("a", "b"))
    )


def find_connected_client_groups(
    edges: DataFrame, client_labels: DataFrame
) -> DataFrame:
    """Return each linked client's connected component, with its size and early claimant count.

    ``group_id`` is the smallest client code in the component.
    """
    members = materialize(
        connected_components(edges).withColumnRenamed("node", "client_code"),
        "group-members",
    )
    groups = (
        members.join(client_labels, "client_code", "left")
        .groupBy("component")
        .agg(
            F.min("client_code").alias("group_id"),
            F.count("*").alias("group_size"),
            total("label1").alias("group_claimants"),
        )
    )
    return lookup(members, groups, "component", "inner").drop("component")
