"""Build the model table: all features and the label for each application, without missing values."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.functions.dates import timestamp_ntz_literal
from riskframe.functions.text import application_key
from riskframe.functions.values import collapse_placeholders, flag, or_zero
from riskframe.lapse.coverage import snapshot_client_covers
from riskframe.months import Period
from riskframe.operators.grouping import maxima, all_not_null
from riskframe.operators.joins import lookup
from riskframe.rates import RateCard
from riskframe.session import run_concurrently
from riskframe.sources.extracts import Extracts, replace_nans_with_null
from riskframe.sources.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP, schema
from riskframe.sources.scratch import materialize
from riskframe.underwriting import agents, applications, history, products
from riskframe.underwriting.claims import (
    CLAIM_FLAGS,
    LABELS,
    label_claims,
    aggregate_labels_by_client,
    with_client_labels,
)
from riskframe.underwriting.decisions import EXPRESS
from riskframe.underwriting.questionnaire import with_questionnaire_features

MODEL_TABLE_SCHEMA = schema(
    proposal_num=LONG,
    life_seq=INT,
    app_key=TEXT,
    proposal_date=TIMESTAMP,
    uw_decision=TEXT,
    label1=INT,
    frequence=INT,
    is_po=INT,
    gender=TEXT,
    married_status=TEXT,
    ym=INT,
    total_premium=DOUBLE,
    ape=DOUBLE,
    height=DOUBLE,
    weight=DOUBLE,
    average_income=DOUBLE,
    total_sa=DOUBLE,
    daily_alcohol_consumption=DOUBLE,
    l12m_smoked=INT,
    avg_daily_cig=INT,
    impairments_count=LONG,
    attended_age=INT,
    bmi=DOUBLE,
    ds_ps_ismedci=INT,
    agsale_pol_bad=DOUBLE,
    agsale_risk_score=LONG,
    manually_uab=DOUBLE,
    productline_risk_score=LONG,
    job_historical_riskscore=LONG,
)

# Schema of the stored model table. It includes all four labels so that any can be the target.
_LABEL_INDEX = MODEL_TABLE_SCHEMA.names.index("label1")
LABELED_TABLE_SCHEMA = StructType(
    [
        *MODEL_TABLE_SCHEMA[:_LABEL_INDEX],
        *schema(**dict.fromkeys(LABELS, INT)),
        *MODEL_TABLE_SCHEMA[_LABEL_INDEX + 1 :],
    ]
)

# Passed through alongside the model table's columns, for reports and alternative targets.
OTHER_LABELS = (*LABELS[1:], "label12")
CONTEXT_COLUMNS = ("la_info_id", "agent_code", *OTHER_LABELS)

# Placeholder codes for an unrecorded marital status.
UNKNOWN_MARITAL_STATUS = ("", " ", "U", "DD")

# Columns where a missing value means zero.
ZERO_FILLED_COLUMNS = (
    "label1",
    "average_income",
    "daily_alcohol_consumption",
    "avg_daily_cig",
    "agsale_pol_bad",
    "agsale_risk_score",
    "productline_risk_score",
    "job_historical_riskscore",
)
IMPUTED_COLUMNS = (*ZERO_FILLED_COLUMNS, "married_status", "uw_decision", "l12m_smoked")


@dataclass(frozen=True)
class PrecomputedHistory:
    """Coverage snapshot and agent claim counts precomputed by the monthly jobs."""

    snapshot: DataFrame
    agent_claims: DataFrame


def model_table(
    data: Extracts,
    as_of: date | PrecomputedHistory,
    only: Period | None = None,
    agent_lag_months: int = 0,
) -> DataFrame:
    """Return cleaned :func:`raw_features`: ``MODEL_TABLE_SCHEMA`` plus ``CONTEXT_COLUMNS``."""
    return handle_missing_values(raw_features(data, as_of, only, agent_lag_months))


def build_model_population(data: Extracts, only: Period | None = None) -> DataFrame:
    """Build the rows of :func:`model_table` with only the :func:`build_core_features` columns."""
    return handle_missing_values(build_core_features(data, only))


def build_core_features(data: Extracts, only: Period | None = None) -> DataFrame:
    """Build the labels, categorical features and required features of :func:`raw_features`.

    These are enough to determine which rows reach the model table, and to split or count them.
    Answers, coverages and the client register are not read, as their features can always be imputed.
    """
    rates = RateCard(data.product_sheets)
    tasks = [
        lambda: materialize(_prepare_applicants(data, only), "applicants"),
        rates.exposure_factors,
    ]
    applicants, factors = run_concurrently(data.spark, tasks)
    covers = products.build_life_covers(
        applicants, data.components, rates, by_life=True
    )
    return replace_nans_with_null(
        applicants.transform(products.with_total_sum_assured, data.components)
        .transform(products.with_product_features, covers, factors, basket=False)
        .transform(applications.with_owner_flag, data.proposals, data.customer_records)
        .transform(with_client_labels, label_claims(data.claims, data.policies))
        .transform(_prune_columns)
    )


def raw_features(
    data: Extracts,
    as_of: date | PrecomputedHistory,
    only: Period | None = None,
    agent_lag_months: int = 0,
) -> DataFrame:
    """Build all features, before imputation, for every application with a valid birth date.

    Claimant baskets and agent claim counts are read from a :class:`PrecomputedHistory`. If ``as_of``
    is a run date instead, they are computed from the raw tables. ``only`` restricts the output to
    applications proposed in that period; their features still use the full history. Agent metrics
    are taken from ``agent_lag_months`` before the proposal month.

    The pipeline has three stages: materialize the tables shared by several features; build
    per-application features and count past claims by basket and occupation; then join those counts
    for prior months. Every join shuffles all accumulated columns, so the widest are joined or
    derived last.
    """
    if agent_lag_months < 0:
        raise ValueError("The agent lag cannot be negative")
    rates = RateCard(data.product_sheets)

    def materialize_claims_and_clients() -> tuple[DataFrame, DataFrame]:
        claims = materialize(_prepare_claims(data), "claims")
        return claims, materialize(_build_client_features(data, claims), "clients")

    (claims, clients), current_applications, factors = run_concurrently(
        data.spark,
        [
            materialize_claims_and_clients,
            lambda: materialize(_prepare_applications(data, only), "applications"),
            rates.exposure_factors,
        ],
    )
    is_precomputed = isinstance(as_of, PrecomputedHistory)
    agent_claims = (
        as_of.agent_claims
        if is_precomputed
        else agents.count_claims_by_agent_month(claims)
    )
    # Later claims affect labels but not basket or occupation totals, so skip their cover lookup.
    past_claims = (
        claims.where(F.col("eventdate") < timestamp_ntz_literal(only.end))
        if only
        else claims
    )

    def get_coverage_snapshot() -> DataFrame:
        if is_precomputed:
            return as_of.snapshot
        early_claimants = history.get_early_claimants(past_claims)
        return snapshot_client_covers(
            data.coverages, early_claimants, as_of, others_too=True
        )

    derived_columns = {
        "app_key": application_key(*applications.APPLICATION_KEY),
        "bmi": applications.body_mass_index(),
    }

    def build_application_features() -> DataFrame:
        month_filter = (
            agents.is_month_relevant(only, agent_lag_months) if only else None
        )
        agent_metrics = agents.compute_monthly_metrics(
            agent_claims, data.policies, month_filter
        )
        covers = products.build_life_covers(
            current_applications, data.components, rates, by_life=True
        )
        return (
            current_applications.transform(
                agents.with_agent_month, agent_metrics, agent_lag_months
            )
            .transform(with_questionnaire_features, data.answers)
            .transform(applications.with_customer_record, data.customer_records)
            .transform(applications.with_age_and_bmi)
            .drop(*derived_columns)
            .transform(lookup, clients, "client_code")
            .fillna(0, ["is_po"])
            .transform(products.with_total_sum_assured, data.components)
            .transform(products.with_product_features, covers, factors)
            .transform(
                _prune_columns, "basket_length", "basket_key", "cleaned_occpcode"
            )
        )

    claimants = clients.where(all_not_null("label1"))
    application_features, basket_claims, occupation_claims = run_concurrently(
        data.spark,
        [
            lambda: materialize(build_application_features(), "described"),
            lambda: materialize(
                history.count_claims_by_basket(past_claims, get_coverage_snapshot()),
                "basket-claims",
            ),
            lambda: materialize(
                history.count_claims_by_occupation(past_claims, claimants), "job-claims"
            ),
        ],
    )
    # Occupations go first: the second step recomputes the first join, and there are far more baskets.
    return replace_nans_with_null(
        application_features.transform(history.with_occupation_risk, occupation_claims)
        .transform(history.with_product_risk, basket_claims)
        .withColumns(derived_columns)
        .select(*MODEL_TABLE_SCHEMA.names, *CONTEXT_COLUMNS)
    )


def handle_missing_values(features: DataFrame) -> DataFrame:
    """Impute missing values that have a known default, and drop rows missing a required value."""
    marital_status = collapse_placeholders(
        "married_status", UNKNOWN_MARITAL_STATUS, into="unknown"
    )
    imputations = {
        **{name: or_zero(name) for name in (*ZERO_FILLED_COLUMNS, *OTHER_LABELS)},
        "married_status": marital_status,
        "uw_decision": F.coalesce("uw_decision", F.lit(EXPRESS)),
        "l12m_smoked": flag(F.col("l12m_smoked") == "Yes"),
    }
    complete_rows = features.where(is_complete(features))
    return complete_rows.withColumns(
        {name: imputations[name] for name in features.columns if name in imputations}
    )


def is_complete(features: DataFrame) -> Column:
    """Return a predicate for raw or core feature rows with no nulls in non-imputable columns."""
    required_columns = set(MODEL_TABLE_SCHEMA.names).difference(IMPUTED_COLUMNS)
    return all_not_null(
        *(name for name in features.columns if name in required_columns)
    )


def _prepare_applications(data: Extracts, period: Period | None) -> DataFrame:
    """Return current applications with their basic component, looked up once per proposal."""
    versions = applications.get_current_versions(data.proposals)
    return (
        (versions.where(period.contains("proposal_date")) if period else versions)
        .transform(products.with_basic_component, data.components)
        .transform(applications.with_lives, data.lives)
        .transform(
            _prune_columns, "customer_id", "basic_component_id", *products.BASIC_COLUMNS
        )
        .drop("app_key")
    )


def _prepare_applicants(data: Extracts, period: Period | None) -> DataFrame:
    applicants = applications.applicants(data)
    needed_later = (
        "client_code",
        "has_record",
        "basic_component_id",
        *products.BASIC_COLUMNS,
    )
    return (
        (applicants.where(period.contains("proposal_date")) if period else applicants)
        .transform(applications.with_age_and_bmi)
        .transform(products.with_basic_component, data.components)
        .transform(_prune_columns, *needed_later)
    )


def _build_client_features(data: Extracts, claims: DataFrame) -> DataFrame:
    """Combine occupation, owner flag and labels so that applicants are shuffled by client once.

    The flag and labels share one aggregation, as a second full join would reshuffle the register.
    """
    owners = applications.get_owner_clients(data.proposals, data.customer_records)
    labels = aggregate_labels_by_client(claims).select(
        "client_code", "label1", *OTHER_LABELS
    )
    flags = owners.withColumn("is_po", F.lit(1)).unionByName(
        labels, allowMissingColumns=True
    )
    occupations = history.client_occupations(data.client_occupations)
    return occupations.join(maxima(flags, ["client_code"]), "client_code", "full")


def _prepare_claims(data: Extracts) -> DataFrame:
    labeled_claims = label_claims(data.claims, data.policies)
    return labeled_claims.select(
        "la_num", "agentnumber", "eventdate", "ym", *CLAIM_FLAGS
    )


def _prune_columns(rows: DataFrame, *needed_later: str) -> DataFrame:
    """Select the output columns already present, plus those needed downstream."""
    columns_to_keep = {*MODEL_TABLE_SCHEMA.names, *CONTEXT_COLUMNS, *needed_later}
    return rows.select(*(name for name in rows.columns if name in columns_to_keep))
