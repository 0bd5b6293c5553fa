"""Observed outcomes for each application: underwriting decisions and claim labels."""

from pyspark.sql import DataFrame

from riskframe.rates import RateCard
from riskframe.sources.extracts import Extracts
from riskframe.underwriting.applications import applicants
from riskframe.underwriting.claims import label_claims, with_client_labels
from riskframe.underwriting.decisions import with_engine_decisions, with_review_flags
from riskframe.underwriting.products import (
    build_life_covers,
    materialize_with_basic_component,
    with_marketing_types,
)


def build_flagged_applications(data: Extracts) -> DataFrame:
    """Return every application with its review flags and its client's claim labels."""
    claims = label_claims(data.claims, data.policies)
    return with_client_labels(with_review_flags(applicants(data)), claims)


def build_decided_applications(data: Extracts) -> DataFrame:
    """Join the verdicts of both decision engines to :func:`build_flagged_applications`."""
    flagged_applications = build_flagged_applications(data)
    return with_engine_decisions(
        flagged_applications, data.legacy_decisions, data.engine_outcomes
    )


def build_labeled_applications(data: Extracts) -> DataFrame:
    """Return each application's review flags, marketing types, engine verdicts and claim labels."""
    extra_columns = ("client_code", "uwrisk", "me_requested")
    applications = materialize_with_basic_component(
        with_review_flags(applicants(data)), data.components, *extra_columns
    )
    covers = build_life_covers(
        applications, data.components, RateCard(data.product_sheets), distinct=False
    )
    return (
        with_marketing_types(applications, covers)
        .transform(with_client_labels, label_claims(data.claims, data.policies))
        .transform(with_engine_decisions, data.legacy_decisions, data.engine_outcomes)
    )
