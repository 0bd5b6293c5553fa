"""Claim timing relative to policy issue, and the early-claim labels derived from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.dates import elapsed_months, year_month
from riskframe.functions.text import contains_any
from riskframe.functions.values import flag
from riskframe.operators.grouping import all_not_null
from riskframe.operators.joins import lookup

# Claim type codes. The trailing space in the death code is intentional.
MEDICAL_TYPES = ("MED", "CIL")
DISABILITY_TYPE = "TPD"
DEATH_TYPE = "DTH "

LABELS = ("label1", "label2", "label3", "label4")
CLAIM_FLAGS = ("claim12", "claim24", *LABELS)


def add_claim_timing(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Add the event month ``ym`` and the months since policy issue, ``month_diff``.

    An existing ``month_diff`` is used as is. Otherwise it is computed from the issue date and
    flagged as ``derived``. Claims with unknown timing are dropped; duplicates are kept.
    """
    issue_dates = policies.select(F.col("policyid").alias("polno"), "issue_date")
    return (
        lookup(claims.where(all_not_null("polno", "eventdate")), issue_dates, "polno")
        .withColumns(
            {
                "ym": year_month("eventdate"),
                "derived": flag(F.col("month_diff").isNull()),
                "month_diff": F.coalesce(
                    "month_diff", elapsed_months("issue_date", "eventdate")
                ),
            }
        )
        .where(all_not_null("month_diff"))
    )


def label_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Apply :func:`add_claim_timing` and add flags for claim type and the first 12 and 24 months.

    Within 24 months, ``label1`` marks medical and critical-illness claims, ``label2`` the same
    excluding disability, ``label3`` death claims and ``label4`` all non-death claims.
    """
    claim_type = F.col("claimtype")
    is_early = F.col("month_diff").between(0, 24)
    is_medical = contains_any(claim_type, MEDICAL_TYPES)
    is_death = claim_type.eqNullSafe(DEATH_TYPE)
    return add_claim_timing(claims, policies).withColumns(
        {
            "claim12": flag(F.col("month_diff").between(0, 12)),
            "claim24": flag(is_early),
            "ds_claimtype": F.when(is_medical | claim_type.isNull(), "medci").otherwise(
                "life"
            ),
            "label1": flag(is_early & is_medical),
            "label2": flag(
                is_early & is_medical & ~claim_type.contains(DISABILITY_TYPE)
            ),
            "label3": flag(is_early & is_death),
            "label4": flag(is_early & ~is_death),
        }
    )


def aggregate_labels_by_client(labeled: DataFrame) -> DataFrame:
    """Flag whether each insured client has a claim with each label, across all their policies.

    ``earlyclaim`` marks any claim within 24 months and ``label12`` a medical claim within 12.
    ``first_label1_date`` is the date of the first ``label1`` claim. Supports streaming DataFrames.
    """
    return (
        labeled.where(all_not_null("la_num"))
        .groupBy(F.col("la_num").alias("client_code"))
        .agg(
            *(F.max(label).alias(label) for label in LABELS),
            F.max("claim24").alias("earlyclaim"),
            F.max(F.col("claim12") * F.col("label1")).alias("label12"),
            F.min(F.when(F.col("label1") == 1, F.col("eventdate"))).alias(
                "first_label1_date"
            ),
        )
    )


def with_client_labels(applicants: DataFrame, labeled: DataFrame) -> DataFrame:
    """Add the labels from :func:`aggregate_labels_by_client`.

    For clients with no claims, ``earlyclaim`` is 0 and the other label columns are null. Labels are
    assigned per client, so a claim on an older policy also labels a new application.
    """
    return lookup(
        applicants, aggregate_labels_by_client(labeled), "client_code"
    ).fillna(0, ["earlyclaim"])
