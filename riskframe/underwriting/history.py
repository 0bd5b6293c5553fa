"""Point-in-time features, computed only from events before the application month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.text import is_digits
from riskframe.operators.grouping import all_not_null
from riskframe.operators.joins import lookup, bloom_semi_join, with_prior_totals
from riskframe.underwriting.baskets import (
    build_client_baskets,
    with_candidate_basket_keys,
)


def client_occupations(client_register: DataFrame) -> DataFrame:
    """Return the maximum occupation code for each client with an all-digit client number."""
    return (
        client_register.where(is_digits("clntnum") & all_not_null("cleaned_occpcode"))
        .groupBy(F.col("clntnum").try_cast("long").alias("client_code"))
        .agg(F.max("cleaned_occpcode").alias("cleaned_occpcode"))
        .where(all_not_null("client_code"))
    )


def count_claims_by_occupation(
    labeled_claims: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Count early medical claims per occupation and event month; 0 if only other claims exist."""
    claim_counts = _count_early_claims_by_attribute(
        labeled_claims, occupations, "cleaned_occpcode"
    )
    return claim_counts.groupBy("cleaned_occpcode", "ym").agg(
        F.sum("early_claims").alias("early_claims")
    )


def get_early_claimants(labeled_claims: DataFrame) -> DataFrame:
    """Return the insured of each early medical claim as ``lifcnum``, the coverage join key."""
    return labeled_claims.where(F.col("label1") == 1).select(
        F.col("la_num").alias("lifcnum")
    )


def count_claims_by_basket(labeled_claims: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Count early medical claims per event month and insured, with their basket in ``snapshot``.

    The snapshot only needs to contain covers for the clients from :func:`get_early_claimants`.
    """
    claimant_baskets = build_client_baskets(
        bloom_semi_join(snapshot, get_early_claimants(labeled_claims))
    )
    early_claims = labeled_claims.where(F.col("label1") == 1)
    return _count_early_claims_by_attribute(
        early_claims, claimant_baskets, "basket_length", "basket_counts"
    )


def with_occupation_risk(applicants: DataFrame, monthly_claims: DataFrame) -> DataFrame:
    """Add ``job_historical_riskscore``: :func:`count_claims_by_occupation` over all prior months.

    The score is null if the occupation is unknown or has no prior claim of any kind.
    """
    events = monthly_claims.withColumnRenamed(
        "early_claims", "job_historical_riskscore"
    )
    return with_prior_totals(applicants, events, "cleaned_occpcode", few_keys=True)


def with_product_risk(applications: DataFrame, monthly_claims: DataFrame) -> DataFrame:
    """Add ``productline_risk_score``: :func:`count_claims_by_basket` over all prior months, or 0."""
    events = monthly_claims.withColumnRenamed("early_claims", "productline_risk_score")
    events = with_candidate_basket_keys(events, applications)
    scored_applications = with_prior_totals(
        applications, events, "basket_key", few_keys=True
    )
    return scored_applications.fillna(0, ["productline_risk_score"])


def with_prior_exposure(applicants: DataFrame) -> DataFrame:
    """Add the count, sum assured and weighted exposure of the client's prior applications."""
    events = applicants.select(
        "client_code",
        "ym",
        F.lit(1).alias("prior_applications"),
        F.col("total_sa").alias("prior_sa"),
        F.col("manually_uab").alias("prior_uab"),
    )
    return with_prior_totals(applicants, events, "client_code").fillna(
        0, ["prior_applications", "prior_sa", "prior_uab"]
    )


def _count_early_claims_by_attribute(
    labeled_claims: DataFrame, clients: DataFrame, *attributes: str
) -> DataFrame:
    return (
        labeled_claims.groupBy(F.col("la_num").alias("client_code"), "ym")
        .agg(F.sum("label1").alias("early_claims"))
        .transform(
            lookup, clients.select("client_code", *attributes), "client_code", "inner"
        )
        .select(*attributes, "ym", "early_claims")
    )
