"""Streaming tables built from proposals, answers, claims and model-ready feature rows."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.models.forest import RiskModel
from riskframe.operators.grouping import all_not_null
from riskframe.operators.joins import semi_join
from riskframe.sources.upserts import MergeRule, combine, keep_latest_set
from riskframe.streaming.live import LiveTable, append_stream, merged
from riskframe.underwriting import questionnaire
from riskframe.underwriting.agents import AGENT_MONTH_KEY, count_claims_by_agent_month
from riskframe.underwriting.applications import (
    APPLICATION_KEY,
    get_current_versions,
    with_lives,
)
from riskframe.underwriting.claims import (
    LABELS,
    label_claims,
    aggregate_labels_by_client,
)


def live_applications(proposals: DataFrame, lives: DataFrame, folder: str) -> LiveTable:
    """Maintain current applications as proposal versions arrive; ``lives`` is a static table.

    A newer version replaces all rows of its proposal. Each version also writes a marker row with a
    null ``life_seq``, filtered out on read, so a version with no lives still deletes the old rows.
    """
    detail_cols = (
        "proposal_id",
        "ym",
        "agent_code",
        "la_info_id",
        "customer_id",
        "uw_decision",
    )

    def transform_batch(batch: DataFrame) -> DataFrame:
        versions = get_current_versions(batch)
        return (
            with_lives(versions, semi_join(lives, batch.select("proposal_id")))
            .unionByName(versions, allowMissingColumns=True)
            .select(*APPLICATION_KEY, *detail_cols)
        )

    table = merged(
        proposals,
        folder,
        transform_batch,
        keep_latest_set(["proposal_num"], ["proposal_id"]),
    )
    return replace(table, read=lambda: table.read().where(all_not_null("life_seq")))


def live_questionnaire_features(answers: DataFrame, folder: str) -> LiveTable:
    """Maintain alcohol, tobacco and impairment features per insured life as answers arrive.

    The underlying dated answers are also stored, to distinguish late arrivals from corrections.
    """
    summary_rule = combine(APPLICATION_KEY, **questionnaire.SUMMARY_AGGREGATES)
    derive_features = questionnaire.with_derived_features
    table = merged(
        answers,
        folder,
        lambda batch: derive_features(questionnaire.summarize_answers(batch)),
        MergeRule(APPLICATION_KEY, lambda df: derive_features(summary_rule.reduce(df))),
    )
    return replace(
        table,
        read=lambda: table.read().select(*APPLICATION_KEY, *questionnaire.FEATURES),
    )


def live_agent_claims(claims: DataFrame, policies: DataFrame, folder: str) -> LiveTable:
    """Maintain monthly claim counts per agent; ``policies`` is a static table."""

    def transform_batch(batch: DataFrame) -> DataFrame:
        return count_claims_by_agent_month(_label_claims_batch(batch, policies))

    return merged(
        claims,
        folder,
        transform_batch,
        combine(AGENT_MONTH_KEY, claims=F.sum, early_claims=F.sum),
    )


def live_client_labels(
    claims: DataFrame, policies: DataFrame, folder: str
) -> LiveTable:
    """Maintain early-claim labels per client; ``policies`` is a static table."""
    aggregates = {**dict.fromkeys(LABELS, F.max), "first_label1_date": F.min}

    def transform_batch(batch: DataFrame) -> DataFrame:
        return aggregate_labels_by_client(_label_claims_batch(batch, policies)).select(
            "client_code", *aggregates
        )

    return merged(
        claims, folder, transform_batch, combine(["client_code"], **aggregates)
    )


def live_scores(features: DataFrame, model: RiskModel, folder: str) -> LiveTable:
    """Score model table rows as they arrive and append the scores, partitioned by month."""
    scores = model.score(features).select(
        *APPLICATION_KEY, "ym", "risk_pct", "prediction"
    )
    return append_stream(scores, folder, partition_by="ym")


def _label_claims_batch(batch: DataFrame, policies: DataFrame) -> DataFrame:
    """Label a batch of claims. Small batches filter policies at the scan, before any shuffle."""
    matched_policies = semi_join(
        policies, batch.select(F.col("polno").alias("policyid"))
    )
    return label_claims(batch, matched_policies)
