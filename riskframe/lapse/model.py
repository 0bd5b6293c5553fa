"""Predict which in-force policies will lapse within a year."""

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.dates import timestamp_ntz_literal, month_number
from riskframe.functions.values import flag, row_sum, total
from riskframe.lapse.coverage import LAPSED, monthly_changes
from riskframe.lapse.payments import build_payment_history
from riskframe.lapse.persistency import compute_lapse_outcomes
from riskframe.lapse.riders import RIDER_COLUMNS, product_history
from riskframe.models.forest import ModelSpec, RiskModel
from riskframe.months import MonthRange, add_months, first_day
from riskframe.operators.joins import lookup
from riskframe.session import run_concurrently
from riskframe.sources.scratch import materialize

HORIZON_MONTHS = 12
RECENT_MONTHS = 12

_HOLDING_FEATURES = ("covers", "ended_covers", "riders", *RIDER_COLUMNS, "sumins")
_HISTORY_FEATURES = (
    "months_on_file",
    "months_since_change",
    "changed_months",
    "recent_rider_changes",
    "lapsed_before",
)
_AGENT_FEATURES = ("agsale_pol_bad", "agent_mean_pol_bad", "agent_lapses_per_year")
_PAYMENT_FEATURES = (
    "bills",
    "unpaid_bills",
    "late_bills",
    "max_days_late",
    "late_share",
    "collected_share",
)

# Lapses are mostly random. Deeper trees overfit and performed worse on the following year.
LAPSE_MODEL = ModelSpec(
    key=("policyid",),
    label="lapsed",
    numeric=(*_HOLDING_FEATURES, *_HISTORY_FEATURES, *_AGENT_FEATURES),
    trees=100,
    max_depth=5,
)
PAYMENT_LAPSE_MODEL = replace(
    LAPSE_MODEL, numeric=(*LAPSE_MODEL.numeric, *_PAYMENT_FEATURES)
)


def predict_lapses(
    changes: DataFrame, policies: DataFrame, ym: int, bills: DataFrame | None = None
) -> DataFrame:
    """Score policies in force at the end of month ``ym``, optionally using premium ``bills``.

    The forest is trained on policies from one horizon earlier, whose outcomes are fully observed by
    ``ym``. Data after ``ym`` never affects a score. Lapse probabilities rarely exceed 0.5, so
    ``prediction`` flags risk above ``cutoff``, the lapse rate of the training set.
    """
    spec = LAPSE_MODEL if bills is None else PAYMENT_LAPSE_MODEL
    months = [add_months(ym, -HORIZON_MONTHS), ym]
    train_df, current_df = materialize_examples(changes, policies, months, bills)
    scored = RiskModel.fit(train_df, spec).score(current_df)
    cutoff = F.lit(train_df.agg(F.avg(spec.label)).first()[0])
    flagged = scored.withColumns(
        {"cutoff": cutoff, "prediction": flag(F.col("risk_pct") > cutoff)}
    )
    return flagged.select(
        "policyid", "ym", "risk_pct", "prediction", "lapsed", "cutoff"
    )


def materialize_examples(
    changes: DataFrame,
    policies: DataFrame,
    months: Iterable[int],
    bills: DataFrame | None = None,
) -> list[DataFrame]:
    """Materialize :func:`build_lapse_examples` for each of ``months`` concurrently."""

    def materialize_month(ym: int) -> DataFrame:
        examples = build_lapse_examples(changes, policies, ym)
        if bills is not None:
            examples = with_payment_features(examples, bills, ym)
        return materialize(examples, f"lapse-examples-{ym}")

    return run_concurrently(
        changes.sparkSession, [partial(materialize_month, ym) for ym in months]
    )


def build_lapse_examples(changes: DataFrame, policies: DataFrame, ym: int) -> DataFrame:
    """Build point-in-time features for the policies in force at the end of month ``ym``.

    The ``lapsed`` label marks a lapse within the next ``HORIZON_MONTHS``, limited to the period
    covered by ``changes``. Missing agent features are filled with -1 so trees can split on them.
    """
    start, end = (
        first_day(add_months(ym, offset)) for offset in (1, 1 + HORIZON_MONTHS)
    )
    prior_changes = changes.where(F.col("datime") < timestamp_ntz_literal(start))
    sales = policies.where(F.col("issue_date") < timestamp_ntz_literal(start)).select(
        "policyid", "agentid_agsale", "agsale_pol_bad"
    )
    policy_features = materialize(
        _build_history_features(prior_changes, ym).join(sales, "policyid", "left"),
        "book",
    )
    policy_years = F.sum(F.col("months_on_file") + 1) / 12
    agent_features = policy_features.groupBy("agentid_agsale").agg(
        F.avg("agsale_pol_bad").alias("agent_mean_pol_bad"),
        (F.sum("lapsed_before") / policy_years).alias("agent_lapses_per_year"),
    )
    return (
        compute_lapse_outcomes(changes, start, end)
        .join(lookup(policy_features, agent_features, "agentid_agsale"), "policyid")
        .fillna(-1, list(_AGENT_FEATURES))
        .withColumns({"riders": row_sum(RIDER_COLUMNS), "ym": F.lit(ym)})
    )


def with_payment_features(examples: DataFrame, bills: DataFrame, ym: int) -> DataFrame:
    """Add payment features as of the end of month ``ym``, using -1 for policies with no bills."""
    history = build_payment_history(bills, MonthRange(ym, ym)).withColumns(
        {
            "late_share": F.col("late_bills") / F.col("bills"),
            "collected_share": F.try_divide("collected", "billed"),
        }
    )
    joined = examples.join(
        history.select("policyid", *_PAYMENT_FEATURES), "policyid", "left"
    )
    return joined.fillna(-1, list(_PAYMENT_FEATURES))


def _build_history_features(changes: DataFrame, ym: int) -> DataFrame:
    """Aggregate each policy's product history as of month ``ym``."""
    months_ago = month_number(F.lit(ym)) - month_number("ym")
    return (
        product_history(monthly_changes(changes), _any_lapse())
        .groupBy("policyid")
        .agg(
            F.max(months_ago).alias("months_on_file"),
            F.min(months_ago).alias("months_since_change"),
            F.count("*").alias("changed_months"),
            total(F.when(months_ago < RECENT_MONTHS, F.col("rider_flag"))).alias(
                "recent_rider_changes"
            ),
            F.max("any_lapse").alias("lapsed_before"),
        )
    )


def _any_lapse() -> Column:
    return F.max(flag(F.col("statcode") == LAPSED)).alias("any_lapse")
