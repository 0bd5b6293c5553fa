"""Underwriter decisions and legacy and new decision engine outcomes for each application."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.text import application_key, strip_whitespace, zero_pad
from riskframe.functions.values import flag
from riskframe.operators.grouping import latest_per_key, latest_value, all_not_null
from riskframe.underwriting.applications import APPLICATION_KEY

# Decision code for applications that were not reviewed by an underwriter.
EXPRESS = "xpress"
# Underwriter codes for cancelled, postponed and declined cases and for outstanding evidence.
ADVERSE_DECISIONS = ("CA", "PP", "PP1", "PP2", "PP3", "DC", "DC1", "ME/IS")
# Legacy system codes for a policy accepted on special terms.
SPECIAL_TERMS = ("RAT", "EAL", "RHS", "REX", "RER", "RCI")
# Maps each flag column to the keyword in the legacy engine's result that sets it.
LEGACY_FLAGS = {
    "old_decisionengine_xpress": "Standard",
    "old_decisionengine_refer": "Refer",
    "old_decisionengine_decline": "Decline",
}
# The new engine's placeholder for an absent supporting code, and its other code columns.
NO_SUPPORTING_CODE = "No supporting code"
ENGINE_CODES = ("requirement_code", "me_code", "is_code", "adjustment")
# Status of a withdrawn medical exam.
WITHDRAWN_EXAM = "Inactive"

LEGACY_COLUMNS = ("old_decisionengine_result", *LEGACY_FLAGS)

_CLIENT_CELL_PATTERN = re.compile(r"client_num([0-9])")
_UNUSED_CELL = " "


def with_review_flags(applications: DataFrame) -> DataFrame:
    """Add ``uwrisk`` for an adverse decision and ``me_requested`` for a non-withdrawn exam."""
    has_requested_exam = F.exists(
        "exams", lambda exam: ~exam["status"].eqNullSafe(WITHDRAWN_EXAM)
    )
    is_adverse = F.col("uw_decision").isin(*ADVERSE_DECISIONS)
    return applications.withColumns(
        {"uwrisk": flag(is_adverse), "me_requested": flag(has_requested_exam)}
    )


def with_exam_summary(applications: DataFrame, exams: DataFrame) -> DataFrame:
    """Add each life's exam counts, latest exam date and ``me_requested`` flag."""
    summary = exams.groupBy("la_info_id").agg(
        F.count("*").alias("exam_count"),
        F.max("me_it_date").alias("last_exam_date"),
        F.count_if(F.isnull("status")).alias("no_status"),
        F.count_if(~F.col("status").eqNullSafe(WITHDRAWN_EXAM)).alias(
            "requested_exams"
        ),
    )
    return (
        applications.join(summary, "la_info_id", "left")
        .fillna(0, ["exam_count", "no_status", "requested_exams"])
        .select(*applications.columns, *summary.columns[1:])
        .withColumn("me_requested", flag(F.col("requested_exams") > 0))
    )


def with_special_terms_flag(policies: DataFrame) -> DataFrame:
    """Add ``old_decisionengine_uwdec``: whether the legacy system accepted on special terms."""
    has_special_terms = F.col("xpressdcs").isin(*SPECIAL_TERMS)
    return policies.withColumn("old_decisionengine_uwdec", flag(has_special_terms))


def get_engine_runs(outcomes: DataFrame) -> DataFrame:
    """Return the new engine's runs keyed by application; ``no_code`` flags runs without codes."""
    has_no_code = (F.col("supporting_code") == NO_SUPPORTING_CODE) & F.coalesce(
        *ENGINE_CODES
    ).isNull()
    return (
        outcomes.where(all_not_null("proposal_number", "client_id"))
        .withColumnsRenamed(
            {"proposal_number": "proposal_num", "client_id": "life_seq"}
        )
        .withColumns(
            {"app_key": application_key(*APPLICATION_KEY), "no_code": flag(has_no_code)}
        )
    )


def parse_legacy_results(decisions: DataFrame) -> DataFrame:
    """Return the legacy engine's result and flags for each life with a verdict and a client entry.

    The source has one row per run and decision code, and one client column per life. Each decision
    code is prefixed with the life's sequence number. Only the latest run of each code is kept, so
    the arrays collected per life are bounded by the number of codes. ``mentions`` holds the life's
    distinct (underwriting date, client code) pairs across the proposal's rows.
    """
    client_columns = {
        int(m[1]): m[0]
        for m in map(_CLIENT_CELL_PATTERN.fullmatch, sorted(decisions.columns))
        if m
    }
    is_undated = F.col("underwriten_date").isNull()
    latest_runs = latest_per_key(
        decisions.where(all_not_null("proposal_num")),
        ["proposal_num", "decision_code"],
        [is_undated, "underwriten_date", "decision_data", *client_columns.values()],
    )

    life_structs = (
        F.struct(F.lit(life_seq).alias("life_seq"), F.col(name).alias("cell"))
        for life_seq, name in client_columns.items()
    )
    has_verdict = all_not_null("decision_data") & F.col("decision_code").startswith(
        F.col("life_seq").cast("string")
    )
    has_client_entry = ~F.col("cell").eqNullSafe(_UNUSED_CELL)
    verdict = F.struct(is_undated, "underwriten_date", "decision_code", "decision_data")
    client_entry = F.struct("underwriten_date", zero_pad("cell", 8).alias("clientcode"))
    concatenated_verdicts = strip_whitespace(
        F.array_join("verdicts.decision_data", ",")
    )
    result = F.col("old_decisionengine_result")
    return (
        latest_runs.select("*", F.inline(F.array(*life_structs)))
        .where(has_verdict | has_client_entry)
        .groupBy(*APPLICATION_KEY)
        .agg(
            F.sort_array(F.collect_list(F.when(has_verdict, verdict))).alias(
                "verdicts"
            ),
            F.collect_set(F.when(has_client_entry, client_entry)).alias("mentions"),
        )
        .where((F.size("verdicts") > 0) & (F.size("mentions") > 0))
        .withColumn("old_decisionengine_result", concatenated_verdicts)
        .withColumns(
            {
                name: flag(result.contains(keyword))
                for name, keyword in LEGACY_FLAGS.items()
            }
        )
        .drop("verdicts")
    )


def get_legacy_outcomes(decisions: DataFrame) -> DataFrame:
    """Explode :func:`parse_legacy_results` to a row per life, underwriting date and client code."""
    return parse_legacy_results(decisions).select(
        *APPLICATION_KEY, F.inline("mentions"), *LEGACY_COLUMNS
    )


def with_engine_decisions(
    applications: DataFrame, legacy_decisions: DataFrame, engine_outcomes: DataFrame
) -> DataFrame:
    """Add the legacy result and flags and the new engine's latest decision, null if unmatched."""
    join_keys = list(APPLICATION_KEY)
    legacy_results = parse_legacy_results(legacy_decisions).select(
        *join_keys, *LEGACY_COLUMNS
    )
    new_engine_decisions = (
        get_engine_runs(engine_outcomes)
        .groupBy(*join_keys)
        .agg(
            latest_value("final_decision", "created_date").alias(
                "p3_decisionengine_decision"
            )
        )
    )
    return applications.join(legacy_results, join_keys, "left").join(
        new_engine_decisions, join_keys, "left"
    )
