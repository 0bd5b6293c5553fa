"""Data quality checks on model inputs: nulls, attrition, referential integrity, label leakage."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.dates import month_number
from riskframe.functions.values import total
from riskframe.operators.grouping import all_not_null, union_by_name
from riskframe.operators.joins import lookup, salted_join
from riskframe.sources.extracts import Extracts
from riskframe.sources.scratch import materialize, materialize_all
from riskframe.underwriting.applications import (
    APPLICATION_KEY,
    get_current_applications,
    get_current_versions,
)
from riskframe.underwriting.features import (
    IMPUTED_COLUMNS,
    MODEL_TABLE_SCHEMA,
    is_complete,
)

# Maps each foreign key column to the column it references.
FOREIGN_KEYS = {
    "lives.proposal_id": "proposals.proposal_id",
    "lives.customer_id": "customer_records.customer_id",
    "proposals.po_id": "customer_records.customer_id",
    "proposals.basic_component_id": "components.component_id",
    "components.la_info_id": "lives.la_info_id",
    "answers.proposal_number": "proposals.proposal_num",
    "engine_outcomes.proposal_number": "proposals.proposal_num",
    "legacy_decisions.proposal_num": "proposals.proposal_num",
    "claims.polno": "policies.policyid",
    "coverages.policyid": "policies.policyid",
}

# Extracts that have no primary key and may therefore contain duplicate rows.
UNKEYED_EXTRACTS = (
    "answers",
    "claims",
    "client_occupations",
    "engine_outcomes",
    "legacy_decisions",
)

# The tobacco question has a 12-month lookback, which always spans the previous 11 calendar months.
TOBACCO_QUESTION_MONTHS = 11

# Possible pipeline outcomes for a life record with a primary key, in rule evaluation order.
OUTCOMES = (
    "no_proposal",
    "draft",
    "superseded",
    "no_life_seq",
    "repeated_life",
    "bad_birth_date",
    "missing_feature",
    "kept",
)


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return the total ``row_count`` and the ``non_null_count`` for each ``column_name``."""
    counts = F.map_from_arrays(F.lit(df.columns), F.array(*map(F.count, df.columns)))
    return (
        df.agg(F.count("*").alias("row_count"), counts.alias("counts"))
        .select("row_count", F.explode("counts").alias("column_name", "non_null_count"))
        .select("column_name", "row_count", "non_null_count")
    )


def profile_nulls(raw_features: DataFrame) -> DataFrame:
    """Report nulls per model column, and whether cleaning imputes them or drops the row."""
    null_count = F.col("row_count") - F.col("non_null_count")
    return count_non_nulls(raw_features.select(*MODEL_TABLE_SCHEMA.names)).select(
        "column_name",
        "row_count",
        null_count.alias("null_count"),
        F.try_divide(null_count, "row_count").alias("null_share"),
        F.when(F.col("column_name").isin(*IMPUTED_COLUMNS), "fill")
        .otherwise("drop")
        .alias("on_null"),
    )


def classify_life_outcomes(extracts: Extracts, core_features: DataFrame) -> DataFrame:
    """Assign each ``la_info_id`` the first matching outcome in ``OUTCOMES``."""
    proposals = extracts.proposals
    saved_flags = proposals.select(
        "proposal_id", all_not_null("proposal_num", "updated_date").alias("saved")
    )
    current_flags = get_current_versions(proposals).select(
        "proposal_id", F.lit(True).alias("current")
    )
    applied_flags = get_current_applications(extracts).select(
        "la_info_id", F.lit(True).alias("applied")
    )
    complete_flags = core_features.select(
        "la_info_id", is_complete(core_features).alias("complete")
    )
    outcome = (
        F.when(F.col("saved").isNull(), "no_proposal")
        .when(~F.col("saved"), "draft")
        .when(F.col("current").isNull(), "superseded")
        .when(F.col("life_seq").isNull(), "no_life_seq")
        .when(F.col("applied").isNull(), "repeated_life")
        .when(F.col("complete").isNull(), "bad_birth_date")
        .when(~F.col("complete"), "missing_feature")
        .otherwise("kept")
    )
    return (
        lookup(
            extracts.lives,
            saved_flags.join(current_flags, "proposal_id", "left"),
            "proposal_id",
        )
        .join(applied_flags, "la_info_id", "left")
        .join(complete_flags, "la_info_id", "left")
        .select("la_info_id", outcome.alias("outcome"))
    )


def summarize_attrition(outcomes: DataFrame) -> DataFrame:
    """Count the rows from :func:`classify_life_outcomes` per stage, including empty stages."""
    stages = (
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(name).alias("outcome"),
            F.count_if(F.col("outcome") == name).alias("row_count"),
        )
        for stage, name in enumerate(OUTCOMES, 1)
    )
    return outcomes.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))


def check_referential_integrity(
    extracts: Extracts, foreign_keys: Mapping[str, str] = FOREIGN_KEYS
) -> DataFrame:
    """Count total rows, nulls, orphan rows and distinct orphan keys for each foreign key."""

    def select_values(qualified_name: str) -> DataFrame:
        table_name, column_name = qualified_name.split(".")
        return extracts.table(table_name).select(F.col(column_name).alias("value"))

    def check_foreign_key(source: str, target: str) -> DataFrame:
        parent_keys = select_values(target).distinct().withColumn("known", F.lit(True))
        is_orphan = all_not_null("value") & F.col("known").isNull()
        return (
            select_values(source)
            .groupBy("value")
            .count()
            .join(parent_keys, "value", "left")
            .agg(
                F.lit(source).alias("link"),
                total("count").alias("row_count"),
                total(F.when(F.col("value").isNull(), F.col("count"))).alias(
                    "null_rows"
                ),
                total(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
                F.count_if(is_orphan).alias("orphan_keys"),
            )
        )

    return union_by_name(
        check_foreign_key(source, target) for source, target in foreign_keys.items()
    )


def count_duplicate_rows(
    extracts: Extracts, table_names: Iterable[str] = UNKEYED_EXTRACTS
) -> DataFrame:
    """Count exact duplicate rows in each extract.

    Claims and impairments are not deduplicated, so more duplicates inflate the feature values.
    """

    def audit_table(table_name: str) -> DataFrame:
        df = extracts.table(table_name)
        row_counts = df.groupBy(*df.columns).count()
        return row_counts.agg(
            F.lit(table_name).alias("table_name"),
            total("count").alias("row_count"),
            total(F.col("count") - 1).alias("surplus_rows"),
            F.max("count").alias("most_copies"),
        )

    return union_by_name(map(audit_table, table_names))


def find_tobacco_conflicts(applicants: DataFrame) -> DataFrame:
    """Find applications that deny tobacco use the client recently disclosed on another one.

    ``applicants`` must include the questionnaire features. ``admitted_ym`` is the month of the
    latest disclosure within the question's lookback window, excluding the application month.
    """
    client_month = ["client_code", "ym"]
    smoked = F.col("l12m_smoked")
    answers = applicants.where(all_not_null(*client_month) & smoked.isin("Yes", "No"))
    answers = materialize(
        answers.select(*APPLICATION_KEY, *client_month, smoked), "replies"
    )
    client_window = Window.partitionBy("client_code").orderBy(month_number("ym"))
    lookback_window = client_window.rangeBetween(-TOBACCO_QUESTION_MONTHS, -1)
    disclosures = (
        answers.groupBy(*client_month)
        .agg(F.max(F.when(smoked == "Yes", F.col("ym"))).alias("admitted_ym"))
        .withColumn("admitted_ym", F.max("admitted_ym").over(lookback_window))
        .where(all_not_null("admitted_ym"))
    )
    conflicts = lookup(
        answers.where(smoked == "No"), disclosures, client_month, "inner"
    )
    return conflicts.select(*APPLICATION_KEY, *client_month, "admitted_ym")


def with_early_claim_summary(
    applicants: DataFrame, labeled_claims: DataFrame
) -> DataFrame:
    """Add ``first_claim``, ``last_claim`` and ``own_policy`` from the client's ``label1`` claims.

    ``own_policy`` is true if any of those claims is on the application's own policy. The joins are
    salted by row count because an employer's rows are nearly identical and compress too well for
    Spark to detect the skew.
    """
    early_claims = labeled_claims.where(
        (F.col("label1") == 1) & all_not_null("la_num")
    ).select(
        F.col("la_num").alias("client_code"),
        F.col("polno").alias("policy_num"),
        "eventdate",
    )
    applicants, early_claims = materialize_all(
        applicants=applicants, early_claims=early_claims
    )
    claim_dates = early_claims.groupBy("client_code").agg(
        F.min("eventdate").alias("first_claim"), F.max("eventdate").alias("last_claim")
    )
    policy_key = ("client_code", "policy_num")
    claimed_policies = (
        early_claims.select(*policy_key)
        .distinct()
        .withColumn("own_policy", F.lit(True))
    )
    enriched = salted_join(
        applicants,
        claim_dates,
        applicants.groupBy(policy_key[0]).count(),
        APPLICATION_KEY,
    )
    return salted_join(
        enriched,
        claimed_policies,
        applicants.groupBy(*policy_key).count(),
        APPLICATION_KEY,
    )


def audit_label_leakage(applicants: DataFrame, labeled_claims: DataFrame) -> DataFrame:
    """Break down positive labels by source for each proposal month.

    Labels are assigned per client. ``own_policy`` counts positives with a claim on the policy
    applied for. ``any_before`` and ``all_before`` count those where any or all claims predate the
    proposal.
    """
    columns = (*APPLICATION_KEY, "client_code", "policy_num", "proposal_date", "ym")
    return (
        with_early_claim_summary(
            applicants.where(all_not_null("ym")).select(*columns), labeled_claims
        )
        .groupBy("ym")
        .agg(
            F.count("*").alias("applications"),
            F.count("first_claim").alias("positives"),
            F.count("own_policy").alias("own_policy"),
            F.count_if(F.col("first_claim") < F.col("proposal_date")).alias(
                "any_before"
            ),
            F.count_if(F.col("last_claim") < F.col("proposal_date")).alias(
                "all_before"
            ),
        )
    )
