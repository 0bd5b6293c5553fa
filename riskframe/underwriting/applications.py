"""The table of applications that every feature attaches to, and the applicants' own details."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.dates import age_in_years, timestamp_or_null, year_month
from riskframe.functions.text import application_key
from riskframe.operators.grouping import all_not_null
from riskframe.operators.joins import lookup, with_match_flag
from riskframe.sources.extracts import Extracts

APPLICATION_KEY = ("proposal_num", "life_seq")

# Earlier birth dates are placeholders of the source system.
MIN_BIRTH_YEAR = 1900


def build_application_spine(data: Extracts) -> DataFrame:
    """:func:`applicants` with the owner flag ``is_po``, which is null without a customer record."""
    flagged = with_owner_flag(applicants(data), data.proposals, data.customer_records)
    return flagged.withColumn("is_po", F.when(F.col("has_record"), F.col("is_po")))


def applicants(data: Extracts) -> DataFrame:
    """:func:`current_applications` with the life's client code and details, if ``has_record``."""
    return with_customer_record(get_current_applications(data), data.customer_records)


def with_customer_record(applications: DataFrame, records: DataFrame) -> DataFrame:
    """Add the life's client code and details, and ``has_record``, which is null without them."""
    return lookup(
        applications, records.withColumn("has_record", F.lit(True)), "customer_id"
    )


def get_current_applications(data: Extracts) -> DataFrame:
    """One row per life on the newest valid version of each proposal.

    If that version has no usable life, older versions do not step in.
    """
    return with_lives(get_current_versions(data.proposals), data.lives)


def get_current_versions(proposals: DataFrame) -> DataFrame:
    """The newest version of each proposal that is no draft, with its month. Works on streams."""
    saved = proposals.where(all_not_null("proposal_num", "updated_date"))
    newest = _deduplicate_by_max_id(saved, ["proposal_num"], "proposal_id")
    return newest.withColumn("ym", year_month("proposal_date"))


def with_lives(versions: DataFrame, lives: DataFrame) -> DataFrame:
    """Join versions to their numbered lives; of two with one number, the later record counts."""
    numbered = lives.where(all_not_null("proposal_id", "life_seq"))
    distinct_lives = _deduplicate_by_max_id(
        numbered, ["proposal_id", "life_seq"], "la_info_id"
    )
    return versions.join(distinct_lives, "proposal_id").withColumn(
        "app_key", application_key(*APPLICATION_KEY)
    )


def with_owner_flag(
    rows: DataFrame, proposals: DataFrame, records: DataFrame
) -> DataFrame:
    """Add ``is_po``: whether the client owns any proposal version, under any of their records."""
    return with_match_flag(rows, get_owner_clients(proposals, records), "is_po")


def get_owner_clients(proposals: DataFrame, records: DataFrame) -> DataFrame:
    """The ``client_code`` of every record that owns a proposal version, drafts included."""
    owner_ids = proposals.select(F.col("po_id").alias("customer_id")).distinct()
    return records.join(owner_ids, "customer_id", "left_semi").select("client_code")


def with_age_and_bmi(applicants: DataFrame) -> DataFrame:
    """Add birth date, age at proposal and BMI, and drop rows without a usable birth date."""
    return (
        applicants.withColumn("birth_date", timestamp_or_null("dob"))
        .where(F.year("birth_date") >= MIN_BIRTH_YEAR)
        .withColumns(
            {
                "attended_age": age_in_years("birth_date", "proposal_date"),
                "bmi": body_mass_index(),
            }
        )
    )


def body_mass_index() -> Column:
    """From ``weight`` in kilograms and ``height`` in centimetres; null for a height of 0."""
    metres = F.col("height") / 100
    return F.try_divide("weight", metres * metres)


def _deduplicate_by_max_id(
    rows: DataFrame, key: list[str], unique_id: str
) -> DataFrame:
    """Each key's row with the greatest id. One aggregate per column lets unused ones be pruned."""
    others = [name for name in rows.columns if name not in (*key, unique_id)]
    return rows.groupBy(*key).agg(
        F.max(unique_id).alias(unique_id),
        *(F.max_by(name, unique_id).alias(name) for name in others),
    )
