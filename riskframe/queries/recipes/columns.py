"""Recipes for projection, filtering, recoding and null handling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.values import collapse_placeholders, flag, map_codes, recode
from riskframe.lapse.riders import RIDER_GROUPS
from riskframe.months import Period
from riskframe.operators.grouping import all_not_null
from riskframe.sources.extracts import Extracts
from riskframe.underwriting.decisions import ADVERSE_DECISIONS
from riskframe.underwriting.features import UNKNOWN_MARITAL_STATUS
from riskframe.underwriting.questionnaire import DRINKING_BAND, DRINKS_BY_BAND


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each proposal version's premium columns; other columns are pruned from the scan."""
    proposals = Extracts(spark, data_dir).proposals
    return proposals.select(
        "proposal_num", "proposal_id", "frequence", "total_premium", "ape"
    )


PROJECT_COLUMNS_SQL = (
    "SELECT proposal_num, proposal_id, frequence, total_premium, ape FROM proposals"
)


def project_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first two legacy decision columns by position and all client columns by regex."""
    decisions = Extracts(spark, data_dir).legacy_decisions
    return decisions.select(
        *decisions.columns[:2], decisions.colRegex("`client_num.*`")
    )


PROJECT_BY_RULE_SQL = """
SELECT proposal_num, underwriten_date, client_num1, client_num2, client_num3, client_num4
FROM legacy_decisions
"""


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename engine decision keys to match the application key and prefix the other columns."""
    runs = Extracts(spark, data_dir).engine_outcomes
    renames = {"proposal_number": "proposal_num", "client_id": "life_seq"}
    renames |= {name: f"engine_{name}" for name in ("created_date", "final_decision")}
    return runs.select(*renames).withColumnsRenamed(renames)


RENAME_COLUMNS_SQL = """
SELECT proposal_number AS proposal_num, client_id AS life_seq, created_date AS engine_created_date,
    final_decision AS engine_final_decision
FROM engine_outcomes
"""


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to 2017 and 2018 claims that were not withdrawn, including null statuses."""
    in_period = Period(date(2017, 1, 1), date(2019, 1, 1)).contains("eventdate")
    not_withdrawn = ~F.col("claimstatus").eqNullSafe("Withdrawn")
    return Extracts(spark, data_dir).claims.where(in_period & not_withdrawn)


FILTER_COMPARE_SQL = """
SELECT * FROM claims
WHERE year(eventdate) IN (2017, 2018) AND claimstatus IS DISTINCT FROM 'Withdrawn'
"""


def filter_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop customer records with a null in any column."""
    records = Extracts(spark, data_dir).customer_records
    return records.where(all_not_null(*records.columns))


FILTER_NULLS_SQL = "SELECT * FROM customer_records WHERE COLUMNS(*) IS NOT NULL"


def flag_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each life record that has an adverse decision; a null decision gives 0."""
    is_adverse = flag(F.col("uw_decision").isin(*ADVERSE_DECISIONS)).alias("adverse")
    return Extracts(spark, data_dir).lives.select(
        "la_info_id", "uw_decision", is_adverse
    )


FLAG_IN_LIST_SQL = """
SELECT la_info_id, uw_decision,
    if(uw_decision IN ('CA', 'PP', 'PP1', 'PP2', 'PP3', 'DC', 'DC1', 'ME/IS'), 1, 0) AS adverse
FROM lives
"""


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each claim as full, partial or unknown relative to the sum insured."""
    claim_amount = F.col("totalamount")
    sum_insured = F.col("faceamount")
    extent = (
        F.when(claim_amount >= sum_insured, "full")
        .when(claim_amount < sum_insured, "part")
        .otherwise("unknown")
    )
    return Extracts(spark, data_dir).claims.select(
        "polno", "eventdate", extent.alias("extent")
    )


CASE_WHEN_SQL = """
SELECT polno, eventdate, CASE WHEN totalamount >= faceamount THEN 'full'
    WHEN totalamount < faceamount THEN 'part' ELSE 'unknown' END AS extent
FROM claims
"""


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null income and gender values in customer records with defaults."""
    defaults = {"average_income": 0, "gender": "unknown"}
    records = Extracts(spark, data_dir).customer_records
    return records.select("customer_id", *defaults).fillna(defaults)


FILL_NULLS_SQL = """
SELECT customer_id, coalesce(average_income, 0) AS average_income,
    coalesce(gender, 'unknown') AS gender
FROM customer_records
"""


def coalesce_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each claim's reserve as the claim amount, falling back to the sum insured if null."""
    reserve = F.coalesce("totalamount", "faceamount").alias("reserve")
    return Extracts(spark, data_dir).claims.select("polno", "eventdate", reserve)


COALESCE_COLUMNS_SQL = (
    "SELECT polno, eventdate, coalesce(totalamount, faceamount) AS reserve FROM claims"
)


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each coverage change's rider type to its group, leaving unmapped types unchanged."""
    rider_group = recode("rider_type", RIDER_GROUPS).alias("rider_group")
    return Extracts(spark, data_dir).coverages.select(
        "change_id", "rider_type", rider_group
    )


RECODE_VALUES_SQL = """
SELECT change_id, rider_type, CASE rider_type WHEN 'ADD' THEN 'accident_r' WHEN 'CIR' THEN 'ci_r'
    WHEN 'HCR' THEN 'health_r' WHEN 'HSR' THEN 'health_r' WHEN 'TLR' THEN 'term_r'
    ELSE rider_type END AS rider_group
FROM coverages
"""


def lookup_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map alcohol consumption bands to a number of drinks; unmapped answers become null."""
    answers = Extracts(spark, data_dir).answers
    return answers.where(F.col("question_locator").contains(DRINKING_BAND)).select(
        "proposal_number",
        "client_id",
        "answer",
        map_codes("answer", DRINKS_BY_BAND).alias("drinks"),
    )


LOOKUP_VALUES_SQL = """
SELECT proposal_number, client_id, answer, (CASE answer WHEN '1-2' THEN 1.5 WHEN '3-4' THEN 3.5
    WHEN '5-6' THEN 5.5 WHEN '7-10' THEN 8.5 WHEN '>10' THEN 20 END)::DOUBLE AS drinks
FROM answers WHERE question_locator LIKE '%ConsumptionAmount%'
"""


def collapse_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null and sentinel marital status values with ``unknown``."""
    status = collapse_placeholders(
        "married_status", UNKNOWN_MARITAL_STATUS, into="unknown"
    )
    return Extracts(spark, data_dir).customer_records.select(
        "customer_id", status.alias("status")
    )


COLLAPSE_SENTINELS_SQL = """
SELECT customer_id,
    if(coalesce(married_status, '') IN ('', ' ', 'U', 'DD'), 'unknown', married_status) AS status
FROM customer_records
"""


def attach_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each proposal version's yearly premium and flag mismatches with ``ape``."""
    yearly_premium = F.col("total_premium") * F.col("frequence")
    return project_columns(spark, data_dir).withColumns(
        {
            "yearly_premium": yearly_premium,
            "ape_differs": flag(yearly_premium != F.col("ape")),
        }
    )


ATTACH_COLUMNS_SQL = f"""
SELECT *, total_premium * frequence AS yearly_premium,
    if(yearly_premium <> ape, 1, 0) AS ape_differs
FROM ({PROJECT_COLUMNS_SQL})
"""
