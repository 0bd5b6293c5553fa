"""Recipes for scalar date, string and numeric transformations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import dates, text, values
from riskframe.operators.grouping import all_not_null
from riskframe.operators.joins import lookup
from riskframe.queries.applications import PARSED_DOB_SQL
from riskframe.rates import EXTENDED_TERMS
from riskframe.sources.extracts import Extracts
from riskframe.underwriting.decisions import ENGINE_CODES
from riskframe.underwriting.products import TERM_RATED_CODE_PATTERN


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each date of birth as a timestamp, returning null for invalid dates."""
    parsed = dates.timestamp_or_null("dob").alias("birth_date")
    return Extracts(spark, data_dir).customer_records.select(
        "customer_id", "dob", parsed
    )


PARSE_TIMESTAMP_SQL = (
    f"SELECT customer_id, dob, {PARSED_DOB_SQL} AS birth_date FROM customer_records"
)


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each policy's issue month, month start timestamp and second anniversary month."""
    ym = dates.year_month("issue_date")
    return Extracts(spark, data_dir).policies.select(
        "policyid",
        ym.alias("ym"),
        dates.month_start(ym).alias("month_start"),
        dates.shift_month(ym, 24).alias("second_anniversary_ym"),
    )


YEAR_MONTH_SQL = """
SELECT policyid, strftime(issue_date, '%Y%m')::INT AS ym,
    date_trunc('month', issue_date)::TIMESTAMP AS month_start,
    strftime(issue_date + INTERVAL 2 YEAR, '%Y%m')::INT AS second_anniversary_ym
FROM policies
"""


def month_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate every month from each agent's first to last sale, including months without sales."""
    ym = dates.year_month("issue_date")
    return (
        Extracts(spark, data_dir)
        .policies.where(all_not_null("agentid_agsale", "issue_date"))
        .groupBy("agentid_agsale")
        .agg(F.min(ym).alias("first"), F.max(ym).alias("last"))
        .select(
            "agentid_agsale",
            F.explode(dates.month_sequence("first", "last")).alias("ym"),
        )
    )


MONTH_SEQUENCE_SQL = """
SELECT agentid_agsale, strftime(unnest(generate_series(
    date_trunc('month', min(issue_date)), max(issue_date), INTERVAL 1 MONTH)), '%Y%m')::INT AS ym
FROM policies WHERE agentid_agsale IS NOT NULL GROUP BY agentid_agsale
"""


def elapsed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute months from proposal date to last update for each proposal version, rounded up."""
    months = dates.elapsed_months("proposal_date", "updated_date").alias("months_open")
    return Extracts(spark, data_dir).proposals.select("proposal_id", months)


ELAPSED_MONTHS_SQL = """
SELECT proposal_id,
    ceil((epoch_us(updated_date) - epoch_us(proposal_date)) / 2629746e6)::BIGINT AS months_open
FROM proposals
"""


def age_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the owner's age as of the proposal date for each proposal version."""
    dob_df = parse_timestamp(spark, data_dir).withColumnRenamed("customer_id", "po_id")
    age = dates.age_in_years("birth_date", "proposal_date").alias("owner_age")
    return lookup(Extracts(spark, data_dir).proposals, dob_df, "po_id").select(
        "proposal_id", age
    )


AGE_YEARS_SQL = f"""
SELECT proposal_id,
    floor(floor((epoch_us(proposal_date) - epoch_us(birth_date)) / 86400e6) / 365)::INT AS owner_age
FROM proposals LEFT JOIN ({PARSE_TIMESTAMP_SQL}) ON customer_id = po_id
"""


def cast_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each answer to an integer and a yes/no flag where possible."""
    return Extracts(spark, data_dir).answers.select(
        F.col("proposal_number").cast("string").alias("proposal"),
        text.parse_integer("answer").alias("number"),
        (F.col("question_code") == "Yes").cast("int").alias("said_yes"),
    )


CAST_TYPES_SQL = r"""
SELECT proposal_number::TEXT AS proposal,
    if(regexp_full_match(answer, ' *[+-]?[0-9]{1,9}(\.0)? *'), try_cast(answer AS INT), NULL)
        AS number,
    (question_code = 'Yes')::INT AS said_yes
FROM answers
"""


def zero_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad each client code to the eight-digit format used by the client register."""
    padded = text.zero_pad("client_code", 8).alias("clntnum")
    return Extracts(spark, data_dir).customer_records.select("customer_id", padded)


ZERO_PAD_SQL = """
SELECT customer_id, repeat('0', 8 - length(client_code::TEXT)) || client_code AS clntnum
FROM customer_records
"""


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each answer with its formatted composite application key."""
    key = text.application_key("proposal_number", "client_id").alias("app_key")
    return Extracts(spark, data_dir).answers.select(key, "question_locator", "answer")


COMPOSITE_KEY_SQL = """
SELECT printf('%09d%d', proposal_number, client_id) AS app_key, question_locator, answer
FROM answers
"""


def regex_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag components whose code matches a waiver or disability rider."""
    rated = values.flag(F.col("component_code").rlike(TERM_RATED_CODE_PATTERN)).alias(
        "term_rated"
    )
    return Extracts(spark, data_dir).components.select(
        "component_id", "component_code", rated
    )


REGEX_CONTAINS_SQL = """
SELECT component_id, component_code,
    if(regexp_matches(component_code, 'OPW[0-9]|UCW[0-9]|DSR[0-9]'), 1, 0) AS term_rated
FROM components
"""


def slice_and_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each legacy decision and split its code into life and benefit."""
    return Extracts(spark, data_dir).legacy_decisions.select(
        "proposal_num",
        F.substring("decision_code", 1, 1).alias("life"),
        F.substring("decision_code", -1, 1).alias("benefit"),
        text.strip_whitespace("decision_data").alias("verdict"),
    )


SLICE_AND_TRIM_SQL = r"""
SELECT proposal_num, left(decision_code, 1) AS life, right(decision_code, 1) AS benefit,
    regexp_replace(decision_data, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS verdict
FROM legacy_decisions
"""


def is_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag client register rows whose client number is numeric, and so usable as a join key."""
    usable = values.flag(text.is_digits("clntnum")).alias("usable")
    return Extracts(spark, data_dir).client_occupations.select("clntnum", usable)


IS_NUMERIC_SQL = """
SELECT clntnum, if(regexp_full_match(clntnum, '[0-9]+'), 1, 0) AS usable FROM client_occupations
"""


def arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each claim's severity (null if the sum insured is 0) and remaining sum insured."""
    return Extracts(spark, data_dir).claims.select(
        "polno",
        F.try_divide("totalamount", "faceamount").alias("severity"),
        (F.col("faceamount") - F.col("totalamount")).alias("remaining"),
    )


ARITHMETIC_SQL = """
SELECT polno, totalamount / nullif(faceamount, 0) AS severity, faceamount - totalamount AS remaining
FROM claims
"""


def row_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the four code columns are neither null nor blank for each engine run."""
    code_count = values.row_sum(
        (F.trim(code) != "").cast("int") for code in ENGINE_CODES
    )
    outcomes_df = Extracts(spark, data_dir).engine_outcomes
    return outcomes_df.select(
        "proposal_number", "client_id", code_count.alias("codes_raised")
    )


ROW_SUM_SQL = """
SELECT proposal_number, client_id,
    if(trim(requirement_code) <> '', 1, 0) + if(trim(me_code) <> '', 1, 0)
    + if(trim(is_code) <> '', 1, 0) + if(trim(adjustment) <> '', 1, 0) AS codes_raised
FROM engine_outcomes
"""


def integer_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count components sold for each term in the factor curves, including terms without sales."""
    by_term = Extracts(spark, data_dir).components.groupBy("premium_term")
    return (
        spark.range(1, EXTENDED_TERMS.stop)
        .select(F.col("id").cast("int").alias("premium_term"))
        .join(by_term.agg(F.count("*").alias("sold")), "premium_term", "left")
        .fillna(0, ["sold"])
    )


INTEGER_SERIES_SQL = """
SELECT term::INT AS premium_term, count(component_id) AS sold
FROM range(1, 78) terms(term) LEFT JOIN components ON premium_term = term GROUP BY term
"""
