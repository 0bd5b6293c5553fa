"""Queries on applications, the applicants' details and their questionnaire answers."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.plans.exports import export_extract
from riskframe.sources.extracts import Extracts
from riskframe.sources.scratch import new_scratch_path
from riskframe.underwriting import applications
from riskframe.underwriting.applications import APPLICATION_KEY
from riskframe.underwriting.questionnaire import with_questionnaire_features

APPLICATIONS_SQL = """
SELECT proposal_num, life_seq, printf('%09d%d', proposal_num, life_seq) AS app_key, proposal_id,
    proposal_date, strftime(proposal_date, '%Y%m')::INT AS ym, po_id, policy_num, agent_code,
    frequence, basic_component_id, total_premium, ape, la_info_id, customer_id, uw_decision
FROM proposals JOIN lives USING (proposal_id)
WHERE life_seq IS NOT NULL AND proposal_id IN (
    SELECT max(proposal_id) FROM proposals
    WHERE updated_date IS NOT NULL AND proposal_num IS NOT NULL GROUP BY proposal_num
)
QUALIFY la_info_id = max(la_info_id) OVER (PARTITION BY proposal_id, life_seq)
"""


def owner_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each customer record whose client owns a proposal under any of their records."""
    data = Extracts(spark, data_dir)
    customer_records = data.customer_records
    flagged_df = applications.with_owner_flag(
        customer_records, data.proposals, customer_records
    )
    return flagged_df.select("customer_id", "client_code", "is_po")


OWNER_FLAG_SQL = """
SELECT customer_id, client_code, if(client_code IN (
    SELECT client_code FROM customer_records JOIN proposals ON po_id = customer_id
), 1, 0) AS is_po
FROM customer_records
"""


def application_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per life on the latest valid version of each proposal, with customer details."""
    proposal_cols = (
        "proposal_id",
        "proposal_date",
        "ym",
        "po_id",
        "policy_num",
        "agent_code",
    )
    coverage_cols = ("frequence", "basic_component_id", "total_premium", "ape")
    life_cols = ("la_info_id", "customer_id", "uw_decision", "client_code")
    customer_cols = (
        "dob",
        "gender",
        "married_status",
        "height",
        "weight",
        "average_income",
        "is_po",
    )
    spine = applications.build_application_spine(Extracts(spark, data_dir))
    return spine.select(
        *APPLICATION_KEY,
        "app_key",
        *proposal_cols,
        *coverage_cols,
        *life_cols,
        *customer_cols,
    )


APPLICATION_SPINE_SQL = f"""
SELECT a.*, c.client_code, dob, gender, married_status, height, weight, average_income, is_po
FROM ({APPLICATIONS_SQL}) a
LEFT JOIN customer_records c USING (customer_id)
LEFT JOIN ({OWNER_FLAG_SQL}) USING (customer_id)
"""


def age_and_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age at proposal and body mass index for each application with a valid birth date."""
    features_df = applications.with_age_and_bmi(
        applications.applicants(Extracts(spark, data_dir))
    )
    return features_df.select(*APPLICATION_KEY, "birth_date", "attended_age", "bmi")


PARSED_DOB_SQL = r"""
if(regexp_full_match(dob, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
    AND dob NOT LIKE '0000%', try_cast(dob AS TIMESTAMP), NULL)
"""

AGE_AND_BMI_SQL = f"""
SELECT proposal_num, life_seq, {PARSED_DOB_SQL} AS birth_date,
    floor(floor((epoch_us(proposal_date) - epoch_us(birth_date)) / 86400e6) / 365)::INT
        AS attended_age,
    weight / nullif((height / 100) * (height / 100), 0) AS bmi
FROM ({APPLICATION_SPINE_SQL}) WHERE year(birth_date) >= 1900
"""


def _select_questionnaire_features(
    spark: SparkSession, data_dir: str, *feature_cols: str
) -> DataFrame:
    data = Extracts(spark, data_dir)
    features_df = with_questionnaire_features(
        applications.get_current_applications(data), data.answers
    )
    return features_df.select(*APPLICATION_KEY, *feature_cols)


def _latest_answer_sql(column: str, condition: str) -> str:
    return rf"""(
    SELECT proposal_number AS proposal_num, client_id AS life_seq, {column} AS text,
        if(regexp_full_match(text, ' *[+-]?[0-9]{{1,9}}(\.0)? *'), try_cast(text AS INT), NULL)
            AS number
    FROM answers WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY proposal_number, client_id
        ORDER BY created_date DESC NULLS FIRST, {column} DESC NULLS LAST) = 1
    )"""


def alcohol_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's drinks per week from its latest frequency and amount answers."""
    return _select_questionnaire_features(spark, data_dir, "daily_alcohol_consumption")


ALCOHOL_FEATURE_SQL = f"""
SELECT proposal_num, life_seq, days_drinking.number * (CASE band.text
    WHEN '1-2' THEN 1.5 WHEN '3-4' THEN 3.5 WHEN '5-6' THEN 5.5 WHEN '7-10' THEN 8.5
    WHEN '>10' THEN 20 END)::DOUBLE AS daily_alcohol_consumption
FROM ({APPLICATIONS_SQL})
LEFT JOIN {_latest_answer_sql("answer", "question_locator LIKE '%ConsumptionDaysPerWeek%'")}
    days_drinking USING (proposal_num, life_seq)
LEFT JOIN {_latest_answer_sql("answer", "question_locator LIKE '%ConsumptionAmount%'")}
    band USING (proposal_num, life_seq)
"""


def tobacco_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's smoking status and daily cigarettes from its latest answers."""
    return _select_questionnaire_features(
        spark, data_dir, "l12m_smoked", "avg_daily_cig"
    )


_CIGARETTES_CONDITION_SQL = (
    "question_locator LIKE '%Tobacco%' AND question_locator LIKE '%CigarettesPerDay%'"
)

TOBACCO_FEATURES_SQL = f"""
SELECT proposal_num, life_seq, smoking.text AS l12m_smoked,
    if(smoking.life_seq IS NULL, NULL, cigarettes.number) AS avg_daily_cig
FROM ({APPLICATIONS_SQL})
LEFT JOIN {_latest_answer_sql("question_code", "question_locator LIKE '%TobaccoUse%'")}
    smoking USING (proposal_num, life_seq)
LEFT JOIN {_latest_answer_sql("answer", _CIGARETTES_CONDITION_SQL)} cigarettes USING (proposal_num, life_seq)
"""


def impairment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the medical impairments disclosed on each application."""
    return _select_questionnaire_features(spark, data_dir, "impairments_count")


IMPAIRMENT_COUNT_SQL = f"""
SELECT proposal_num, life_seq, if(bool_or(question_locator LIKE '%mpairmentsGroup2%'), 0,
    count(answer) FILTER (regexp_matches(question_locator, '.type'))) AS impairments_count
FROM ({APPLICATIONS_SQL})
LEFT JOIN answers ON proposal_number = proposal_num AND client_id = life_seq
GROUP BY proposal_num, life_seq
"""


def answers_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all answers as TSV and read the files back."""
    return export_extract(
        Extracts(spark, data_dir), "answers", new_scratch_path(spark, "export")
    )


ANSWERS_TEXT_EXPORT_SQL = """
SELECT proposal_number, client_id, created_date, question_locator, question_code, answer
FROM answers
"""
