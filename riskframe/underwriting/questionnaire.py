"""Alcohol, tobacco and impairment features derived from questionnaire answers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.text import contains_any, parse_integer
from riskframe.functions.values import map_codes
from riskframe.operators.grouping import latest_value_struct, all_not_null
from riskframe.underwriting.applications import APPLICATION_KEY

# Maps each answer band to a number of drinks per drinking day.
DRINKS_BY_BAND = {"1-2": 1.5, "3-4": 3.5, "5-6": 5.5, "7-10": 8.5, ">10": 20.0}

# Question locator substrings that identify each question.
DRINKING_DAYS = "ConsumptionDaysPerWeek"
DRINKING_BAND = "ConsumptionAmount"
TOBACCO_SECTION = "Tobacco"
TOBACCO_USE = "TobaccoUse"
DAILY_CIGARETTES = "CigarettesPerDay"
IMPAIRMENT_TYPE = "type"
SECOND_IMPAIRMENT_GROUP = "mpairmentsGroup2"

_USED_QUESTIONS = (
    DRINKING_DAYS,
    DRINKING_BAND,
    TOBACCO_SECTION,
    IMPAIRMENT_TYPE,
    SECOND_IMPAIRMENT_GROUP,
)

FEATURES = (
    "daily_alcohol_consumption",
    "l12m_smoked",
    "avg_daily_cig",
    "impairments_count",
)

# Aggregate function per column for merging :func:`summarize_answers` results for the same life.
SUMMARY_AGGREGATES = {
    **dict.fromkeys(("days", "band", "smoking", "cigarettes"), F.max),
    "impairments": F.sum,
    "second_group": F.bool_or,
}


def questionnaire_features(answers: DataFrame) -> DataFrame:
    """Compute the features for every life that has answers, in a single aggregation.

    The latest answer to each question is used, even if it is invalid.

    - ``daily_alcohol_consumption``: drinking days times drinks; a weekly amount despite its name.
    - ``l12m_smoked``: the question code (Yes or No) of the tobacco question.
    - ``avg_daily_cig``: cigarettes per day; null if the tobacco question was not asked.
    - ``impairments_count``: answered impairment types; 0 if the second group of questions was used.
    """
    return with_derived_features(summarize_answers(answers)).select(
        *APPLICATION_KEY, *FEATURES
    )


def summarize_answers(answers: DataFrame) -> DataFrame:
    """Return each life's latest dated answer per question and a summary of impairment answers."""
    locator = F.col("question_locator")
    locator_contains = locator.contains
    is_cigarette_question = locator_contains(TOBACCO_SECTION) & locator_contains(
        DAILY_CIGARETTES
    )
    is_impairment_type = locator_contains(IMPAIRMENT_TYPE) & locator.rlike(
        rf"[^\n]{IMPAIRMENT_TYPE}"
    )
    return (
        answers.where(all_not_null("proposal_number", "client_id"))
        .withColumnsRenamed(
            {"proposal_number": "proposal_num", "client_id": "life_seq"}
        )
        .groupBy(*APPLICATION_KEY)
        .agg(
            latest_value_struct(
                "answer", "created_date", locator_contains(DRINKING_DAYS)
            ).alias("days"),
            latest_value_struct(
                "answer", "created_date", locator_contains(DRINKING_BAND)
            ).alias("band"),
            latest_value_struct(
                "question_code", "created_date", locator_contains(TOBACCO_USE)
            ).alias("smoking"),
            latest_value_struct("answer", "created_date", is_cigarette_question).alias(
                "cigarettes"
            ),
            F.count(F.when(is_impairment_type, F.col("answer"))).alias("impairments"),
            F.bool_or(locator_contains(SECOND_IMPAIRMENT_GROUP)).alias("second_group"),
        )
    )


def with_derived_features(summaries: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns to the output of :func:`summarize_answers`."""
    weekly_drinks = parse_integer("days.answer") * map_codes(
        "band.answer", DRINKS_BY_BAND
    )
    return summaries.withColumns(
        {
            "daily_alcohol_consumption": weekly_drinks,
            "l12m_smoked": F.col("smoking.question_code"),
            "avg_daily_cig": F.when(
                all_not_null("smoking"), parse_integer("cigarettes.answer")
            ),
            "impairments_count": F.when(F.col("second_group"), 0).otherwise(
                F.col("impairments")
            ),
        }
    )


def with_questionnaire_features(
    applications: DataFrame, answers: DataFrame
) -> DataFrame:
    """Add :func:`questionnaire_features`. Without answers, impairments are 0 and the rest null."""
    features = questionnaire_features(
        answers.where(contains_any("question_locator", _USED_QUESTIONS))
    )
    return applications.join(features, list(APPLICATION_KEY), "left").fillna(
        0, ["impairments_count"]
    )
