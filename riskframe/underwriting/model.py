"""Early-claim model specifications."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.models.forest import ModelSpec
from riskframe.underwriting.applications import APPLICATION_KEY
from riskframe.underwriting.claims import LABELS

NUMERIC_FEATURES = (
    "total_premium",
    "ape",
    "life_seq",
    "height",
    "weight",
    "average_income",
    "total_sa",
    "daily_alcohol_consumption",
    "l12m_smoked",
    "avg_daily_cig",
    "impairments_count",
    "attended_age",
    "bmi",
    "ds_ps_ismedci",
    "agsale_pol_bad",
    "agsale_risk_score",
    "manually_uab",
    "productline_risk_score",
    "job_historical_riskscore",
)
CATEGORICAL_FEATURES = ("frequence", "is_po", "gender", "married_status", "ym")

# These predict a medical or critical-illness claim within 24 and 12 months of issue, respectively.
EARLY_CLAIM_MODEL = ModelSpec(
    APPLICATION_KEY, "label1", NUMERIC_FEATURES, CATEGORICAL_FEATURES
)
FIRST_YEAR_CLAIM_MODEL = replace(EARLY_CLAIM_MODEL, label="label12")

TARGETS = (*LABELS, "label12")


def get_claim_model_spec(label: str) -> ModelSpec:
    """Return the early-claim model spec for one of ``TARGETS``. Labels are never used as features."""
    if label not in TARGETS:
        raise ValueError(
            f"There is no label {label!r}; choose one of {', '.join(TARGETS)}"
        )
    return replace(EARLY_CLAIM_MODEL, label=label)


def unpivot_numeric_features(model_table: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the numeric features to long format: one ``feature`` and ``value`` per row."""
    numeric_columns = (F.col(name).cast("double") for name in NUMERIC_FEATURES)
    return model_table.select(*id_columns, *numeric_columns).unpivot(
        list(id_columns), None, "feature", "value"
    )


def get_applicant_segments() -> dict[str, Column]:
    """Return the segment expressions across which the model should perform consistently."""
    return {
        "gender": F.col("gender"),
        "age_decade": F.floor(F.col("attended_age") / 10) * 10,
        "smoker": F.col("l12m_smoked"),
        "health_cover": F.col("ds_ps_ismedci"),
    }
