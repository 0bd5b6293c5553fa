"""Queries that build, split and encode the model table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.values import flag, row_sum
from riskframe.models.encoding import (
    Vocabulary,
    read_vocabulary,
    build_vocabulary_table,
)
from riskframe.models.forest import FEATURES, nonzero_features, with_feature_vector
from riskframe.models.validation import with_folds
from riskframe.plans import features as jobs
from riskframe.plans.lapse import LapseStore
from riskframe.queries import applications, history, products
from riskframe.queries.claims import CLIENT_LABELS_SQL
from riskframe.queries.parameters import (
    AGENT_LAG_MONTHS,
    RUN_DATE,
    SPLIT,
    STORED_RUN_DATES,
)
from riskframe.session import run_concurrently
from riskframe.sources.extracts import Extracts
from riskframe.sources.scratch import materialize, new_scratch_path
from riskframe.underwriting.applications import APPLICATION_KEY
from riskframe.underwriting.features import (
    LABELED_TABLE_SCHEMA,
    MODEL_TABLE_SCHEMA,
    build_model_population,
    model_table,
)
from riskframe.underwriting.model import (
    CATEGORICAL_FEATURES,
    EARLY_CLAIM_MODEL,
    NUMERIC_FEATURES,
)


def clean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's features and label, with missing values filled or dropped."""
    return model_table(Extracts(spark, data_dir), RUN_DATE).select(
        *MODEL_TABLE_SCHEMA.names
    )


RAW_FEATURES_SQL = f"""
SELECT proposal_num, life_seq, app_key, proposal_date, uw_decision, label1, frequence, is_po,
    gender, married_status, spine.ym, total_premium, ape, height, weight, average_income, total_sa,
    daily_alcohol_consumption, l12m_smoked, avg_daily_cig, impairments_count, attended_age, bmi,
    ds_ps_ismedci, agsale_pol_bad, agsale_risk_score, manually_uab, productline_risk_score,
    job_historical_riskscore
FROM ({applications.AGE_AND_BMI_SQL})
JOIN ({applications.APPLICATION_SPINE_SQL}) spine USING (proposal_num, life_seq)
JOIN ({applications.ALCOHOL_FEATURE_SQL}) USING (proposal_num, life_seq)
JOIN ({applications.TOBACCO_FEATURES_SQL}) USING (proposal_num, life_seq)
JOIN ({applications.IMPAIRMENT_COUNT_SQL}) USING (proposal_num, life_seq)
JOIN ({products.TOTAL_SUM_ASSURED_SQL}) USING (proposal_num, life_seq)
JOIN ({products.HEALTH_PRODUCT_FLAG_SQL}) USING (proposal_num, life_seq)
JOIN ({products.WEIGHTED_EXPOSURE_SQL}) USING (proposal_num, life_seq)
JOIN ({history.AGENT_BAD_POLICIES_SQL}) USING (proposal_num, life_seq)
JOIN ({history.AGENT_RISK_SCORE_SQL}) USING (proposal_num, life_seq)
JOIN ({history.PRODUCT_RISK_SCORE_SQL}) USING (proposal_num, life_seq)
JOIN ({history.OCCUPATION_RISK_SCORE_SQL}) USING (proposal_num, life_seq)
LEFT JOIN ({CLIENT_LABELS_SQL}) USING (client_code)
"""

CLEAN_FEATURES_SQL = f"""
SELECT * FROM (
    SELECT * REPLACE (
        coalesce(uw_decision, 'xpress') AS uw_decision,
        if(coalesce(married_status, '') IN ('', ' ', 'U', 'DD'), 'unknown', married_status)
            AS married_status,
        if(l12m_smoked = 'Yes', 1, 0) AS l12m_smoked,
        coalesce(label1, 0) AS label1,
        coalesce(average_income, 0) AS average_income,
        coalesce(daily_alcohol_consumption, 0) AS daily_alcohol_consumption,
        coalesce(avg_daily_cig, 0) AS avg_daily_cig,
        coalesce(agsale_pol_bad, 0) AS agsale_pol_bad,
        coalesce(agsale_risk_score, 0) AS agsale_risk_score,
        coalesce(job_historical_riskscore, 0) AS job_historical_riskscore
    ) FROM ({RAW_FEATURES_SQL})
) WHERE COLUMNS(*) IS NOT NULL
"""


def features_from_stored_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four-label model table from stored snapshots and prior-month agent claims."""
    data = Extracts(spark, data_dir)
    lapse_dir, agents_dir, output_dir = (
        new_scratch_path(spark, name) for name in ("lapse", "agents", "table")
    )

    def store_snapshots() -> None:
        LapseStore(spark, lapse_dir).store_snapshots(data.coverages, STORED_RUN_DATES)

    run_concurrently(
        spark, [store_snapshots, lambda: jobs.store_agent_claims(data, agents_dir)]
    )
    return jobs.publish_model_table(
        data, lapse_dir, agents_dir, output_dir, AGENT_LAG_MONTHS
    )


FEATURES_FROM_STORED_OUTPUTS_SQL = f"""
SELECT {", ".join(LABELED_TABLE_SCHEMA.names)} FROM (
    SELECT clean.* REPLACE (
            coalesce(prev_pol_bad, 0) AS agsale_pol_bad, coalesce(claims, 0) AS agsale_risk_score),
        coalesce(label2, 0) AS label2, coalesce(label3, 0) AS label3, coalesce(label4, 0) AS label4
    FROM ({CLEAN_FEATURES_SQL.replace(str(RUN_DATE), str(max(STORED_RUN_DATES)))}) clean
    JOIN ({applications.APPLICATION_SPINE_SQL}) spine USING (proposal_num, life_seq)
    JOIN ({history.LAGGED_AGENT_FEATURES_SQL}) USING (proposal_num, life_seq)
    LEFT JOIN ({CLIENT_LABELS_SQL}) USING (client_code)
    LEFT JOIN ({history.AGENT_MONTHLY_CLAIMS_SQL}) kept ON kept.agent_code = spine.agent_code
        AND kept.ym = strftime(clean.proposal_date - INTERVAL 1 MONTH, '%Y%m')::INT
)
"""


def underwriting_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the one-hot encoded model table as text and read it back.

    To keep the schema fixed, each group of indicators is collapsed to the active indicator's name.
    """
    table = jobs.build_model_table(Extracts(spark, data_dir), RUN_DATE)
    stored = jobs.run_features(table, new_scratch_path(spark, "features"))
    vocabulary = stored.vocabulary
    return (
        stored.read()
        .withColumns(vocabulary.hot_indicators())
        .drop(*vocabulary.indicators)
    )


UNDERWRITING_FEATURES_SQL = f"""
SELECT * EXCLUDE (frequence, is_po, gender, married_status, ym),
    'frequence_' || (dense_rank() OVER (ORDER BY frequence::TEXT) - 1) AS frequence_hot,
    'is_po_' || (dense_rank() OVER (ORDER BY is_po::TEXT) - 1) AS is_po_hot,
    'gender_' || (dense_rank() OVER (ORDER BY gender) - 1) AS gender_hot,
    'married_status_' || (dense_rank() OVER (ORDER BY married_status) - 1) AS married_status_hot,
    'ym_' || (dense_rank() OVER (ORDER BY ym::TEXT) - 1) AS ym_hot
FROM ({CLEAN_FEATURES_SQL})
"""


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split applications into a training set and an out-of-time test set."""
    train_test = SPLIT.both(
        build_model_population(Extracts(spark, data_dir), only=SPLIT.period)
    )
    return train_test.select(*APPLICATION_KEY, "proposal_date", "label1", "split")


SPLIT_FEATURES_SQL = f"""
SELECT *, CASE WHEN ym BETWEEN 201701 AND 201812 THEN 'train'
    WHEN ym BETWEEN 201901 AND 201905 THEN 'test' END AS split
FROM ({CLEAN_FEATURES_SQL})
"""

TIME_SPLIT_SQL = f"""
SELECT proposal_num, life_seq, proposal_date, label1, split
FROM ({SPLIT_FEATURES_SQL}) WHERE split IS NOT NULL
"""


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to ten stratified folds in key order."""
    train = build_model_population(Extracts(spark, data_dir), only=SPLIT.train_period)
    return with_folds(train.select(*APPLICATION_KEY, "label1"), EARLY_CLAIM_MODEL)


STRATIFIED_FOLDS_SQL = f"""
SELECT proposal_num, life_seq, label1,
    (10 * (row_number() OVER (PARTITION BY label1 ORDER BY proposal_num, life_seq) - 1)
        // count(*) OVER (PARTITION BY label1))::INT AS fold
FROM ({SPLIT_FEATURES_SQL}) WHERE split = 'train'
"""


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the one-hot vocabulary on the training rows, save it and read it back."""
    train = build_model_population(Extracts(spark, data_dir), only=SPLIT.train_period)
    return read_vocabulary(spark, _save_vocabulary(train))


def _save_vocabulary(table: DataFrame) -> str:
    path = new_scratch_path(table.sparkSession, "vocabulary")
    build_vocabulary_table(SPLIT.train(table), CATEGORICAL_FEATURES).write.parquet(path)
    return path


_ENCODING_SQL = f"""
WITH model_rows AS MATERIALIZED ({SPLIT_FEATURES_SQL}),
categories AS (
    SELECT proposal_num, life_seq, split, unnest(range(5)) AS column_rank,
        unnest(['frequence', 'is_po', 'gender', 'married_status', 'ym']) AS column_name,
        unnest([frequence::TEXT, is_po::TEXT, gender, married_status, ym::TEXT]) AS category
    FROM model_rows
), vocabulary AS (
    SELECT column_name, category,
        (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS slot,
        column_name || '_' || slot AS indicator, count(*) AS row_count,
        18 + row_number() OVER (ORDER BY column_rank, category) AS vector_slot
    FROM categories WHERE split = 'train' GROUP BY column_rank, column_name, category
)
"""

CATEGORY_VOCABULARY_SQL = (
    f"{_ENCODING_SQL} SELECT * EXCLUDE (vector_slot) FROM vocabulary"
)


def apply_saved_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode and materialize all applications using the saved training vocabulary.

    Returns the active indicator for each column and the count of ``unseen`` categories.
    """
    table = model_table(Extracts(spark, data_dir), RUN_DATE)
    vocabulary = Vocabulary.load(spark, _save_vocabulary(table), CATEGORICAL_FEATURES)
    encoded = materialize(vocabulary.encode(table.to(MODEL_TABLE_SCHEMA)), "encoded")
    active_indicators = vocabulary.hot_indicators()
    unseen_count = row_sum(flag(F.col(name).isNull()) for name in active_indicators)
    return encoded.withColumns(active_indicators).select(
        *APPLICATION_KEY, *active_indicators, unseen_count.alias("unseen")
    )


APPLY_SAVED_ENCODER_SQL = f"""
{_ENCODING_SQL}
SELECT proposal_num, life_seq,
    max(indicator) FILTER (column_name = 'frequence') AS frequence_hot,
    max(indicator) FILTER (column_name = 'is_po') AS is_po_hot,
    max(indicator) FILTER (column_name = 'gender') AS gender_hot,
    max(indicator) FILTER (column_name = 'married_status') AS married_status_hot,
    max(indicator) FILTER (column_name = 'ym') AS ym_hot,
    (5 - count(indicator))::INT AS unseen
FROM categories LEFT JOIN vocabulary USING (column_name, category)
GROUP BY proposal_num, life_seq
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the train and test feature vectors and return their non-zero values by name."""
    table = jobs.build_model_table(
        Extracts(spark, data_dir), RUN_DATE, only=SPLIT.period
    )
    vocabulary = Vocabulary.fit(SPLIT.train(table), CATEGORICAL_FEATURES)
    vectors = with_feature_vector(SPLIT.both(table), EARLY_CLAIM_MODEL, vocabulary)
    stored = materialize(
        vectors.select(*APPLICATION_KEY, "label1", "split", FEATURES), "vectors"
    )
    return nonzero_features(stored, *APPLICATION_KEY)


NUMERIC_VALUES_SQL = f"""
unnest({list(NUMERIC_FEATURES)}) AS feature,
unnest([{", ".join(NUMERIC_FEATURES)}]::DOUBLE[]) AS value
"""

ASSEMBLE_FEATURES_SQL = f"""
{_ENCODING_SQL}
SELECT * FROM (
    SELECT proposal_num, life_seq, unnest(range(19))::INT AS slot, {NUMERIC_VALUES_SQL}
    FROM model_rows WHERE split IS NOT NULL
) WHERE value <> 0
UNION ALL
SELECT proposal_num, life_seq, vector_slot::INT, indicator, 1
FROM categories JOIN vocabulary USING (column_name, category) WHERE split IS NOT NULL
"""
