"""Queries for training, scoring and evaluating the early-claim random forest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.models import evaluation, monitoring, validation
from riskframe.models.forest import RiskModel
from riskframe.months import Period
from riskframe.operators.statistics import describe
from riskframe.plans import assessment, scoring, training
from riskframe.plans.features import build_model_table
from riskframe.queries import features, parameters
from riskframe.queries.parameters import (
    FIRST_NEW_MONTH,
    FIRST_YEAR_SPLIT,
    RUN_DATE,
    SINCE_TRAINING,
    SPLIT,
)
from riskframe.sources.extracts import Extracts
from riskframe.sources.scratch import materialize, new_scratch_path
from riskframe.underwriting.applications import APPLICATION_KEY
from riskframe.underwriting.model import (
    EARLY_CLAIM_MODEL,
    FIRST_YEAR_CLAIM_MODEL,
    get_applicant_segments,
)


def _load_model_table(
    spark: SparkSession, data_dir: str, period: Period = SPLIT.period
) -> DataFrame:
    return build_model_table(Extracts(spark, data_dir), RUN_DATE, only=period)


def stored_model(table: DataFrame) -> RiskModel:
    """Fit the early-claim model on the table's training period, then save and reload it."""
    path = new_scratch_path(table.sparkSession, "model")
    return training.train_and_reload(SPLIT.train(table), EARLY_CLAIM_MODEL, path)


def _build_decile_report(test_scores: DataFrame) -> DataFrame:
    ranked = evaluation.with_deciles(test_scores, "risk_pct", APPLICATION_KEY)
    return evaluation.decile_report(ranked, "label1")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest; report its size, test ROC AUC and any change on reload."""
    table = _load_model_table(spark, data_dir)
    path = new_scratch_path(spark, "model")
    return training.train_and_verify(
        SPLIT.train(table), SPLIT.test(table), EARLY_CLAIM_MODEL, path
    )


def score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the out-of-time test applications with the saved and reloaded model."""
    table = _load_model_table(spark, data_dir)
    return training.score_with_labels(stored_model(table), SPLIT.test(table))


def score_new_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score applications after the test period with the saved model and write scores by month."""
    table = _load_model_table(spark, data_dir, SINCE_TRAINING)
    output_dir = new_scratch_path(spark, "scoring")
    return scoring.store_scores(stored_model(table), table, FIRST_NEW_MONTH, output_dir)


def decile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gains by score decile and the claim rate if lower-risk deciles skipped review."""
    return _build_decile_report(score_applications(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test-period confusion matrix as counts and per-class proportions."""
    return evaluation.confusion_matrix(score_applications(spark, data_dir), "label1")


def score_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and exact quartiles of test scores by claim label."""
    scores = score_applications(spark, data_dir)
    return describe(
        scores.select("label1", F.col("risk_pct").alias("value")), by=["label1"]
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed claim rates by risk band for the test period."""
    return monitoring.calibration(score_applications(spark, data_dir), "label1")


def score_quality_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report predicted and observed claim rates and ROC AUC by gender, age, smoking and cover."""
    table = _load_model_table(spark, data_dir)
    segments = get_applicant_segments()
    scored = stored_model(table).score(SPLIT.test(table)).withColumns(segments)
    scored = materialize(scored.select("label1", "risk_pct", *segments), "scores")
    return monitoring.quality_by_segment(
        scored, "label1", {name: F.col(name) for name in segments}
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's top 20 features by importance."""
    train_df = _load_model_table(spark, data_dir, SPLIT.train_period)
    return RiskModel.fit(train_df, EARLY_CLAIM_MODEL).importances(spark)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-fold accuracy and F1 from stratified 10-fold cross-validation on training data."""
    train_df = _load_model_table(spark, data_dir, SPLIT.train_period)
    return validation.cross_validate(train_df, EARLY_CLAIM_MODEL)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model by retraining before each test month and evaluating on that month."""
    table = _load_model_table(spark, data_dir)
    months = parameters.BACKTEST_MONTHS
    return validation.rolling_backtest(
        table, EARLY_CLAIM_MODEL, SPLIT.train_start, months
    )


def one_year_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model for medical claims within 12 months on a later split and return test scores."""
    table = _load_model_table(spark, data_dir, FIRST_YEAR_SPLIT.period)
    model = RiskModel.fit(FIRST_YEAR_SPLIT.train(table), FIRST_YEAR_CLAIM_MODEL)
    return training.score_with_labels(model, FIRST_YEAR_SPLIT.test(table)).drop(
        "nonrisk_pct"
    )


def express_approval_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route new applications to express approval or review using a test-decile threshold."""
    table = _load_model_table(spark, data_dir, SINCE_TRAINING)
    output_dir = new_scratch_path(spark, "scoring")
    model = stored_model(table)
    report = materialize(
        _build_decile_report(training.score_with_labels(model, SPLIT.test(table))),
        "deciles",
    )
    scores = scoring.store_scores(model, table, FIRST_NEW_MONTH, output_dir)
    return scoring.store_routes(
        scores, report, parameters.TOLERATED_CLAIM_RATE, output_dir
    )


def underwriting_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw tables to a published model and reports, and return a summary."""
    table = build_model_table(Extracts(spark, data_dir), RUN_DATE)
    return training.run_training(
        table, SPLIT, new_scratch_path(spark, "model-run")
    ).summary()


def train_from_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on an alternative label using only the stored model table and return test scores."""
    table = features.features_from_stored_outputs(spark, data_dir)
    path = new_scratch_path(spark, "model")
    return training.train_and_test(table, parameters.OTHER_LABEL, SPLIT, path)


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved model by month on a later year and an alternative label."""
    eval_period = parameters.EVALUATION_PERIOD
    model_path = new_scratch_path(spark, "model")
    table = _load_model_table(
        spark, data_dir, Period(SPLIT.train_start, eval_period.end)
    )
    RiskModel.fit(SPLIT.train(table), EARLY_CLAIM_MODEL).save(spark, model_path)
    output_dir = new_scratch_path(spark, "assessment")
    return assessment.assess(
        model_path, table, eval_period, parameters.OTHER_LABEL, output_dir
    ).report("months")
