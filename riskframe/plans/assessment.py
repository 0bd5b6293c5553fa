"""Evaluation of a saved model on a new period, without retraining or modifying it."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskframe.models import evaluation
from riskframe.models.forest import SCORE_COLUMNS, RiskModel, require_label
from riskframe.months import Period
from riskframe.session import run_concurrently
from riskframe.sources.scratch import store
from riskframe.sources.versions import VersionedDirectory

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Assessment:
    """Scores and evaluation reports for one model over one period."""

    spark: SparkSession
    folder: str

    def report(self, name: str) -> DataFrame:
        """Read a report by name: ``scores``, ``months``, ``deciles`` or ``confusion``."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def write(self, model: RiskModel, df: DataFrame, label: str) -> None:
        """Score ``df`` once, then write the scores and their evaluation against ``label``."""
        scored_df = model.score(df).select(*model.spec.key, "ym", label, *SCORE_COLUMNS)
        scored_df = self._store("scores", scored_df)

        def build_decile_report() -> DataFrame:
            ranked_df = evaluation.with_deciles(scored_df, "risk_pct", model.spec.key)
            return evaluation.decile_report(ranked_df, label)

        jobs = [
            lambda: self._store("months", _compute_monthly_metrics(scored_df, label)),
            lambda: self._store("deciles", build_decile_report()),
            lambda: self._store(
                "confusion", evaluation.confusion_matrix(scored_df, label)
            ),
        ]
        run_concurrently(self.spark, jobs)

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        return store(df, f"{self.folder}/{name}")


def assess(
    model_path: str, df: DataFrame, period: Period, label: str, output_path: str
) -> Assessment:
    """Evaluate a saved model on a model table's proposals in ``period`` and publish the reports.

    ``label`` may differ from the label the model was trained on.
    """
    require_label(df, label)
    spark = df.sparkSession
    model = RiskModel.load(spark, model_path)
    period_df = df.where(period.contains("proposal_date"))
    with VersionedDirectory(spark, output_path).publish() as version_path:
        Assessment(spark, version_path).write(model, period_df, label)
    log.info("Published the assessment %s", version_path)
    return Assessment(spark, version_path)


def _compute_monthly_metrics(scored_df: DataFrame, label: str) -> DataFrame:
    confusion_df = scored_df.groupBy("ym").agg(*evaluation.confusion_count_aggs(label))
    return (
        evaluation.compute_ranking_metrics(scored_df, label, by=["ym"])
        .withColumnsRenamed({"test_rows": "row_count", "test_positives": "positives"})
        .join(confusion_df, "ym")
        .select(
            "ym",
            "row_count",
            "positives",
            *evaluation.CONFUSION_CELLS,
            "mean_risk",
            "auc",
        )
    )
