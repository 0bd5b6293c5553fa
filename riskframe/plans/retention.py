"""The retention job: predict which in-force policies will lapse within the next year."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.values import total
from riskframe.lapse.model import (
    HORIZON_MONTHS,
    LAPSE_MODEL,
    PAYMENT_LAPSE_MODEL,
    materialize_examples,
)
from riskframe.models import evaluation
from riskframe.models.forest import RiskModel
from riskframe.months import add_months, parse_month
from riskframe.operators.grouping import combine_summaries
from riskframe.plans.training import score_with_labels, train_and_reload
from riskframe.session import run_concurrently
from riskframe.sources.extracts import Extracts
from riskframe.sources.scratch import store
from riskframe.sources.versions import VersionedDirectory

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetentionRun:
    """The outputs of one run: a lapse model, scores for the in-force policies, and a backtest.

    Labels for the current scores are not available for another year. The backtest therefore repeats
    training and scoring as of a year ago, and evaluates those scores against the observed lapses.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def latest(cls, spark: SparkSession, output_folder: str) -> "RetentionRun":
        """Return the latest complete run under ``output_folder``."""
        return cls(spark, VersionedDirectory(spark, output_folder).latest())

    def table(self, name: str) -> DataFrame:
        """Read ``scores``, ``importances``, ``backtest_quality`` or ``backtest_deciles``."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def summary(self) -> DataFrame:
        """Return a one-row summary of expected lapses and backtest metrics."""
        risk = F.col("risk_pct")
        return combine_summaries(
            self.table("scores").agg(
                F.count("*").alias("policies_in_force"),
                total(risk).alias("expected_lapses"),
                total(risk * F.col("sumins")).alias("expected_lapsed_sumins"),
            ),
            self.table("backtest_quality").select(
                F.col("test_rows").alias("backtest_policies"),
                F.col("test_positives").alias("backtest_lapses"),
                (F.col("mean_risk") * F.col("test_rows")).alias(
                    "backtest_expected_lapses"
                ),
                F.col("auc").alias("backtest_auc"),
            ),
        )

    def write(self, data: Extracts, ym: int, include_payments: bool) -> None:
        """Write all outputs for the policies in force at the end of month ``ym``."""
        spec = PAYMENT_LAPSE_MODEL if include_payments else LAPSE_MODEL
        payments = data.premium_payments if include_payments else None
        months = [add_months(ym, -lag * HORIZON_MONTHS) for lag in (2, 1, 0)]
        examples = materialize_examples(data.coverages, data.policies, months, payments)
        two_years_ago_df, one_year_ago_df, current_df = examples

        def predict() -> None:
            model = train_and_reload(one_year_ago_df, spec, f"{self.folder}/model")
            self._store(
                "scores",
                model.score(current_df).select("policyid", "ym", "sumins", "risk_pct"),
            )
            self._store("importances", model.importances(self.spark))

        def backtest() -> None:
            scored_df = score_with_labels(
                RiskModel.fit(two_years_ago_df, spec), one_year_ago_df
            )
            ranked_df = evaluation.with_deciles(scored_df, "risk_pct", spec.key)
            self._store(
                "backtest_quality",
                evaluation.compute_ranking_metrics(scored_df, spec.label),
            )
            self._store(
                "backtest_deciles", evaluation.decile_report(ranked_df, spec.label)
            )

        run_concurrently(self.spark, [predict, backtest])

    def _store(self, name: str, df: DataFrame) -> None:
        store(df, f"{self.folder}/{name}")


def run_retention(
    data: Extracts, ym: int, output_folder: str, include_payments: bool = False
) -> RetentionRun:
    """Score the policies in force at the end of closed month ``ym`` and publish the run atomically.

    With ``include_payments``, the model also uses premium payment history features.
    """
    ym = parse_month(ym)
    with VersionedDirectory(data.spark, output_folder).publish() as version_path:
        RetentionRun(data.spark, version_path).write(data, ym, include_payments)
    log.info("Published the retention run %s", version_path)
    return RetentionRun.latest(data.spark, output_folder)
