"""Out-of-sample validation for forests: time splits, cross-validation and backtesting."""

from dataclasses import dataclass
from datetime import date
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.values import share
from riskframe.models.encoding import Vocabulary
from riskframe.models.evaluation import confusion_count_aggs, compute_ranking_metrics
from riskframe.models.forest import SCORE_COLUMNS, ModelSpec, RiskModel, tasks_per_fit
from riskframe.models.groves import fits_at_once
from riskframe.models.histograms import num_histogram_tasks
from riskframe.months import MonthRange, Period, first_day
from riskframe.operators.grouping import union_by_name
from riskframe.operators.ordering import integer_divide, with_positions
from riskframe.session import run_concurrently
from riskframe.sources.literals import literal_table
from riskframe.sources.schemas import INT, LONG, schema
from riskframe.sources.scratch import materialize


@dataclass(frozen=True)
class TimeSplit:
    """A chronological train/test split on the date in ``column``."""

    train_start: date
    test_start: date
    test_end: date
    column: str = "proposal_date"

    def __post_init__(self) -> None:
        if not self.train_start < self.test_start < self.test_end:
            raise ValueError("The split dates must be in ascending order")

    @property
    def in_training(self) -> Column:
        """A predicate that is true for rows in the training period."""
        return self.train_period.contains(self.column)

    @property
    def train_period(self) -> Period:
        """The training period, ``[train_start, test_start)``."""
        return Period(self.train_start, self.test_start)

    @property
    def test_period(self) -> Period:
        """The test period, ``[test_start, test_end)``."""
        return Period(self.test_start, self.test_end)

    @property
    def period(self) -> Period:
        """The combined training and test period."""
        return Period(self.train_start, self.test_end)

    def train(self, df: DataFrame) -> DataFrame:
        """Return the rows in the training period."""
        return df.where(self.in_training)

    def test(self, df: DataFrame) -> DataFrame:
        """Return the rows in the test period."""
        return df.where(self.test_period.contains(self.column))

    def both(self, df: DataFrame) -> DataFrame:
        """Return the rows in either period, with ``split`` set to "train" or "test"."""
        period_df = df.where(self.period.contains(self.column))
        return period_df.withColumn(
            "split", F.when(self.in_training, "train").otherwise("test")
        )


def with_folds(df: DataFrame, spec: ModelSpec, folds: int = 10) -> DataFrame:
    """Add a stratified ``fold`` in key order. Fold sizes per class differ by at most one row."""
    fold = integer_divide(F.col("position") * folds, F.col("population")).cast("int")
    return with_positions(df, spec.key, by=[spec.label]).select(
        *df.columns, fold.alias("fold")
    )


def cross_validate(df: DataFrame, spec: ModelSpec, folds: int = 10) -> DataFrame:
    """Fit once per stratified fold and return confusion counts, accuracy and positive-class F1."""
    folds_df = materialize(with_folds(df, spec, folds), "folds")
    splits = {
        fold: (
            folds_df.where(F.col("fold") != fold),
            folds_df.where(F.col("fold") == fold),
        )
        for fold in range(folds)
    }
    vocabulary = Vocabulary.fit(folds_df, spec.categorical, spec.max_indicators)
    scored_df = _score_holdouts(splits, "fold", spec, vocabulary)
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return (
        scored_df.groupBy("fold")
        .agg(
            F.count("*").alias("held_rows"),
            F.sum(spec.label).alias("held_positives"),
            *confusion_count_aggs(spec.label),
        )
        .withColumns(
            {
                "accuracy": (tp + tn) / F.col("held_rows"),
                "f1": share(2 * tp, 2 * tp + fp + fn),
            }
        )
        .withColumn("mean_accuracy", F.avg("accuracy").over(Window.partitionBy()))
        .orderBy("fold")
    )


def rolling_backtest(
    df: DataFrame,
    spec: ModelSpec,
    train_start: date,
    months: MonthRange,
    column: str = "proposal_date",
) -> DataFrame:
    """Backtest monthly retraining: fit on an expanding window and evaluate on the next month."""
    splits = {
        ym: (
            df.where(Period(train_start, first_day(ym)).contains(column)),
            df.where(MonthRange(ym, ym).period.contains(column)),
        )
        for ym in months
    }
    if not splits:
        raise ValueError("A backtest needs at least one month")
    scored_df = _score_holdouts(splits, "ym", spec)
    return compute_ranking_metrics(
        scored_df, spec.label, by=["ym", "train_rows"]
    ).orderBy("ym")


def _score_holdouts(
    splits: dict[int, tuple[DataFrame, DataFrame]],
    split_column: str,
    spec: ModelSpec,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Fit on each split's training set and score its holdout set, unless either is empty."""
    spark = next(iter(splits.values()))[0].sparkSession
    output_schema = schema(
        **{split_column: INT, "train_rows": LONG, spec.label: INT}, **SCORE_COLUMNS
    )
    train_counts = dict(
        zip(splits, run_concurrently(spark, [df.count for df, _ in splits.values()]))
    )

    def fit_and_score(
        split_id: int, train_df: DataFrame, holdout_df: DataFrame
    ) -> DataFrame:
        if train_counts[split_id] == 0 or holdout_df.isEmpty():
            return literal_table(spark, [], output_schema)
        model = RiskModel.fit(train_df, spec, vocabulary)
        if (
            num_tasks := num_histogram_tasks(
                spark, holdout_df.count(), len(spec.numeric)
            )
        ) > 1:
            # Repartition for parallelism, since a fold or month spans only a few input files.
            holdout_df = holdout_df.repartition(num_tasks)
        split_metadata = {
            split_column: F.lit(split_id),
            "train_rows": F.lit(train_counts[split_id]),
        }
        return materialize(
            model.score(holdout_df).withColumns(split_metadata).to(output_schema),
            "held-out",
        )

    concurrency = fits_at_once(
        spark, tasks_per_fit(spark, max(train_counts.values()), spec)
    )
    jobs = [
        partial(fit_and_score, split_id, *split_dfs)
        for split_id, split_dfs in splits.items()
    ]
    # Spread leftover fits over the other batches, as a small final batch would leave cores idle.
    num_batches = max(len(jobs) // concurrency, 1)
    return union_by_name(run_concurrently(spark, jobs, ceil(len(jobs) / num_batches)))
