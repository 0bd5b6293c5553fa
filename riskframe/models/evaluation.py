"""Model evaluation: decile gains tables, express approval cutoff, confusion matrix and ROC AUC."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskframe.functions.values import share
from riskframe.operators.ordering import rank_bucket, with_positions

DECILES = 10

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def with_deciles(
    scored_df: DataFrame, score: str, key: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the exact ``decile`` of ``score`` within each group. Decile 10 has the highest scores.

    Ties are broken by ``key``, so equal scores can fall into different deciles. Requires at least
    11 rows.
    """
    if scored_df.isEmpty():
        raise ValueError(f"Deciles need at least {DECILES + 1} rows")
    decile = rank_bucket("position", "population", DECILES).alias("decile")
    return with_positions(scored_df, [score, *key], by).select(
        *scored_df.columns, decile
    )


def gains_table(
    ranked_df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Build a gains table from the output of :func:`with_deciles`, highest-risk decile first.

    ``cs_risk_rate`` and ``pct_risk_covered`` are cumulative over the current and all higher
    deciles, i.e. the rows sent to manual review. ``risk_if_xpress`` is the cumulative positive rate
    over the current and all lower deciles, i.e. the risk accepted if ``target_xpress_rate`` of the
    rows skipped review.
    """
    group_window = Window.partitionBy(*by)
    decile_window = group_window.orderBy("decile")
    at_or_below = decile_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    at_or_above = decile_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    positives = F.sum("positives")

    def positive_rate(window: WindowSpec) -> Column:
        return positives.over(window) / F.sum("total").over(window)

    capture_rate = F.try_divide(
        positives.over(at_or_above), positives.over(group_window)
    )
    return (
        ranked_df.groupBy(*by, "decile")
        .agg(
            F.count_if(F.col(label) == 0).alias("negatives"),
            F.count_if(F.col(label) == 1).alias("positives"),
            F.count(label).alias("total"),
            F.min(score).alias("score_min"),
            F.max(score).alias("score_max"),
        )
        .select(
            *by,
            "decile",
            "negatives",
            "positives",
            "total",
            positive_rate(at_or_above).alias("cs_risk_rate"),
            F.format_string("%d%%", F.col("decile") * (100 // DECILES)).alias(
                "target_xpress_rate"
            ),
            positive_rate(at_or_below).alias("risk_if_xpress"),
            capture_rate.alias("pct_risk_covered"),
            (F.col("positives") / F.col("total")).alias("decile_riskrate"),
            "score_min",
            "score_max",
        )
        .orderBy(*by, F.desc("decile"))
    )


def decile_report(ranked_df: DataFrame, label: str) -> DataFrame:
    """Build the :func:`gains_table` for a model's ``risk_pct`` column."""
    return gains_table(ranked_df, "risk_pct", label).withColumnsRenamed(
        {"score_min": "proba_min", "score_max": "proba_max"}
    )


def with_route(
    scored_df: DataFrame, report_df: DataFrame, max_positive_rate: float
) -> DataFrame:
    """Route each row to ``xpress`` approval or manual ``review``.

    The cutoff is the maximum score of the highest decile in ``report_df`` whose ``risk_if_xpress``
    does not exceed ``max_positive_rate``. If no decile qualifies, all rows go to review.
    """
    decile, cutoff = (
        report_df.where(F.col("risk_if_xpress") <= max_positive_rate)
        .agg(F.max("decile"), F.max_by("proba_max", "decile"))
        .first()
    )
    return scored_df.withColumns(
        {
            "cutoff_decile": F.lit(decile).cast("int"),
            "cutoff": F.lit(cutoff).cast("double"),
            "route": F.when(F.col("risk_pct") <= F.lit(cutoff), "xpress").otherwise(
                "review"
            ),
        }
    )


def confusion_count_aggs(label: str) -> list[Column]:
    """Return aggregates that count the true/false positives and negatives of ``prediction``."""
    return [
        F.count_if((F.col(label) == actual) & (F.col("prediction") == predicted)).alias(
            name
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def confusion_matrix(scored_df: DataFrame, label: str) -> DataFrame:
    """Return all four cells, with raw counts and shares of the actual and predicted class totals."""

    def class_total(axis: int, value: int) -> Column:
        first, second = (
            F.col(name)
            for name, classes in CONFUSION_CELLS.items()
            if classes[axis] == value
        )
        return first + second

    cells = (
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.col(name).alias("row_count"),
            class_total(0, actual).alias("actual_total"),
            class_total(1, predicted).alias("predicted_total"),
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return (
        scored_df.agg(*confusion_count_aggs(label))
        .select(F.inline(F.sort_array(F.array(*cells))))
        .withColumns(
            {
                "share_of_actual": share("row_count", "actual_total"),
                "share_of_predicted": share("row_count", "predicted_total"),
            }
        )
    )


def compute_ranking_metrics(
    scored_df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``test_rows``, ``test_positives``, ``mean_risk`` and the exact ROC ``auc`` per group.

    AUC is derived from the rank sum of the positives (Mann-Whitney U), so ties count as half and
    scores are not binned. It is null if either class is missing.
    """
    score_counts_df = scored_df.groupBy(*by, "risk_pct").agg(
        F.count("*").alias("rows"), F.sum(label).alias("positives")
    )
    row_count = F.sum("rows")
    positives = F.sum("positives")
    midrank = F.col("position") + F.col("rows") / 2
    # The rank sum also counts positive-positive pairs, which contribute positives**2 / 2.
    u_statistic = F.sum(midrank * F.col("positives")) - F.pow(positives, 2) / 2
    return (
        with_positions(score_counts_df, ["risk_pct"], by, weight="rows")
        .groupBy(*by)
        .agg(
            F.coalesce(row_count, F.lit(0)).alias("test_rows"),
            F.coalesce(positives, F.lit(0)).alias("test_positives"),
            (F.sum(F.col("risk_pct") * F.col("rows")) / row_count).alias("mean_risk"),
            F.try_divide(
                u_statistic, positives.cast("double") * (row_count - positives)
            ).alias("auc"),
        )
    )
