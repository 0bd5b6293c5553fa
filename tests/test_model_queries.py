"""Tests for the invariants and holdout accuracy of full-size forests on the supplied data."""

from functools import cache
from itertools import groupby
from statistics import mean

import numpy as np
import pytest

from riskframe.lapse.model import build_lapse_examples
from riskframe.queries import features, lapses, models
from riskframe.queries.applications import APPLICATION_SPINE_SQL
from riskframe.queries.claims import CLAIM_LABELS_SQL
from riskframe.queries.features import FEATURES_FROM_STORED_OUTPUTS_SQL
from riskframe.sources.extracts import Extracts
from tests.builders import collect_as_dict, collect_rows
from tests.comparison import assert_rows_equal, compute_roc_auc, run_sql


@pytest.fixture(scope="module")
def ask(spark, small_dir, shared_features):
    """Yield a query runner that caches models so identical forests are fitted only once."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(models, "build_model_table", cache(models.build_model_table))
        patch.setattr(models, "stored_model", cache(models.stored_model))
        yield lambda query: query(spark, small_dir)


@pytest.fixture(scope="module")
def labels(small_dir):
    """Return a function that maps application keys to ``label1`` for an inclusive month range."""
    sql = f"SELECT proposal_num, life_seq, ym, label1 FROM ({features.CLEAN_FEATURES_SQL})"
    rows = run_sql(sql, small_dir)
    return lambda start, end: {
        row[:2]: row[3] for row in rows if start <= row[2] <= end
    }


@pytest.fixture(scope="module")
def scores(ask):
    rows = ask(models.score_applications).collect()
    return sorted(rows, key=lambda row: (row.risk_pct, row.proposal_num, row.life_seq))


def test_train_forest_reports_summary_and_reloads_unchanged(
    ask, labels, scores, small_dir
):
    summary = ask(models.train_forest).first()
    train = labels(201701, 201812)
    num_categories = len(run_sql(features.CATEGORY_VOCABULARY_SQL, small_dir))
    auc = compute_roc_auc((row.risk_pct, row.label1) for row in scores)
    assert_rows_equal(
        [summary], [(len(train), sum(train.values()), 19 + num_categories, 300, auc, 0)]
    )
    assert auc >= 0.75


def test_scoring_preserves_test_set_labels(scores, labels):
    assert sorted((row[:2], row.label1) for row in scores) == sorted(
        labels(201901, 201905).items()
    )


def test_new_applications_are_all_scored_and_meet_min_auc(ask, labels):
    rows = ask(models.score_new_applications).collect()
    new_labels = labels(201906, 999912)
    assert sorted(row[:2] for row in rows) == sorted(new_labels)
    assert compute_roc_auc((row.risk_pct, new_labels[row[:2]]) for row in rows) >= 0.7


def test_decile_report_matches_sorted_score_slices(ask, scores):
    ends = [k * (len(scores) - 1) // 10 + 1 for k in range(1, 11)]
    slices = [scores[start:end] for start, end in zip([0, *ends], ends)]
    columns = ("decile", "total", "positives", "proba_min", "proba_max")
    report = collect_as_dict(ask(models.decile_report), *columns)
    assert report == {
        decile: (
            len(rows),
            sum(row.label1 for row in rows),
            rows[0].risk_pct,
            rows[-1].risk_pct,
        )
        for decile, rows in enumerate(slices, 1)
    }
    assert report[10][1] >= sum(row.label1 for row in scores) / 5


def test_confusion_matrix_counts_label_prediction_pairs(ask, scores):
    pairs = [(row.label1, row.prediction) for row in scores]
    cells = collect_rows(
        ask(models.confusion_matrix), "actual", "predicted", "row_count"
    )
    assert cells == {(a, p, pairs.count((a, p))): 1 for a in (0, 1) for p in (0, 1)}


def test_score_summary_matches_numpy(ask, scores):
    expected = []
    for label in (0, 1):
        risks = [row.risk_pct for row in scores if row.label1 == label]
        quantiles = np.quantile(risks, [0, 0.25, 0.5, 0.75, 1])
        expected.append(
            (label, len(risks), mean(risks), np.std(risks, ddof=1), *quantiles)
        )
    assert_rows_equal(ask(models.score_summary_by_label).collect(), expected)


def test_calibration_averages_scores_per_band(ask, scores):
    expected = []
    for band, band_rows in groupby(scores, key=lambda row: int(row.risk_pct * 10)):
        risks, outcomes = zip(*((row.risk_pct, row.label1) for row in band_rows))
        expected.append(
            (band / 10, (band + 1) / 10, len(risks), mean(risks), mean(outcomes))
        )
    assert_rows_equal(ask(models.score_calibration).collect(), expected)


def test_each_segmentation_sums_to_test_set_totals(ask, scores):
    totals_df = ask(models.score_quality_by_segment).groupBy("segment").sum()
    expected_totals = (len(scores), sum(row.label1 for row in scores))
    assert collect_rows(totals_df, "sum(test_rows)", "sum(test_positives)") == {
        expected_totals: 4
    }


def test_express_approval_selects_scores_at_or_below_cutoff(ask):
    report = ask(models.decile_report).collect()
    cutoff_row = max(row for row in report if row.risk_if_xpress <= 0.08)
    rows = ask(models.express_approval_selection).collect()
    assert {row.route for row in rows} == {"xpress", "review"}
    for row in rows:
        assert (row.cutoff_decile, row.cutoff) == (
            cutoff_row.decile,
            cutoff_row.proba_max,
        )
        assert (row.route == "xpress") == (row.risk_pct <= row.cutoff)


def test_age_and_impairments_rank_in_top_five_features(ask):
    ranks, names, importances = zip(*ask(models.feature_importance).collect())
    assert ranks == tuple(range(1, 21)) and len(set(names)) == 20
    assert (
        list(importances) == sorted(importances, reverse=True) and sum(importances) <= 1
    )
    assert {"attended_age", "impairments_count"} <= set(names[:5])


def test_one_year_model_uses_first_year_claim_label(ask, labels, small_dir):
    sql = f"""
    SELECT proposal_num, life_seq FROM ({APPLICATION_SPINE_SQL})
    WHERE client_code IN (SELECT la_num FROM ({CLAIM_LABELS_SQL}) WHERE claim12 = 1 AND label1 = 1)
    """
    claimants = set(run_sql(sql, small_dir))
    rows = ask(models.one_year_label_model).collect()
    expected = {key: int(key in claimants) for key in labels(202001, 202005)}
    assert {row[:2]: row.label12 for row in rows} == expected
    assert compute_roc_auc((row.risk_pct, row.label12) for row in rows) >= 0.7


def test_backtest_uses_expanding_training_window(ask, labels):
    months = ask(models.rolling_backtest).collect()
    assert [month.ym for month in months] == list(range(201901, 201906))
    for month in months:
        train = labels(201701, month.ym - 1)
        test = labels(month.ym, month.ym)
        assert month[1:4] == (len(train), len(test), sum(test.values()))
    assert mean(month.auc for month in months) >= 0.75


def test_cross_validation_uses_stratified_folds(spark, tiny_dir, shared_features):
    sql = f"SELECT fold, count(*), sum(label1) FROM ({features.STRATIFIED_FOLDS_SQL}) GROUP BY fold"
    folds = models.cross_validate(spark, tiny_dir).collect()
    assert_rows_equal([fold[:3] for fold in folds], run_sql(sql, tiny_dir))


def test_end_to_end_run_matches_individual_queries(ask, labels, scores):
    summary = ask(models.underwriting_model_run).first()
    train = labels(201701, 201812)
    positives = sum(row.label1 for row in scores)
    assert summary.feature_rows == len(labels(0, 999912))
    assert summary[1:5] == (len(train), sum(train.values()), len(scores), positives)
    assert summary.test_accuracy == pytest.approx(
        mean(row.label1 == row.prediction for row in scores)
    )
    assert summary.top_decile_rate >= 2 * positives / len(scores)
    assert summary.cv_accuracy >= 1 - mean(train.values()) - 0.03


def test_lapse_model_out_of_time_auc_exceeds_chance(ask, small_dir):
    rows = ask(lapses.lapse_model).collect()
    sql = f"SELECT sum(policy_count), sum(lapsed) FROM ({lapses.LAPSE_RATE_BY_RIDER_MIX_SQL})"
    assert run_sql(sql, small_dir) == [(len(rows), sum(row.lapsed for row in rows))]
    assert compute_roc_auc((row.risk_pct, row.lapsed) for row in rows) >= 0.6


def test_flagged_policies_have_higher_lapse_rate(ask, spark, small_dir):
    rows = ask(lapses.lapse_model).collect()
    unflagged, flagged = (
        [row.lapsed for row in rows if row.prediction == p] for p in (0, 1)
    )
    assert len(flagged) > 0.1 * len(rows) and mean(flagged) > 1.5 * mean(unflagged)

    extracts = Extracts(spark, small_dir)
    train_rows = build_lapse_examples(
        extracts.coverages, extracts.policies, 201906
    ).collect()
    assert rows[0].cutoff == pytest.approx(mean(row.lapsed for row in train_rows))


def test_payment_features_improve_lapse_model_auc(ask):
    baseline_auc, payment_auc = (
        compute_roc_auc((row.risk_pct, row.lapsed) for row in ask(query).collect())
        for query in (lapses.lapse_model, lapses.payment_lapse_model)
    )
    assert payment_auc > baseline_auc + 0.03


def test_trains_on_alternate_label_from_stored_features(ask, small_dir):
    rows = ask(models.train_from_stored_features).collect()
    sql = f"SELECT proposal_num, life_seq, label2, ym FROM ({FEATURES_FROM_STORED_OUTPUTS_SQL})"
    stored_rows = run_sql(sql, small_dir)
    train_labels = [label for *_, label, ym in stored_rows if 201701 <= ym <= 201812]
    test_rows = [row[:3] for row in stored_rows if 201901 <= row[3] <= 201905]
    assert sorted(row[:3] for row in rows) == sorted(test_rows)
    assert {row[-2:] for row in rows} == {(len(train_labels), sum(train_labels))}
    assert compute_roc_auc((row.risk_pct, row.label) for row in rows) >= 0.7


def test_saved_model_evaluation_reports_monthly_metrics(ask, small_dir):
    sql = f"SELECT proposal_num, life_seq, label2 FROM ({FEATURES_FROM_STORED_OUTPUTS_SQL})"
    label_by_key = {row[:2]: row[2] for row in run_sql(sql, small_dir)}
    scores = ask(models.score_new_applications).collect()
    months = ask(models.evaluate_saved_model).collect()
    assert {row.ym for row in months} == {row.ym for row in scores if row.ym < 202006}
    for month in months:
        pairs = [
            (row.risk_pct, label_by_key[row[:2]])
            for row in scores
            if row.ym == month.ym
        ]
        cells = [(risk > 0.5, label) for risk, label in pairs]
        counts = [cells.count(cell) for cell in ((1, 1), (1, 0), (0, 1), (0, 0))]
        assert month[1:7] == (len(pairs), sum(label for _, label in pairs), *counts)
        assert month[7:] == pytest.approx(
            (mean(risk for risk, _ in pairs), compute_roc_auc(pairs))
        )
    assert mean(row.auc for row in months) >= 0.7
