"""Test the histogram-based random forest training used for large tables."""

from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from riskframe.models import forest, groves, histograms, validation
from riskframe.models.encoding import Vocabulary
from riskframe.models.forest import ModelSpec, RiskModel, with_feature_vector
from riskframe.months import MonthRange
from riskframe.queries import models
from riskframe.sources.shipping import ship_library
from tests.builders import collect_as_dict, get_physical_plan, table
from tests.comparison import compute_roc_auc

SPEC = ModelSpec(
    ("id",), "claimed", ("signal", "noise"), ("colour",), trees=12, max_depth=4
)


@pytest.fixture(scope="module")
def examples(spark):
    """Return three months of data in which red and high-``signal`` rows have higher claim rates."""
    return spark.range(3000, numPartitions=3).selectExpr(
        "id",
        "make_timestamp_ntz(2019, 1 + int(id / 1000), 1, 0, 0, 0) AS day",
        "pmod(hash(id), 20) / 1 AS signal",
        "pmod(hash(id, 1), 7) / 1 AS noise",
        "get(array('red', 'green', 'blue'), pmod(hash(id, 2), 4)) AS colour",
        "int(signal + if(colour = 'red', 6, 0) + pmod(hash(id, 3), 9) > 17) AS claimed",
    )


@pytest.fixture
def as_if_large(monkeypatch):
    """Treat every table as large and fail on MLlib training, which caches data per row and tree."""
    monkeypatch.setattr(forest, "MLLIB_MAX_ROWS", 0)
    monkeypatch.delattr(groves.Forest, "grow")


def collect_risk_scores(model, df):
    return collect_as_dict(model.score(df), "id", "risk_pct")


def test_histogram_tree_matches_mllib_on_same_bootstrap_sample(spark, examples):
    vocabulary = Vocabulary.fit(examples, SPEC.categorical)
    train_df = examples.select(
        F.xxhash64("id"), "claimed", *SPEC.numeric, *vocabulary.slots()
    )
    hashes, _, *numeric_cols, _ = (
        column.to_numpy() for column in train_df.toArrow().columns
    )
    binning = histograms.Binning(
        tuple(map(histograms.bin_edges, numeric_cols)), vocabulary.sizes
    )
    (tree,) = histograms.grow_trees(
        train_df, binning, 1, 7, 40, 5, features_per_split=5
    )
    model = RiskModel(
        SPEC, vocabulary, groves.Forest.of_trees(spark, [tree], binning.edges)
    )

    bootstrap_counts = histograms._BOOTSTRAP_COUNTS[tree.lots(hashes.astype("u4"))]
    assert (bootstrap_counts.mean(), bootstrap_counts.var()) == pytest.approx(
        (1, 1), abs=0.1
    )
    sampled_ids = table(
        spark, "id long", zip(np.arange(3000).repeat(bootstrap_counts).tolist())
    )
    vectors = with_feature_vector(examples, SPEC, vocabulary)
    estimator = DecisionTreeRegressor(
        labelCol="claimed", minInstancesPerNode=40, maxDepth=5
    )
    mllib_model = estimator.fit(vectors.join(sampled_ids, "id"))
    expected = collect_as_dict(mllib_model.transform(vectors), "id", "prediction")
    assert len(set(expected.values())) > 10
    assert collect_risk_scores(model, examples) == pytest.approx(expected)
    assert model.forest.importances() == pytest.approx(
        mllib_model.featureImportances.toArray().tolist()
    )


def test_histogram_forest_is_invariant_to_reload_and_row_order(
    spark, examples, as_if_large, monkeypatch, tmp_path
):
    RiskModel.fit(examples, SPEC).save(spark, str(tmp_path))
    loaded_model = RiskModel.load(spark, str(tmp_path))
    monkeypatch.setattr(histograms, "_FEWEST_ROWS_PER_TASK", 1000)
    refit_model = RiskModel.fit(
        examples.repartition(5).sortWithinPartitions("noise"), SPEC
    )
    assert collect_risk_scores(loaded_model, examples) == collect_risk_scores(
        refit_model, examples
    )
    (subforest,) = loaded_model.forest.groves
    assert (
        len({tree.toDebugString.partition("\n")[2] for tree in subforest.trees})
        == SPEC.trees
    )


def test_frequent_value_does_not_reduce_bin_count():
    assert histograms.bin_edges(np.array([1.0, 4.0, 2.0, 2.0])).tolist() == [1.5, 3]
    assert histograms.bin_edges(np.arange(64.0)).tolist() == list(np.arange(1.5, 63, 2))
    assert len(histograms.bin_edges(np.append(np.zeros(900), np.arange(100)))) == 31


def test_cross_validation_uses_histograms_for_large_tables(examples, as_if_large):
    folds = validation.cross_validate(
        examples, replace(SPEC, max_depth=3), folds=2
    ).collect()
    assert sum(fold.held_rows for fold in folds) == 3000
    assert all(fold.accuracy > 0.8 for fold in folds)


def test_large_backtest_month_matches_standalone_fit(examples, as_if_large):
    months = MonthRange(201902, 201903)
    report = validation.rolling_backtest(
        examples, SPEC, date(2019, 1, 1), months, "day"
    )
    standalone_scores = collect_risk_scores(
        RiskModel.fit(examples.where("id < 2000"), SPEC), examples.where("id >= 2000")
    )
    expected = (2000, pytest.approx(sum(standalone_scores.values()) / 1000, abs=1e-12))
    assert collect_as_dict(report, "ym", "train_rows", "mean_risk")[201903] == expected


def test_large_early_claim_forest_meets_auc_and_calibration_thresholds(
    spark, small_dir, shared_features, as_if_large
):
    scores = (
        models.score_applications(spark, small_dir)
        .select("risk_pct", "label1")
        .collect()
    )
    mean_risk, claim_rate = np.mean(scores, axis=0)
    assert compute_roc_auc(scores) >= 0.75
    assert mean_risk == pytest.approx(claim_rate, abs=0.04)


@pytest.mark.parametrize("row_count, passes", [(100, 6), (3000, 3), (20_000, 2)])
def test_large_node_aggregates_multiple_columns_per_pass(
    row_count, passes, monkeypatch
):
    binning = histograms.Binning((np.arange(31.0),) * 3 + (np.arange(1.0),), (24, 2))
    rng = np.random.default_rng(1)
    bins = rng.integers(binning.sizes[:, None], size=(6, 2 * row_count)).astype("u1")
    row_indices = np.arange(row_count) * 2
    labels = rng.integers(2, size=row_count)
    bootstrap_counts = rng.integers(1, 5, size=row_count)
    weights = (bootstrap_counts << (labels * histograms._CLASS_BITS)).astype(float)
    features = [
        *bins[:4, row_indices],
        bins[4, row_indices] == 3,
        bins[5, row_indices] == 1,
    ]
    expected = [
        [
            bootstrap_counts[(values == bin_index) & (labels == label)].sum()
            for label in (0, 1)
        ]
        for values, size in zip(features, (32, 32, 32, 2, 2, 2))
        for bin_index in range(size)
    ]

    monkeypatch.setattr(np, "bincount", bincount_spy := Mock(wraps=np.bincount))
    candidates = np.array([[0, 1, 2, 3, 7, 29]])
    counts = histograms._class_counts(
        binning, bins, [(row_indices, weights)], candidates
    )
    assert counts.tolist() == expected
    assert bincount_spy.call_count == passes


def test_rows_are_binned_then_partitioned_evenly_across_tasks(spark, examples):
    ship_library(spark)
    binning = histograms.Binning((np.arange(19) + 0.5,))

    def collect_partitions(df):
        blocks = histograms._build_binned_blocks(
            df.select(F.xxhash64("id"), "claimed", "signal"), binning, 5
        )
        assert "Exchange hashpartitioning(address" in get_physical_plan(blocks)
        unpacked = histograms._unpack_blocks(binning, blocks.toArrow().to_batches())
        return [sorted(zip(hashes, labels, *bins)) for hashes, labels, bins in unpacked]

    partitions = collect_partitions(examples)
    assert list(map(len, partitions)) == pytest.approx([600] * 5, rel=0.15)
    expected = examples.selectExpr(
        "xxhash64(id) & 4294967295", "claimed", "signal"
    ).collect()
    assert sorted(row for rows in partitions for row in rows) == sorted(expected)
    assert (
        collect_partitions(examples.repartition(2).sortWithinPartitions("noise"))
        == partitions
    )
