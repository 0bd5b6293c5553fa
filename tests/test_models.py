"""Tests for encoding, forests, validation and reports on synthetic data with a known signal."""

import random
from dataclasses import replace
from datetime import date, datetime

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from riskframe.models import encoding, evaluation, groves, validation
from riskframe.models.encoding import Vocabulary
from riskframe.models.forest import ModelSpec, RiskModel, with_feature_vector
from riskframe.months import MonthRange
from tests.builders import collect_as_dict, collect_rows, table
from tests.comparison import assert_rows_equal, compute_roc_auc

SPEC = ModelSpec(("id",), "claimed", ("signal", "noise"), ("colour",), trees=15)


@pytest.fixture(scope="module")
def examples(spark):
    """Build four months of synthetic rows, with ``claimed`` set where ``signal`` exceeds 0.7."""
    rng = random.Random(11)
    rows = []
    for row_id in range(600):
        signal = rng.random()
        day = datetime(2019, 1 + row_id // 150, 15)
        rows.append(
            (row_id, day, signal, rng.random(), rng.choice("rg"), int(signal > 0.7))
        )
    schema = "id int, day timestamp_ntz, signal double, noise double, colour string, claimed int"
    return table(spark, schema, rows)


@pytest.fixture(scope="module")
def model(examples):
    return RiskModel.fit(examples.where("id < 450"), SPEC)


@pytest.fixture
def fitted_ids(monkeypatch):
    """Record the training row IDs of each ``RiskModel.fit`` call made during the test."""
    recorded_ids, original_fit = [], RiskModel.fit

    def fit_spy(df, *args):
        recorded_ids.append({row.id for row in df.collect()})
        return original_fit(df, *args)

    monkeypatch.setattr(RiskModel, "fit", fit_spy)
    return recorded_ids


def collect_risk_scores(model, df):
    return collect_as_dict(model.score(df), "id", "risk_pct")


def test_saved_vocabulary_sorts_lexicographically_and_ignores_unseen_values(
    spark, tmp_path
):
    path = str(tmp_path / "vocabulary")
    Vocabulary.fit(table(spark, "n int", zip([1, 2, 12, 12, None])), ["n"]).save(
        spark, path
    )
    vocabulary = Vocabulary.load(spark, path, ["n"])
    assert {e.category: e.row_count for e in vocabulary.entries} == {
        "1": 1,
        "12": 2,
        "2": 1,
    }

    encoded_df = vocabulary.with_indicators(table(spark, "n int", zip([12, 4, None])))
    result_df = encoded_df.withColumns(vocabulary.hot_indicators())
    assert collect_as_dict(result_df, "n", "n_0", "n_1", "n_2", "n_hot") == {
        12: (0, 1, 0, "n_1"),
        4: (0, 0, 0, None),
        None: (0, 0, 0, None),
    }


def test_vocabulary_table_is_unbounded_but_fit_enforces_max_indicators(spark):
    df = spark.range(10_001)
    entries = encoding.build_vocabulary_table(df, ["id"]).collect()
    assert len(entries) == 10_001
    assert sorted(map(tuple, entries)) == list(
        Vocabulary.fit(df, ["id"], 10_001).entries
    )
    with pytest.raises(ValueError, match="max_indicators"):
        Vocabulary.fit(df, ["id"])


def test_backtest_fit_matches_standalone_fit(spark):
    df = spark.range(4000).selectExpr(
        "id",
        "make_timestamp_ntz(2019, 1 + int(id / 1000), 1, 0, 0, 0) AS day",
        "hash(id) / 1e9 AS signal",
        "int(hash(id) / 2 + hash(id, 1) / 2 > 0) AS claimed",
    )
    spec = replace(SPEC, numeric=("signal",), categorical=())
    months = MonthRange(201902, 201904)
    backtest_df = validation.rolling_backtest(df, spec, date(2019, 1, 1), months, "day")
    standalone_scores = collect_risk_scores(
        RiskModel.fit(df.where("id < 3000"), spec), df.where("id >= 3000")
    )
    expected = pytest.approx(
        sum(standalone_scores.values()) / len(standalone_scores), abs=1e-12
    )
    assert collect_as_dict(backtest_df, "ym", "mean_risk")[201904] == expected


def test_large_input_fits_on_deterministic_sample_but_encodes_and_scores_all_rows(
    examples, monkeypatch
):
    sample_sizes = []
    original_grow = groves.Forest.grow

    def grow_spy(train_df, *args, **kwargs):
        sample_sizes.append(train_df.count())
        return original_grow(train_df, *args, **kwargs)

    monkeypatch.setattr(groves.Forest, "grow", grow_spy)
    df = examples.withColumn("colour", F.expr("if(id < 20, string(id), colour)"))
    spec = replace(SPEC, max_fit_rows=150)
    first, second = (
        RiskModel.fit(input_df, spec) for input_df in (df, df.repartition(5))
    )
    assert sample_sizes[0] == sample_sizes[1] == pytest.approx(150, abs=30)
    assert len(first.vocabulary.indicators) == 22
    assert (
        collect_risk_scores(first, df) == collect_risk_scores(second, df)
        and len(collect_risk_scores(first, df)) == 600
    )


def test_forest_learns_synthetic_signal(spark, examples, model):
    held_out = model.score(examples.where("id >= 450")).collect()
    assert compute_roc_auc((row.risk_pct, row.claimed) for row in held_out) > 0.98
    assert all(row.risk_pct + row.nonrisk_pct == pytest.approx(1) for row in held_out)
    assert all(row.prediction == (row.risk_pct > 0.5) for row in held_out)

    importances = model.importances(spark).collect()
    assert importances[0][:2] == (1, "signal")
    assert {row.feature for row in importances} == {
        "signal",
        "noise",
        "colour_0",
        "colour_1",
    }
    assert sum(row.importance for row in importances) == pytest.approx(1)


def test_root_splits_match_gini_classifier(examples):
    train_df = examples.where("id < 300")
    risk_model = RiskModel.fit(train_df, SPEC)
    sorted_df = train_df.repartition(1).sortWithinPartitions("id")
    classifier = RandomForestClassifier(
        labelCol="claimed",
        impurity="gini",
        numTrees=15,
        minInstancesPerNode=5,
        seed=SPEC.seed,
    ).fit(with_feature_vector(sorted_df, SPEC, risk_model.vocabulary))

    def get_root_splits(forest):
        return [tree.toDebugString.splitlines()[1] for tree in forest.trees]

    pairs = zip(get_root_splits(*risk_model.forest.groves), get_root_splits(classifier))
    unpruned = [(actual, expected) for actual, expected in pairs if "If" in expected]
    assert len(unpruned) >= 10 and all(
        actual == expected for actual, expected in unpruned
    )


def test_risk_scores_differ_when_no_leaf_has_positive_majority(spark):
    df = spark.range(2000).selectExpr(
        "id", "id % 2 AS signal", "int(id % 2 = 1 AND id < 200) AS claimed"
    )
    model = RiskModel.fit(df, replace(SPEC, numeric=("signal",), categorical=()))
    assert collect_risk_scores(model, df.where("id < 2")) == {
        0: 0.0,
        1: pytest.approx(0.1, abs=0.02),
    }


def test_reloaded_model_gives_same_scores_on_unlabelled_data(
    spark, examples, model, tmp_path
):
    model.save(spark, str(tmp_path))
    reloaded = RiskModel.load(spark, str(tmp_path))
    unseen_df = examples.drop("claimed").withColumn("colour", F.lit("blue"))
    assert reloaded.spec == SPEC
    assert collect_risk_scores(reloaded, unseen_df) == collect_risk_scores(
        model, unseen_df
    )


def test_subforests_combine_into_forest_of_distinct_trees(
    spark, examples, monkeypatch, tmp_path
):
    monkeypatch.setattr(groves, "TREES_PER_GROVE", 3)
    RiskModel.fit(examples, replace(SPEC, trees=7)).save(spark, str(tmp_path))
    reloaded = RiskModel.load(spark, str(tmp_path))
    assert [subforest.getNumTrees for subforest in reloaded.forest.groves] == [2, 2, 3]

    trees = [tree for subforest in reloaded.forest.groves for tree in subforest.trees]
    assert len({tree.toDebugString.partition("\n")[2] for tree in trees}) == 7
    scored_df = reloaded.score(examples.where("id < 20"))
    for row in with_feature_vector(scored_df, SPEC, reloaded.vocabulary).collect():
        assert row.risk_pct == pytest.approx(
            sum(t.predict(row.features) for t in trees) / 7
        )
    mean_importances = sum(tree.featureImportances.toArray() for tree in trees) / 7
    assert reloaded.forest.importances() == pytest.approx(mean_importances.tolist())


def test_load_rejects_model_with_missing_trees(spark, model, tmp_path):
    replace(model, spec=replace(SPEC, trees=30)).save(spark, str(tmp_path))
    with pytest.raises(ValueError, match="15 of its 30 trees"):
        RiskModel.load(spark, str(tmp_path))


def test_fit_is_independent_of_row_order(examples, model):
    shuffled_df = (
        examples.where("id < 450").repartition(5).sortWithinPartitions("noise")
    )
    assert collect_risk_scores(
        RiskModel.fit(shuffled_df, SPEC), examples
    ) == collect_risk_scores(model, examples)


def test_fit_accepts_single_class_but_rejects_empty_input(examples):
    single_class_model = RiskModel.fit(
        examples.where("claimed = 0"), replace(SPEC, categorical=())
    )
    assert set(collect_risk_scores(single_class_model, examples).values()) == {0.0}
    with pytest.raises(ValueError, match="no rows"):
        RiskModel.fit(examples.where("id < 0"), SPEC)


def test_time_split_requires_ascending_dates():
    with pytest.raises(ValueError, match="ascending"):
        validation.TimeSplit(date(2019, 1, 1), date(2018, 1, 1), date(2020, 1, 1))


def test_cross_validation_holds_each_row_out_exactly_once(examples, fitted_ids):
    folds = validation.cross_validate(examples, SPEC, folds=3).collect()
    held_out_ids = [row_id for ids in fitted_ids for row_id in set(range(600)) - ids]
    assert sorted(held_out_ids) == list(range(600))

    positives = [fold.held_positives for fold in folds]
    assert max(positives) - min(positives) <= 1
    for fold in folds:
        assert fold.tp + fold.fn == fold.held_positives
        assert fold.tp + fold.fp + fold.fn + fold.tn == fold.held_rows
        assert fold.f1 == pytest.approx(2 * fold.tp / (2 * fold.tp + fold.fp + fold.fn))
        assert fold.mean_accuracy == pytest.approx(sum(f.accuracy for f in folds) / 3)
        assert fold.accuracy > 0.9


def test_backtest_trains_on_prior_months_and_skips_empty_splits(examples, fitted_ids):
    months = MonthRange(201901, 201905)
    report_df = validation.rolling_backtest(
        examples, SPEC, date(2019, 1, 1), months, column="day"
    )
    expected = {201902: (150, 150), 201903: (300, 150), 201904: (450, 150)}
    assert collect_as_dict(report_df, "ym", "train_rows", "test_rows") == expected
    assert sorted(fitted_ids, key=len) == [
        set(range(row_count)) for row_count in (150, 300, 450)
    ]


@pytest.fixture(scope="module")
def twenty_scores(spark):
    rows = [(n, n / 100, int(n in (5, 14, 18, 19, 20))) for n in range(1, 21)]
    return table(spark, "id int, risk_pct double, claimed int", rows)


@pytest.fixture(scope="module")
def deciles(twenty_scores):
    ranked_df = evaluation.with_deciles(twenty_scores, "risk_pct", ["id"])
    return evaluation.decile_report(ranked_df, "claimed")


def test_decile_report_computes_cumulative_rates_in_both_directions(deciles):
    columns = (
        "decile",
        "positives",
        "cs_risk_rate",
        "risk_if_xpress",
        "pct_risk_covered",
    )
    assert list(map(tuple, deciles.select(*columns).collect())) == [
        (10, 2, 2 / 2, 5 / 20, 2 / 5),
        (9, 1, 3 / 4, 3 / 18, 3 / 5),
        (8, 0, 3 / 6, 2 / 16, 3 / 5),
        (7, 1, 4 / 8, 2 / 14, 4 / 5),
        (6, 0, 4 / 10, 1 / 12, 4 / 5),
        (5, 0, 4 / 12, 1 / 10, 4 / 5),
        (4, 0, 4 / 14, 1 / 8, 4 / 5),
        (3, 1, 5 / 16, 1 / 6, 5 / 5),
        (2, 0, 5 / 18, 0 / 4, 5 / 5),
        (1, 0, 5 / 20, 0 / 2, 5 / 5),
    ]
    top = deciles.first()
    assert (top.target_xpress_rate, top.proba_min, top.proba_max) == (
        "100%",
        0.19,
        0.20,
    )


def test_with_deciles_rejects_empty_input(twenty_scores):
    with pytest.raises(ValueError, match="at least 11 rows"):
        evaluation.with_deciles(twenty_scores.where("id < 0"), "risk_pct", ["id"])


def test_cutoff_is_highest_decile_within_tolerated_rate(twenty_scores, deciles):
    def count_routes(tolerated_rate):
        routed_df = evaluation.with_route(twenty_scores, deciles, tolerated_rate)
        return collect_rows(routed_df, "cutoff_decile", "cutoff", "route")

    assert count_routes(0.125) == {(8, 0.16, "xpress"): 16, (8, 0.16, "review"): 4}
    assert count_routes(-1) == {(None, None, "review"): 20}


def test_confusion_matrix_always_has_four_cells(spark):
    scored_df = table(spark, "claimed int, prediction int", [(0, 0)] * 3 + [(1, 0)])
    assert list(
        map(tuple, evaluation.confusion_matrix(scored_df, "claimed").collect())
    ) == [
        (0, 0, 3, 3, 4, 1.0, 0.75),
        (0, 1, 0, 3, 0, 0.0, 0.0),
        (1, 0, 1, 1, 4, 1.0, 0.25),
        (1, 1, 0, 1, 0, 0.0, 0.0),
    ]


@given(
    st.lists(
        st.tuples(st.sampled_from([0.1, 0.2, 0.5, 0.9]), st.integers(0, 1)), min_size=15
    )
)
@example([(0.3, 1), (0.4, 1)])
def test_roc_auc_matches_pairwise_concordance(spark, rows):
    risks, labels = zip(*rows)
    metrics_df = evaluation.compute_ranking_metrics(
        table(spark, "risk_pct double, y int", rows), "y"
    )
    expected = (len(rows), sum(labels), sum(risks) / len(rows), compute_roc_auc(rows))
    assert_rows_equal(metrics_df.collect(), [expected])
