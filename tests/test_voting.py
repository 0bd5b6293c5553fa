"""Tests that batch scoring with a saved random forest matches MLlib's risk scores exactly."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.models import groves, voting
from riskframe.models.forest import ModelSpec, RiskModel
from tests.builders import collect_as_dict, get_physical_plan

SPEC = ModelSpec(("id",), "claimed", ("signal", "noise"), ("colour",), trees=7)


@pytest.mark.parametrize("depth", [0, 12])
def test_loaded_forest_batch_scores_match_mllib(spark, monkeypatch, tmp_path, depth):
    monkeypatch.setattr(groves, "TREES_PER_GROVE", 4)
    df = spark.range(6000, numPartitions=1).selectExpr(
        "id",
        "pmod(hash(id), 20) / 1 AS signal",
        "pmod(hash(id, 1), 7) / 1 AS noise",
        "get(array('red', 'green'), pmod(hash(id, 2), 3)) AS colour",
        "int(signal + if(colour = 'red', 6, 0) + pmod(hash(id, 3), 9) > 17) AS claimed",
    )
    fitted_model = RiskModel.fit(df.where("id < 1000"), replace(SPEC, max_depth=depth))
    fitted_model.save(spark, str(tmp_path))
    boundary_df = df.withColumn("signal", F.expr("signal + id % 2 / 2"))
    expected = collect_as_dict(
        fitted_model.score(boundary_df), "id", "risk_pct", "prediction"
    )

    loaded_model = RiskModel.load(spark, str(tmp_path))
    scored_df = loaded_model.score(boundary_df)
    assert get_physical_plan(scored_df).count("ArrowEvalPython") == 1
    assert collect_as_dict(scored_df, "id", "risk_pct", "prediction") == expected
    assert loaded_model.score(df.where("signal < 0")).collect() == []


def test_shallow_trees_are_scored_without_per_row_traversal(
    spark, monkeypatch, tmp_path
):
    df = spark.range(1003, numPartitions=1).selectExpr(
        "id",
        "pmod(hash(id), 20) / 1 AS signal",
        "pmod(hash(id, 1), 7) / 1 AS noise",
        "int(signal + pmod(hash(id, 3), 9) > 17) AS claimed",
    )
    fitted_model = RiskModel.fit(df, replace(SPEC, categorical=()))
    fitted_model.save(spark, str(tmp_path))
    scored_df = fitted_model.score(
        df.withColumn("signal", F.expr("signal + id % 2 / 2"))
    )
    expected = np.array(scored_df.select(*SPEC.numeric, "risk_pct").collect())

    monkeypatch.delattr(voting.FlatTree, "predict")
    trees = voting.read_trees(spark, f"{tmp_path}/forest/grove=0")
    assert (
        voting._predict_mean([trees], expected[:, :2]).tolist()
        == expected[:, 2].tolist()
    )
