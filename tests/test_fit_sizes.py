"""Test training row counts and per-task block sizes for forests fitted on large tables."""

import numpy as np

from riskframe.models import forest, groves, histograms
from riskframe.models.forest import ModelSpec, RiskModel


def test_one_hot_features_do_not_fragment_task_blocks():
    binning = histograms.Binning((np.arange(31.0),), (200,))
    chunk = (
        np.zeros(100_000, "u4"),
        np.zeros(100_000, "u1"),
        np.zeros((2, 100_000), "u1"),
    )
    blocks = histograms._merge_blocks(binning, [histograms._block([chunk])] * 5)
    assert [
        len(hashes) for hashes, *_ in histograms._unpack_blocks(binning, blocks)
    ] == [500_000]


def test_forest_trains_on_all_rows_without_downsampling(spark, monkeypatch):
    row_counts = []
    monkeypatch.setattr(
        forest, "grow_trees", lambda df, *_, tasks: row_counts.append(df.count())
    )
    monkeypatch.setattr(groves.Forest, "of_trees", lambda *_: None)
    df = spark.range(6_000_000).selectExpr(
        "id", "id % 7 AS signal", "int(id % 2) AS claimed"
    )
    RiskModel.fit(df, ModelSpec(("id",), "claimed", ("signal",)))
    assert row_counts == [6_000_000]
