"""Test scheduling of concurrent model fits in backtests and cross-validation."""

from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from riskframe.models import validation
from riskframe.models.forest import SCORE_COLUMNS, ModelSpec, RiskModel


@pytest.mark.parametrize("fits, room, together", [(3, 2, 3), (4, 2, 2)])
def test_scheduling_avoids_single_fit_in_last_batch(
    spark, monkeypatch, fits, room, together
):
    barrier = Barrier(together, timeout=120)
    scores = dict.fromkeys(SCORE_COLUMNS, F.lit(0))

    def fake_fit(*_):
        barrier.wait()
        return SimpleNamespace(score=lambda df: df.withColumns(scores))

    monkeypatch.setattr(RiskModel, "fit", fake_fit)
    monkeypatch.setattr(validation, "fits_at_once", lambda *_: room)
    df = spark.range(2, numPartitions=1).withColumn("claimed", F.lit(0))
    splits = dict.fromkeys(range(fits), (df, df))
    scored = validation._score_holdouts(
        splits, "fold", ModelSpec(("id",), "claimed", ("id",))
    )
    assert scored.count() == 2 * fits
