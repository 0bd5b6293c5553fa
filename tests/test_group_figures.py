"""Test that summarizing a few large groups never shuffles an entire group into one task."""

import pytest

from riskframe.operators import joins
from riskframe.operators.statistics import box_statistics, describe
from tests.builders import collect_as_dict, get_physical_plan


@pytest.mark.parametrize("summarize", [describe, box_statistics])
@pytest.mark.parametrize("limit, shuffled", [(2, False), (1, True)])
def test_shuffles_by_group_only_when_group_count_exceeds_broadcast_limit(
    spark, configure, monkeypatch, summarize, limit, shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    df = spark.range(10).selectExpr("nullif(id % 2, 0) AS label", "double(id) AS value")
    summary = summarize(df, ["label"])
    assert ("SortMergeJoin [group" in get_physical_plan(summary)) == shuffled
    assert collect_as_dict(summary, "label", "q1", "median", "q3") == {
        None: (2, 4, 6),
        1: (3, 5, 7),
    }


def test_describe_without_group_keys_returns_global_statistics(spark):
    summary = describe(spark.range(5).selectExpr("double(id) AS value"), [])
    assert summary.collect() == [(5, 2, pytest.approx(2.5**0.5), 0, 1, 2, 3, 4)]
