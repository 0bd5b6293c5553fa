"""Claim totals from prior months are joined without shuffling the applications."""

import pytest

from riskframe.operators import joins
from riskframe.underwriting.history import with_occupation_risk
from tests.builders import get_physical_plan, collect_rows, table


@pytest.mark.parametrize("limit, shuffled", [(2, False), (1, True)])
def test_applications_are_shuffled_only_for_totals_too_large_to_broadcast(
    spark, configure, monkeypatch, limit, shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    expected = [
        ("A", 201901, None),
        ("A", 201902, 0),
        ("A", 201904, 3),
        (None, 201904, None),
    ]
    key_schema = "cleaned_occpcode string, ym int"
    claims = table(
        spark, f"{key_schema}, early_claims long", [("A", 201901, 0), ("A", 201902, 3)]
    )
    scored = with_occupation_risk(
        table(spark, key_schema, [row[:2] for row in expected]), claims
    )
    assert ("Exchange hashpartitioning" in get_physical_plan(scored)) == shuffled
    assert collect_rows(scored) == dict.fromkeys(expected, 1)


def test_unmatched_totals_do_not_trigger_shuffle(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    key_schema = "cleaned_occpcode string, ym int"
    events = [(code, ym, 2) for code in "AB" for ym in range(201901, 201907)]
    claims = table(spark, f"{key_schema}, early_claims long", events)
    scored = with_occupation_risk(
        table(spark, key_schema, [("A", 201904), ("C", 201904)] * 2), claims
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(scored)
    assert collect_rows(scored) == {("A", 201904, 6): 2, ("C", 201904, None): 2}
