"""Bloom filters drop unmatched rows before the shuffle, with no false negatives."""

import re
from datetime import date

import pytest

from riskframe.lapse.coverage import snapshot_client_covers
from riskframe.operators import joins
from tests.builders import make_extract, get_physical_plan, collect_rows, table


@pytest.mark.parametrize("words", [1, joins.SIEVE_WORDS])
def test_bloom_semi_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(2000).selectExpr("nullif(id % 1000, 3) k", "string(id % 2) code")
    keys = spark.range(600).selectExpr("int(nullif(id % 300 * 3, 3)) k", "'1' code")
    expected = {(k, "1"): 2 for k in range(9, 900, 6)}
    assert collect_rows(joins.bloom_semi_join(df, keys)) == expected


def test_coverage_log_is_bloom_filtered_before_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (1, 10, 7, "2019-01-05"),
        (2, 10, 8, "2019-02-05"),
        (3, 11, 8, "2019-03-05"),
    ]
    defaults = {"life": 1, "crtable": "A"}
    changes = make_extract(
        spark, "coverages", "change_id policyid lifcnum datime", rows, **defaults
    )
    snapshot = snapshot_client_covers(
        changes, table(spark, "lifcnum long", [(7,)]), date(2020, 1, 1)
    )
    assert re.search(
        r"Exchange hash.*\n(.*Project.*\n)*.*BroadcastHashJoin",
        get_physical_plan(snapshot),
    )
    assert collect_rows(snapshot.select("change_id", "lifcnum")) == {(2, 8): 1}


@pytest.mark.parametrize("words", [1, joins.SIEVE_WORDS])
def test_superset_snapshot_shuffles_only_latest_states(
    spark, configure, monkeypatch, words
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    rows = [(n, n // 2, n, f"2019-0{1 + n % 2}-05") for n in range(200)]
    defaults = {"life": 1, "crtable": "A"}
    changes = make_extract(
        spark, "coverages", "change_id policyid lifcnum datime", rows, **defaults
    )
    clients = table(spark, "lifcnum long", zip(range(41)))
    snapshot = snapshot_client_covers(
        changes, clients, date(2020, 1, 1), others_too=True
    )
    assert "SortMergeJoin" not in get_physical_plan(snapshot)
    change_ids = {row.change_id for row in snapshot.collect()}
    assert set(range(1, 42, 2)) <= change_ids <= set(range(1, 200, 2))
