"""Tests comparing each generic operator with a brute-force Python reference implementation."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from riskframe.operators import statistics
from riskframe.operators.curves import fit_polynomials
from riskframe.operators.graph import connected_components
from riskframe.operators.grouping import latest_per_key, latest_value, combine_summaries
from riskframe.operators.joins import lookup, with_match_flag, with_prior_totals
from riskframe.operators.ordering import rank_bucket, with_positions, with_preceding_max
from tests.builders import evaluate, collect_as_dict, collect_rows, table
from tests.comparison import assert_rows_equal

KEYS = st.sampled_from([None, 1, 1, 2])
MONTHS = st.sampled_from([None, 201811, 201812, 201901, 201903])
IDS = (
    st.integers(-(2**63), 2**63 - 1)
    | st.integers(-5, 5)
    | st.integers(2**16 - 3, 2**16 + 3)
)


@pytest.fixture(autouse=True)
def many_ranges(configure):
    """Disable AQE partition coalescing so small inputs span multiple partitions like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_null_join_keys_never_match(spark):
    df = table(spark, "k int", [(1,), (1,), (2,), (None,)])
    lookup_df = table(spark, "k int, name string", [(1, "one"), (None, "none")])
    assert collect_rows(lookup(df, lookup_df, "k")) == {
        (1, "one"): 2,
        (2, None): 1,
        (None, None): 1,
    }
    assert collect_rows(lookup(df, lookup_df, "k", "left_anti")) == {
        (2,): 1,
        (None,): 1,
    }


def test_int_and_long_join_keys_match(spark):
    lookup_df = table(spark, "k long, name string", [(1, "one")])
    assert collect_rows(lookup(table(spark, "k int", [(1,)]), lookup_df, "k")) == {
        (1, "one"): 1
    }


def test_match_flag_preserves_row_count(spark):
    df = table(spark, "k int", [(1,), (2,), (None,)])
    keys_df = table(spark, "k int", [(1,), (1,), (None,)])
    assert collect_as_dict(with_match_flag(df, keys_df, "found"), "k", "found") == {
        1: 1,
        2: 0,
        None: 0,
    }


@given(
    st.lists(st.tuples(KEYS, MONTHS), min_size=10),
    st.lists(st.tuples(KEYS, MONTHS, st.integers(0, 3)), min_size=10),
)
@example([(1, 201811), (1, 201812), (1, 201903)], [(1, 201811, 1), (1, 201812, 2)])
@example([(1, 201811)], [])
def test_prior_totals_match_range_join(spark, probes, events):
    def sum_prior_events(key, ym):
        amounts = [
            n for k, m, n in events if None not in (key, ym, m) and k == key and m < ym
        ]
        return sum(amounts) if amounts else None

    result_df = with_prior_totals(
        table(spark, "k int, ym int", probes),
        table(spark, "k int, ym int, n int", events),
        "k",
    )
    assert collect_rows(result_df) == Counter(
        (key, ym, sum_prior_events(key, ym)) for key, ym in probes
    )


def test_latest_per_key_breaks_ties_and_ranks_nulls_lowest(spark):
    rows = [(1, 5, "a"), (1, 5, "b"), (1, None, "z"), (None, 1, "c"), (None, 1, None)]
    latest_df = latest_per_key(
        table(spark, "k int, t int, v string", rows), ["k"], ["t", "v"]
    )
    assert collect_as_dict(latest_df, "k", "v") == {1: "b", None: "c"}


def test_latest_value_prefers_null_timestamps_and_can_return_null(spark):
    rows = [(1, 9, "dated"), (1, None, "undated"), (2, 1, "old"), (2, 2, None)]
    rows += [(3, 1, "a"), (3, 1, "b"), (3, 1, None)]
    grouped = table(spark, "k int, t int, v string", rows).groupBy("k")
    latest_df = grouped.agg(latest_value("v", "t").alias("v"))
    assert collect_as_dict(latest_df, "k", "v") == {1: "undated", 2: None, 3: "b"}


def test_summaries_combine_into_one_row(spark):
    summary_dfs = table(spark, "a int, b int", [(1, None)]), table(
        spark, "c string", [("x",)]
    )
    assert collect_rows(combine_summaries(*summary_dfs)) == {(1, None, "x"): 1}


@given(st.lists(st.tuples(KEYS, st.integers(0, 3), st.integers(1, 4)), min_size=30))
def test_weighted_positions_sum_preceding_weights(spark, samples):
    rows = [
        (group, score, row_id, weight)
        for row_id, (group, score, weight) in enumerate(samples)
    ]
    expected = {
        row_id: (
            sum(w for g, s, n, w in rows if g == group and (s, n) < (score, row_id)),
            sum(w for g, _, _, w in rows if g == group),
        )
        for group, score, row_id, _ in rows
    }
    df = table(spark, "g int, score int, number int, w int", rows)
    ranked_df = with_positions(df, ["score", "number"], by=["g"], weight="w")
    assert collect_as_dict(ranked_df, "number", "position", "population") == expected


@given(st.lists(st.tuples(KEYS, st.integers(0, 3)), min_size=30))
@example([])
def test_positions_are_zero_based_row_numbers_per_group(spark, samples):
    rows = [(group, score, row_id) for row_id, (group, score) in enumerate(samples)]
    expected = {}
    for group, score, row_id in rows:
        group_rows = sorted((s, n) for g, s, n in rows if g == group)
        expected[row_id] = (group_rows.index((score, row_id)), len(group_rows))
    df = table(spark, "g int, score int, number int", rows)
    ranked_df = with_positions(df, ["score", "number"], by=["g"])
    assert collect_as_dict(ranked_df, "number", "position", "population") == expected


@pytest.mark.parametrize(
    ("rows", "sizes"),
    [(11, [2] + [1] * 9), (20, [2] * 10), (25, [3, 2, 3, 2, 3, 2, 2, 3, 2, 3])],
)
def test_rank_bucket_distributes_remainder_rows(spark, rows, sizes):
    ranks = [(position, rows) for position in range(rows)]
    buckets = evaluate(spark, "p long, n long", ranks, rank_bucket("p", "n"))
    assert buckets == [
        bucket for bucket, size in enumerate(sizes, 1) for _ in range(size)
    ]


def test_rank_bucket_requires_more_rows_than_buckets(spark):
    with pytest.raises(PySparkException, match="at least 11 rows"):
        evaluate(spark, "p long, n long", [(0, 10)], rank_bucket("p", "n"))


@given(st.dictionaries(IDS, st.integers(0, 1000), min_size=25))
def test_preceding_max_crosses_block_boundaries(spark, values):
    expected = {
        i: max((v for j, v in values.items() if j < i), default=None) for i in values
    }
    result_df = with_preceding_max(
        table(spark, "id long, v int", values.items()), "id", "v", "best"
    )
    assert collect_as_dict(result_df, "id", "best") == expected


@given(st.lists(st.tuples(KEYS, st.integers(-4, 40).map(lambda n: n / 4)), min_size=20))
@example([(1, 5.0)])
@example([(1, 1e9 + 1), (1, 1e9 + 2), (1, 1e9 + 3)])
def test_summary_statistics_match_numpy(spark, rows):
    expected = []
    for group in {group for group, _ in rows}:
        values = [value for g, value in rows if g == group]
        stddev = np.std(values, ddof=1) if len(values) > 1 else None
        quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
        expected.append((group, len(values), np.mean(values), stddev, *quantiles))
    df = table(spark, "g int, value double", [*rows, (1, None)])
    assert_rows_equal(statistics.describe(df, ["g"]).collect(), expected)


def test_box_plot_whiskers_end_at_values_on_or_within_iqr_fences(spark):
    values = [-3, -2, 4, 4, 6, 8, 8, 14, 15]
    stats_df = statistics.box_statistics(
        table(spark, "g int, value int", zip([1] * 9, values)), ["g"]
    )
    assert collect_rows(stats_df) == {(1, 9, 4.0, 6.0, 8.0, -2, 14, 2): 1}


@pytest.mark.parametrize("values", [[0, 3, 3, 6, 29, 30], [7, 7]])
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, 10)
    result_df = statistics.histogram(table(spark, "value long", zip([*values, None])))
    assert_rows_equal(result_df.collect(), zip(range(1, 11), edges, edges[1:], counts))


def test_histogram_of_empty_input_is_empty(spark):
    assert statistics.histogram(table(spark, "value long", [])).isEmpty()


def generate_random_edges(num_nodes, num_edges):
    randrange = random.Random(3).randrange
    return [(randrange(num_nodes), randrange(num_nodes)) for _ in range(num_edges)]


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(1, 1), (2, 3), (3, 2), (2, 3)] + [(100, leaf) for leaf in range(101, 400)],
        [(n, n + 1) for n in range(200)],
        generate_random_edges(300, 200),
    ],
    ids=["empty", "hub", "chain", "random"],
)
def test_connected_components_match_naive_set_union(spark, links):
    expected = {node: frozenset([node]) for edge in links for node in edge}
    for a, b in links:
        merged = expected[a] | expected[b]
        expected |= dict.fromkeys(merged, merged)
    labels = collect_as_dict(
        connected_components(table(spark, "a long, b long", links)), "node", "component"
    )
    actual = {
        node: {n for n in labels if labels[n] == label}
        for node, label in labels.items()
    }
    assert actual == expected


def test_polynomial_fit_matches_numpy_far_from_origin(spark):
    noise = random.Random(5).random
    points = [(x, noise(), x * noise()) for x in [*range(1000, 1020), 1003, 1003]]
    curves = fit_polynomials(
        table(spark, "x int, y double, z double", points), "x", "yz", 3
    )
    xs, *targets = zip(*points)
    for name, ys in zip("yz", targets):
        assert curves[name](1030) == pytest.approx(
            np.polynomial.Polynomial.fit(xs, ys, 3)(1030)
        )


def test_cubic_fit_is_empty_for_three_distinct_x_values(spark):
    points_df = table(
        spark, "x int, y double", [(1, 1.0), (2, 1.0), (3, 1.0), (3, 2.0)]
    )
    assert fit_polynomials(points_df, "x", ["y"], 3) == {}
