"""Test that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

from riskframe.queries import coverage, distributions, features, products
from riskframe.underwriting.model import NUMERIC_FEATURES
from tests.builders import collect_as_dict
from tests.comparison import run_sql


def test_quartiles_are_observed_values_within_one_percent_rank_error(
    spark, rough_dir, shared_features
):
    applications = features.clean_features(spark, rough_dir).collect()
    estimates = distributions.approx_feature_quartiles(spark, rough_dir).collect()
    assert len(estimates) == 2 * len(NUMERIC_FEATURES)
    for row in estimates:
        values = sorted(
            app[row.feature] for app in applications if app.label1 == row.label1
        )
        assert row.row_count == len(values)
        for p, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.01 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= p * len(values) <= max_rank + tolerance
            )


def test_exposure_deciles_are_ordered_and_within_one_percent_rank_error(
    spark, rough_dir
):
    rows = products.approx_exposure_deciles(spark, rough_dir).collect()
    exposures = sorted(row.manually_uab for row in rows)
    sql = f"SELECT count(manually_uab) FROM ({products.WEIGHTED_EXPOSURE_SQL})"
    assert run_sql(sql, rough_dir) == [(len(rows),)]

    assignments = sorted({(row.manually_uab, row.decile) for row in rows})
    assert len(assignments) == len(set(exposures))
    assert [decile for _, decile in assignments] == sorted(
        decile for _, decile in assignments
    )
    for exposure, decile in assignments:
        assert bisect_left(exposures, exposure) <= (decile / 10 + 0.01) * len(rows) + 1
        assert (
            bisect_right(exposures, exposure)
            >= ((decile - 1) / 10 - 0.01) * len(rows) - 1
        )


def test_distinct_counts_are_within_five_percent(spark, small_dir):
    sql = """
    SELECT strftime(datime, '%Y%m')::INT AS ym, count(*), list(policyid), list(lifcnum)
    FROM coverages WHERE datime IS NOT NULL GROUP BY ym ORDER BY ym
    """
    result = coverage.approx_monthly_insured(spark, small_dir)
    estimates = collect_as_dict(result, *result.columns)
    seen_clients = set()
    for ym, expected_row_count, policies, clients in run_sql(sql, small_dir):
        seen_clients.update(clients)
        row_count, *counts = estimates.pop(ym)
        assert row_count == expected_row_count
        for estimate, values in zip(
            counts, (policies, clients, seen_clients), strict=True
        ):
            true_count = len(set(values) - {None})
            assert abs(estimate - true_count) <= max(2, 0.05 * true_count)
    assert not estimates


def test_reports_all_frequent_baskets_and_excludes_rare_baskets(spark, rough_dir):
    counts = Counter(
        row[2] for row in run_sql(products.APPLICATION_BASKETS_SQL, rough_dir)
    )
    n = counts.total()
    result = products.approx_frequent_baskets(spark, rough_dir)
    reported = collect_as_dict(result, "basket", "applications", "all_applications")
    assert {basket for basket in counts if counts[basket] >= 0.01 * n} <= set(reported)
    for basket, (estimate, total_applications) in reported.items():
        assert (
            counts[basket] >= 0.005 * n and abs(estimate - counts[basket]) <= 0.005 * n
        )
        assert total_applications == n
