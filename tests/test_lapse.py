from datetime import date

import pytest

from riskframe.lapse import coverage, monitoring, persistency, riders
from riskframe.lapse.model import LAPSE_MODEL, build_lapse_examples
from riskframe.months import MonthRange
from tests.builders import make_extract, collect_as_dict, collect_rows


def make_coverage_changes(spark, columns, rows, **overrides):
    """Build a DataFrame of coverage changes, assigning ``change_id`` in input order."""
    numbered_rows = [(change_id, *row) for change_id, row in enumerate(rows, 1)]
    constants = {"policyid": 1, "life": 1, "crtable": "UL1", **overrides}
    return make_extract(
        spark, "coverages", f"change_id {columns}", numbered_rows, **constants
    )


@pytest.fixture(scope="module")
def book(spark):
    """Policy 1 lapses and is reinstated, 2 lapses permanently, and 3 has only a rider lapse."""
    return make_coverage_changes(
        spark,
        "policyid crtable rider_type statcode datime",
        [
            (1, "UL1", None, "IF", "2018-05-01"),
            (2, "UL1", None, "IF", "2018-05-01"),
            (3, "UL1", None, "IF", "2018-05-01"),
            (3, "HSR1", "HSR", "IF", "2018-05-01"),
            (1, "UL1", None, "LA", "2019-02-10"),
            (2, "UL1", None, "LA", "2019-03-01"),
            (3, "HSR1", "HSR", "LA", "2019-03-31 23:59:59"),
            (1, "UL1", None, "IF", "2019-04-30"),
        ],
        sumins=10.0,
    )


def test_snapshot_returns_latest_state_before_run_date(spark):
    states = [
        ("tie lost", "2020-12-05"),
        ("tie won", "2020-12-05"),
        ("posted late", "2020-11-01"),
    ]
    states += [("too new", "2021-01-01"), ("undated", None)]
    snapshot_df = coverage.snapshot(
        make_coverage_changes(spark, "statcode datime", states), date(2021, 1, 1)
    )
    assert collect_rows(snapshot_df, "snapshot_ym", "statcode") == {
        (202012, "tie won"): 1
    }


def test_riders_are_counted_by_group(spark):
    rows = [("HCR", 1, 10.0), ("HSR", 1, 20.0), ("ADD", 1, 5.0), (None, 1, 100.0)]
    rows += [("TLR", None, None), ("add", 1, None)]
    changes_df = make_coverage_changes(
        spark, "rider_type rider_flag sumins", rows, datime="2019-01-15"
    )
    history_df = riders.product_history(coverage.monthly_changes(changes_df))
    assert history_df.first().asDict() == {
        "ym": 201901,
        "policyid": 1,
        "accident_r": 1,
        "ci_r": None,
        "health_r": 2,
        "term_r": 0,
        "other_r": 1,
        "sumins": 135.0,
        "rider_flag": 4,
    }


def test_panel_forward_fills_coverages_until_next_change(book):
    panel_df = persistency.build_policy_month_panel(book, MonthRange(201901, 201904))
    assert set(collect_rows(panel_df, "policyid", "ym", "covers")) == {
        *[(1, 201901, 1), (1, 201904, 1)],
        *[(2, 201901, 1), (2, 201902, 1)],
        *[(3, 201901, 2), (3, 201902, 2), (3, 201903, 1), (3, 201904, 1)],
    }
    assert persistency.build_policy_month_panel(
        book, MonthRange(201904, 201901)
    ).isEmpty()


def test_movements_reconcile_opening_and_closing_counts(book):
    movements_df = persistency.compute_cover_movements(book)
    assert collect_as_dict(
        movements_df, "ym", "opening", "started", "reinstated", "lapsed", "closing"
    ) == {
        201805: (0, 4, 0, 0, 4),
        201902: (4, 0, 0, 1, 3),
        201903: (3, 0, 0, 2, 1),
        201904: (1, 0, 1, 0, 2),
    }


def test_policy_is_lapsed_only_when_no_coverage_remains(book):
    outcomes_df = persistency.compute_lapse_outcomes(
        book, date(2019, 1, 1), date(2020, 1, 1)
    )
    assert collect_as_dict(outcomes_df, "policyid", "health_r", "lapsed") == {
        1: (0, 0),
        2: (0, 1),
        3: (1, 0),
    }


def test_lapse_features_do_not_leak_future_data(spark, book):
    policies_df = make_extract(
        spark, "policies", "policyid issue_date", [(1, "2018-05-01")]
    )

    def collect_features(changes_df):
        return collect_as_dict(
            build_lapse_examples(changes_df, policies_df, 201901),
            "policyid",
            *LAPSE_MODEL.numeric,
        )

    assert collect_features(book) == collect_features(book.where("year(datime) < 2019"))


def test_row_is_late_when_posted_after_a_later_month(spark):
    dates = ["2018-11-30", "2018-11-01", "2019-02-01", None, "2018-11-15", "2019-01-31"]
    late_df = monitoring.find_late_postings(
        make_coverage_changes(spark, "datime", zip(dates))
    )
    assert collect_as_dict(
        late_df, "ym", "row_count", "late_rows", "max_delay_months"
    ) == {
        201811: (3, 1, 3),
        201901: (1, 1, 1),
        201902: (1, 0, 0),
    }
