"""Stages that sort or explode rows scale task count with input size, keeping task size bounded."""

import re

import pytest

from riskframe import session
from riskframe.lapse import payments, persistency
from riskframe.months import MonthRange
from tests.builders import make_extract, get_physical_plan, collect_rows

YEAR = MonthRange(201901, 201912)
POLICY_IDS = range(120)


@pytest.fixture(scope="module")
def changes(spark):
    """Build changes for one cover per policy, in force from January. Odd policy IDs lapse in July."""
    rows = [(n, n, "IF", "2019-01-05") for n in POLICY_IDS]
    rows += [(1000 + n, n, "LA", "2019-07-05") for n in POLICY_IDS[1::2]]
    defaults = {"life": 1, "crtable": "A", "sumins": 5.0, "rider_flag": 0}
    return make_extract(
        spark, "coverages", "change_id policyid statcode datime", rows, **defaults
    )


def get_planned_task_counts(df):
    """Return the partition counts of shuffles that AQE cannot coalesce by compressed size."""
    return set(
        map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(df)))
    )


def test_panel_task_count_accounts_for_all_months(changes, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    assert 180 * 12 // 10 in get_planned_task_counts(
        persistency.build_policy_month_panel(changes, YEAR)
    )

    monkeypatch.undo()
    panel = persistency.build_policy_month_panel(changes.repartition(3), YEAR)
    in_force = [(ym, n) for ym in YEAR for n in POLICY_IDS if ym < 201907 or n % 2 == 0]
    assert collect_rows(panel) == {(*key, 1, 1, 0, 5.0): 1 for key in in_force}


def test_persistency_sorts_changes_in_bounded_tasks(spark, changes, monkeypatch):
    policies = make_extract(
        spark, "policies", "policyid", zip(POLICY_IDS), issue_date="2019-01-05"
    )
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1)
    assert 180 in get_planned_task_counts(
        persistency.compute_cohort_persistency(changes, policies, 202012)
    )

    monkeypatch.undo()
    cohorts = persistency.compute_cohort_persistency(
        changes.repartition(3), policies, 202012, (5, 6)
    )
    assert collect_rows(cohorts) == {
        (201901, 5, 120, 120, 1.0): 1,
        (201901, 6, 60, 120, 0.5): 1,
    }


def test_payment_history_task_count_accounts_for_exploded_bills(spark, monkeypatch):
    bills = make_extract(
        spark, "premium_payments", "policyid", zip(POLICY_IDS), due_date="2019-01-05"
    )
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    assert get_planned_task_counts(payments.build_payment_history(bills, YEAR)) == {
        120 * 12 // 10
    }
