"""Queries on policy persistency and lapses."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.lapse import persistency
from riskframe.lapse.model import predict_lapses
from riskframe.months import add_months
from riskframe.plans.lapse import LapseStore
from riskframe.plans.retention import run_retention
from riskframe.queries.coverage import coverage_snapshot_sql
from riskframe.queries.parameters import LAST_YEAR
from riskframe.sources.extracts import Extracts
from riskframe.sources.scratch import new_scratch_path


def policy_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's in-force covers, riders and sum insured at the last 12 month ends."""
    return persistency.build_policy_month_panel(
        Extracts(spark, data_dir).coverages, LAST_YEAR
    )


POLICY_MONTH_PANEL_SQL = """
SELECT strftime(cutoff - INTERVAL 1 MONTH, '%Y%m')::INT AS ym, policyid, count(*) AS covers,
    count(DISTINCT life) AS insured_lives, coalesce(sum(rider_flag), 0)::BIGINT AS riders,
    coalesce(sum(sumins), 0) AS sumins
FROM (
    SELECT * FROM coverages
    JOIN generate_series(DATE '2020-08-01', DATE '2021-07-01', INTERVAL 1 MONTH) ends(cutoff)
        ON datime < cutoff
    WHERE policyid IS NOT NULL AND life IS NOT NULL AND crtable IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cutoff, policyid, life, crtable ORDER BY datime DESC, change_id DESC) = 1
)
WHERE statcode = 'IF' GROUP BY ym, policyid
"""


def coverage_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly in-force cover counts with starts, reinstatements and exits."""
    return persistency.compute_cover_movements(Extracts(spark, data_dir).coverages)


COVERAGE_MOVEMENTS_SQL = """
WITH states AS (
    SELECT *, strftime(datime, '%Y%m')::INT AS since FROM coverages
    WHERE policyid IS NOT NULL AND life IS NOT NULL AND crtable IS NOT NULL AND datime IS NOT NULL
), month_ends AS (
    SELECT ym, policyid, life, crtable, statcode, statcode IS NOT DISTINCT FROM 'IF' AS in_force
    FROM states JOIN (SELECT DISTINCT since AS ym FROM states) ON since <= ym
    QUALIFY row_number() OVER (
        PARTITION BY ym, policyid, life, crtable ORDER BY datime DESC, change_id DESC) = 1
), compared AS (
    SELECT *, lag(in_force, 1, false) OVER cover AS was,
        count(*) FILTER (in_force) OVER cover AS months_in_force
    FROM month_ends WINDOW cover AS (PARTITION BY policyid, life, crtable ORDER BY ym)
)
SELECT ym, count(*) FILTER (was) AS opening,
    count(*) FILTER (in_force AND months_in_force = 1) AS started,
    count(*) FILTER (in_force AND NOT was AND months_in_force > 1) AS reinstated,
    count(*) FILTER (was AND statcode = 'LA') AS lapsed,
    count(*) FILTER (was AND statcode = 'SU') AS surrendered,
    count(*) FILTER (was AND statcode = 'CF') AS cancelled,
    count(*) FILTER (was AND NOT in_force) - lapsed - surrendered - cancelled AS other_exits,
    count(*) FILTER (in_force) AS closing
FROM compared GROUP BY ym
"""


def lapse_rate_by_rider_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute last year's policy lapse rate for each combination of rider types."""
    year = LAST_YEAR.period
    outcomes = persistency.compute_lapse_outcomes(
        Extracts(spark, data_dir).coverages, year.start, year.end
    )
    return persistency.lapse_rates_by_rider_mix(outcomes)


LAPSE_RATE_BY_RIDER_MIX_SQL = f"""
WITH held AS (
    SELECT policyid,
        max(if(rider_type = 'ADD', 1, 0)) AS has_accident,
        max(if(rider_type = 'CIR', 1, 0)) AS has_ci,
        max(if(rider_type IN ('HCR', 'HSR'), 1, 0)) AS has_health,
        max(if(rider_type = 'TLR', 1, 0)) AS has_term
    FROM ({coverage_snapshot_sql("2020-07-01")}) WHERE statcode = 'IF' GROUP BY policyid
), later AS ({coverage_snapshot_sql("2021-07-01")}),
lapses AS (
    SELECT policyid FROM later WHERE statcode = 'LA'
    EXCEPT SELECT policyid FROM later WHERE statcode = 'IF'
)
SELECT has_accident, has_ci, has_health, has_term, count(*) AS policy_count,
    count(lapses.policyid) AS lapsed, lapsed / policy_count AS lapse_rate
FROM held LEFT JOIN lapses USING (policyid)
GROUP BY has_accident, has_ci, has_health, has_term
"""


def persistency_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each issue-month cohort still in force after 13 and 25 months."""
    data = Extracts(spark, data_dir)
    return persistency.compute_cohort_persistency(
        data.coverages, data.policies, LAST_YEAR.end
    )


PERSISTENCY_BY_COHORT_SQL = """
WITH marks AS (
    SELECT *, date_trunc('month', issue_date) + to_months(duration + 1) AS cutoff
    FROM (SELECT policyid, issue_date, unnest([13, 25]) AS duration FROM policies)
), states AS (
    SELECT m.policyid, duration, statcode
    FROM marks m JOIN coverages c ON c.policyid = m.policyid AND datime < cutoff
    WHERE life IS NOT NULL AND crtable IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY m.policyid, duration, life, crtable ORDER BY datime DESC, change_id DESC) = 1
)
SELECT strftime(issue_date, '%Y%m')::INT AS issue_ym, duration, count(statcode) AS in_force,
    count(*) AS issued, in_force / issued AS persistency
FROM marks
LEFT JOIN (SELECT DISTINCT * FROM states WHERE statcode = 'IF') USING (policyid, duration)
WHERE cutoff <= '2021-07-01' GROUP BY issue_ym, duration
"""


def payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each policy's late and unpaid bills over a rolling year, as of each month end."""
    store = LapseStore(spark, new_scratch_path(spark, "lapse"))
    store.store_payments(Extracts(spark, data_dir).premium_payments, LAST_YEAR)
    return store.payments.read()


PAYMENT_HISTORY_SQL = """
SELECT strftime(month, '%Y%m')::INT AS ym, policyid, count(*) AS bills,
    count(*) FILTER (NOT paid) AS unpaid_bills, count(*) FILTER (delay > 0) AS late_bills,
    greatest(max(delay), 0)::INT AS max_days_late, coalesce(sum(amount_due), 0) AS billed,
    coalesce(sum(amount_paid) FILTER (paid), 0) AS collected
FROM (
    SELECT *, coalesce(paid_date::DATE <= last_day(month), false) AS paid,
        if(paid, paid_date::DATE, last_day(month)) - due_date::DATE AS delay
    FROM range(DATE '2020-07-01', DATE '2021-07-01', INTERVAL 1 MONTH) months(month)
    JOIN premium_payments ON date_diff('month', due_date, month) BETWEEN 0 AND 11
)
WHERE policyid IS NOT NULL GROUP BY month, policyid
"""


def lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each policy's lapse risk over the last year, as of the start of that year.

    ``lapsed`` holds the observed outcome, so the result also serves as an out-of-time test.
    """
    data = Extracts(spark, data_dir)
    return predict_lapses(
        data.coverages, data.policies, add_months(LAST_YEAR.start, -1)
    )


def payment_lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict lapse risk as in ``lapse_model``, with additional premium payment features."""
    data = Extracts(spark, data_dir)
    as_of_ym = add_months(LAST_YEAR.start, -1)
    return predict_lapses(
        data.coverages, data.policies, as_of_ym, data.premium_payments
    )


def lapse_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain, backtest and save the lapse model, score current policies and summarise the run."""
    output_dir = new_scratch_path(spark, "retention")
    return run_retention(Extracts(spark, data_dir), LAST_YEAR.end, output_dir).summary()
