"""A period's model table computes only the history relevant to its applications."""

from datetime import date

from riskframe.months import Period
from riskframe.queries.parameters import RUN_DATE
from riskframe.sources.extracts import Extracts
from riskframe.sources.scratch import materialize
from riskframe.underwriting import agents, features
from tests.builders import make_extract, collect_as_dict, table
from tests.comparison import assert_rows_equal

PERIOD = Period(date(2018, 1, 10), date(2019, 1, 20))


def test_period_prunes_later_claims_without_changing_results(
    spark, small_dir, monkeypatch
):
    data = Extracts(spark, small_dir)
    materialized = {}
    full_df = features.model_table(data, RUN_DATE, agent_lag_months=1)

    def materialize_spy(df, label):
        return materialized.setdefault(label, materialize(df, label))

    monkeypatch.setattr(features, "materialize", materialize_spy)
    period_df = features.model_table(data, RUN_DATE, PERIOD, agent_lag_months=1)
    for label in ("basket-claims", "job-claims"):
        assert materialized[label].groupBy().max("ym").first()[0] == 201901
    assert_rows_equal(
        period_df.collect(), full_df.where(PERIOD.contains("proposal_date")).collect()
    )


def test_agent_metrics_cover_lagged_months_of_period(spark):
    claim_rows = zip([201711, 201712, 201812, 201901], [5] * 4, [1, 2, 3, 4])
    claims = table(spark, "ym int, agent_code long, claims long", claim_rows)
    policy_rows = [(1, "2017-11-30", 7), (2, "2017-12-01", 8), (3, "2019-01-01", 9)]
    policies = make_extract(
        spark,
        "policies",
        "policyid issue_date agsale_pol_bad",
        policy_rows,
        agentid_agsale=5,
    )
    metrics = agents.compute_monthly_metrics(
        claims, policies, agents.is_month_relevant(PERIOD, lag_months=1)
    )
    assert collect_as_dict(metrics, "ym", "agsale_pol_bad", "agsale_risk_score") == {
        201712: (8, 2),
        201812: (None, 3),
    }
