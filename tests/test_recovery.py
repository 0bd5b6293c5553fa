"""Results are unchanged when all executor state is lost mid-job."""

from dataclasses import replace

import pytest

from riskframe.models.forest import RiskModel
from riskframe.plans.features import build_model_table
from riskframe.queries.catalog import all_queries
from riskframe.queries.parameters import RUN_DATE
from riskframe.sources.extracts import Extracts
from riskframe.underwriting.model import EARLY_CLAIM_MODEL
from tests.builders import collect_as_dict
from tests.comparison import assert_matches_sql
from tests.outages import losing_executors


@pytest.mark.parametrize(
    "name", ["global_rank", "product_risk_score", "linked_client_groups"]
)
def test_queries_recover_from_executor_loss(spark, rough_dir, name):
    query = all_queries()[name]
    with losing_executors(spark):
        assert_matches_sql(query.run(spark, rough_dir), query.sql, rough_dir)


def test_training_is_deterministic_under_executor_loss(
    spark, small_dir, shared_features
):
    df = build_model_table(Extracts(spark, small_dir), RUN_DATE)
    spec = replace(EARLY_CLAIM_MODEL, trees=20)
    with losing_executors(spark):
        recovered = RiskModel.fit(df, spec)
    baseline = RiskModel.fit(df, spec)
    scores = [
        collect_as_dict(model.score(df), "app_key", "risk_pct")
        for model in (recovered, baseline)
    ]
    assert scores[0] == scores[1]
