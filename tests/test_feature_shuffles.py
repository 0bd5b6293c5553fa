"""Test that the model table's widest columns go through as few shuffles as possible."""

import re

from riskframe.queries.parameters import RUN_DATE
from riskframe.sources.extracts import Extracts
from riskframe.sources.scratch import materialize
from riskframe.underwriting import features
from tests.builders import get_physical_plan


def test_customer_details_are_joined_late_and_derived_columns_added_last(
    spark, tangled_dir, monkeypatch
):
    captured = {}

    def spy_materialize(df, label):
        captured[label] = df
        return materialize(df, label)

    monkeypatch.setattr(features, "materialize", spy_materialize)
    raw_df = features.raw_features(data=Extracts(spark, tangled_dir), as_of=RUN_DATE)
    assert {"app_key", "bmi"} <= set(raw_df.columns)
    assert not {"app_key", "bmi"} & {
        name for df in captured.values() for name in df.columns
    }
    reversed_join_keys = re.findall(
        r"Join \[(\w+)", get_physical_plan(captured["described"])
    )
    assert reversed_join_keys.index("customer_id") < reversed_join_keys.index(
        "proposal_num"
    )
