"""Test that shuffle-based operators return the same rows when executors are lost mid-job."""

import pytest

from riskframe.llm.simhash import near_duplicate_groups
from riskframe.llm.substring_dedup import remove_repeated_windows
from riskframe.llm.suffix_dedup import remove_earlier_strings
from tests.llm.samples import documents, sort_rows, generate_text
from tests.outages import losing_executors


@pytest.mark.parametrize(
    "operator", [remove_earlier_strings, remove_repeated_windows, near_duplicate_groups]
)
def test_operator_recovers_from_executor_loss(spark, operator):
    rows = [
        (i, f"{generate_text(i, 1)} {generate_text(-1 - i % 40, 200)}")
        for i in range(100, 300)
    ]
    docs_df = documents(spark, rows).repartition(5)
    with losing_executors(spark):
        recovered_rows = operator(docs_df).collect()
    assert sort_rows(recovered_rows) == sort_rows(operator(docs_df).collect())
