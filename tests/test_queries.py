"""Compare each query with its reference SQL, if it has any, on regular and synthetic data."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from riskframe.queries.catalog import all_queries
from tests.builders import get_physical_plan
from tests.comparison import assert_matches_sql

UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")

QUERIES = {name: query for name, query in all_queries().items() if query.sql}


def assert_scalable(df):
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan], plan


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, rough_dir, tangled_dir, shared_features):
    """Run the selected comparisons concurrently, as a single one would leave most cores idle.

    Also check the physical plan of every intermediate table that a query writes.
    """
    data_dirs = {"regular": small_dir, "rough": rough_dir, "tangled": tangled_dir}
    dataframe_class = type(spark.range(0))
    original_write = dataframe_class.write.fget

    def write_with_plan_check(df):
        assert_scalable(df)
        return original_write(df)

    def run_comparison(name, dataset):
        result = QUERIES[name].run(spark, data_dirs[dataset])
        assert_scalable(result)
        assert_matches_sql(result, QUERIES[name].sql, data_dirs[dataset])

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(dataframe_class, "write", property(write_with_plan_check))
        cases = [
            (item.callspec.params["name"], item.callspec.params["data"])
            for item in selected
        ]
        yield {case: pool.submit(run_comparison, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["regular", "rough", "tangled"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()


def test_queries_with_reference_sql_are_discovered():
    assert {"clean_features", "lapse_feature_run", "global_rank"} <= set(QUERIES)


def test_documentation_lists_every_query():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in all_queries() if f"| `{name}` |" not in docs] == []
