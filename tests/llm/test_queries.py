"""Test the built-in report queries on the supplied datasets."""

import duckdb
import pytest
from pyspark.sql import functions as F

from riskframe.llm import queries
from tests.llm.samples import sort_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_verdicts, queries.QUALITY_MEASURES_SQL),
        (queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL),
    ],
    ids=["quality_verdicts", "substring_dedup"],
)
def test_query_matches_reference_sql(spark, small_dir, query, sql):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
        expected = connection.sql(sql)
        actual = query(spark, small_dir).select(expected.columns).collect()
        assert sort_rows(actual) == sort_rows(expected.fetchall())


def test_quality_verdicts_agree_with_held_out_labels(spark, small_dir):
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    quality_df = queries.quality_verdicts(spark, small_dir).where("NOT base_failed")
    by_label = quality_df.join(labels_df, "doc_id").groupBy("quality")
    pass_rates = dict(by_label.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert pass_rates[0] < 0.05 and pass_rates[1] > 0.99


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.personal_data, "documents"),
        (queries.token_counts, "documents"),
        (queries.benchmark_contamination, "documents"),
        (queries.simhash_groups, "documents"),
        (queries.suffix_dedup, "documents"),
        (queries.url_verdicts, "pages"),
    ],
)
def test_query_returns_one_row_per_input_row(spark, tiny_dir, query, table):
    input_ids = [
        row[0] for row in spark.read.parquet(f"{tiny_dir}/{table}.parquet").collect()
    ]
    assert sorted(row[0] for row in query(spark, tiny_dir).collect()) == sorted(
        input_ids
    )
