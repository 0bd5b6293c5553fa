"""Test key-based filtering of rows with null or duplicate document ids."""

import re

from pyspark.sql import functions as F

from riskframe.llm.corpus import (
    select_keyed_texts,
    select_one_row_per_key,
    drop_rows_by_key,
)
from tests.builders import get_physical_plan
from tests.llm.samples import documents, sort_rows, make_edge_case_rows


def test_keys_do_not_collide_for_distinct_texts_with_null_ids(spark):
    # Use enough texts to cause several collisions in a 32-bit hash.
    docs_df = spark.range(400_000).select(
        F.lit(None).cast("long").alias("doc_id"),
        F.md5(F.col("id").cast("string")).alias("text"),
        F.col("id").alias("number"),
    )
    assert (
        select_one_row_per_key(docs_df, select_keyed_texts(docs_df)).count() == 400_000
    )
    assert (
        drop_rows_by_key(
            docs_df, select_keyed_texts(docs_df.where("number < 200000"))
        ).count()
        == 200_000
    )


def test_drops_duplicate_rows_before_shuffle(spark):
    docs_df = documents(spark, make_edge_case_rows())
    plan = get_physical_plan(
        select_one_row_per_key(docs_df, select_keyed_texts(docs_df))
    )
    assert re.search(
        r"Join.*Exchange.*WindowGroupLimit [^\n]* Partial", plan, re.DOTALL
    )


def test_key_filters_handle_edge_case_rows(spark):
    docs_df = documents(spark, make_edge_case_rows(), clashing=True)
    assert sort_rows(
        select_one_row_per_key(docs_df, select_keyed_texts(docs_df)).collect()
    ) == sort_rows(docs_df.distinct().collect())
    filtered_df = drop_rows_by_key(
        docs_df, select_keyed_texts(docs_df.where("text IS NULL OR doc_id = 5"))
    )
    expected = [
        row for row in make_edge_case_rows() if row[1] is not None and row[0] != 5
    ]
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
    assert filtered_df.columns == docs_df.columns
