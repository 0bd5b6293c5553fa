"""Physical plan properties that limit skew, shuffles and I/O at scale."""

import re

import pytest
from pyspark.sql import functions as F

from riskframe.operators.grouping import latest_per_key
from riskframe.operators.joins import (
    MAX_BROADCAST_ROWS,
    lookup,
    salted_join,
    with_match_flag,
    with_prior_totals,
)
from riskframe.operators.ordering import with_positions
from riskframe.queries import applications
from riskframe.rates import RateCard
from riskframe.sources.monthly import MonthlyTable
from riskframe.sources.scratch import materialize
from riskframe.underwriting.audits import with_early_claim_summary
from tests.builders import get_physical_plan

NUM_ROWS = 240_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which a third of the rows share the same key and month."""
    is_hot_key = F.col("id") % 3 == 0
    df = spark.range(NUM_ROWS, numPartitions=16).withColumns(
        {
            "k": F.when(is_hot_key, 0).otherwise(F.col("id")),
            "ym": F.when(is_hot_key, 201901)
            .otherwise(201801 + F.col("id") % 11)
            .cast("int"),
            "payload": F.xxhash64("id"),
        }
    )
    return materialize(df, "skewed")


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast and lower AQE thresholds so the hot key's partition counts as skewed."""
    configure(
        {
            "spark.sql.shuffle.partitions": "48",
            "spark.sql.files.minPartitionNum": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


def get_max_task_fraction(df):
    """Return the largest fraction of rows produced by a single task in the final stage."""
    per_file = materialize(df, "result").groupBy(F.input_file_name()).count().collect()
    row_counts = [row["count"] for row in per_file]
    assert sum(row_counts) == NUM_ROWS
    return max(row_counts) / NUM_ROWS


def test_lookup_splits_hot_key_unlike_plain_join(skewed, as_if_large):
    counts = skewed.groupBy("k").count()
    assert get_max_task_fraction(skewed.join(counts, "k", "left")) >= 1 / 3
    assert get_max_task_fraction(lookup(skewed, counts, "k")) < 0.1


def test_lookup_distributes_null_keys_without_aqe_skew_join(
    skewed, as_if_large, configure
):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    null_skewed_df = skewed.withColumn("k", F.nullif("k", F.lit(0)))
    assert (
        get_max_task_fraction(lookup(null_skewed_df, skewed.groupBy("k").count(), "k"))
        < 0.1
    )


def test_salted_join_splits_hot_key_and_matches_plain_join(
    skewed, as_if_large, configure
):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    min_ids = skewed.where("k % 5 < 4").groupBy("k").agg(F.min("id").alias("first"))
    salted = salted_join(skewed, min_ids, skewed.groupBy("k").count(), ["id"])
    assert get_max_task_fraction(salted) < 0.1
    assert salted.exceptAll(skewed.join(min_ids, "k", "left")).isEmpty()


def test_leakage_audit_splits_hot_client_key(skewed, as_if_large, configure):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    applicants = skewed.selectExpr(
        "id proposal_num", "1 life_seq", "k client_code", "k policy_num"
    )
    claims = skewed.selectExpr("k la_num", "k polno", "1 label1", "ym eventdate")
    assert get_max_task_fraction(with_early_claim_summary(applicants, claims)) < 0.1


def test_match_flags_split_hot_key(skewed, as_if_large):
    assert (
        get_max_task_fraction(with_match_flag(skewed, skewed.select("k"), "found"))
        < 0.1
    )


def test_prior_totals_split_hot_key(skewed, as_if_large):
    events = skewed.select("k", "ym", F.lit(1).alias("events"))
    assert get_max_task_fraction(with_prior_totals(skewed, events, "k")) < 0.1


def test_ranking_distributes_large_group_across_tasks(skewed, as_if_large):
    assert get_max_task_fraction(with_positions(skewed, ["k", "id"], by=["ym"])) < 0.15


def test_ranked_rows_are_shuffled_only_once(skewed):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        with_positions(skewed, ["k", "id"])
    )


def test_large_partition_is_written_by_multiple_tasks(
    spark, skewed, as_if_large, configure, tmp_path
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "512k"})
    MonthlyTable(spark, str(tmp_path), skewed.schema).replace(skewed, [201801, 201901])
    assert len(list(tmp_path.glob("ym=201901/*.parquet"))) > 1
    assert len(list(tmp_path.glob("ym=201801/*.parquet"))) == 1


@pytest.mark.parametrize("entries", [MAX_BROADCAST_ROWS, MAX_BROADCAST_ROWS + 1])
def test_rate_sheets_are_broadcast_only_within_row_limit(
    spark, skewed, as_if_large, entries
):
    sheets = spark.range(entries).selectExpr(
        "'product_index' sheet", "id code", "id productcode"
    )
    joined = lookup(
        skewed.withColumnRenamed("k", "code"), RateCard(sheets).product_index, "code"
    )
    assert ("Broadcast" in get_physical_plan(joined)) == (entries <= MAX_BROADCAST_ROWS)


def test_latest_per_key_applies_partial_limit_before_shuffle(skewed):
    _, before_shuffle = get_physical_plan(latest_per_key(skewed, ["k"], ["id"])).split(
        "Exchange"
    )
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


def test_feature_query_prunes_unused_columns(spark, tiny_dir):
    plan = get_physical_plan(applications.impairment_count(spark, tiny_dir))
    scans = {
        re.sub(r"#\w+", "", scan)
        for scan in re.findall(r"FileScan parquet \[(.*?)]", plan)
    }
    assert scans == {
        "proposal_id,proposal_num,updated_date",
        "proposal_id,life_seq",
        "proposal_number,client_id,question_locator,answer",
    }
