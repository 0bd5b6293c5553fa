"""Streaming tables built from coverage changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.lapse.coverage import (
    COVER_KEY,
    COVER_STATE,
    COVER_VALUES,
    cover_states,
    latest_state_agg,
    monthly_changes,
)
from riskframe.lapse.riders import RIDER_COLUMNS, product_history
from riskframe.sources.upserts import MergeRule, combine
from riskframe.streaming.live import LiveTable, append_stream, merged


def live_monthly_changes(
    changes: DataFrame, folder: str, writers: int = 4
) -> LiveTable:
    """Append each change to the partition for its effective month, however late it arrives.

    Each month in a batch is written by ``writers`` tasks. Increase this for gigabyte-scale batches.
    """
    return append_stream(monthly_changes(changes), folder, "ym", writers)


def live_product_history(changes: DataFrame, folder: str) -> LiveTable:
    """Maintain monthly rider counts and sums insured per policy."""
    aggregates = dict.fromkeys((*RIDER_COLUMNS, "sumins", "rider_flag"), F.sum)
    merge_rule = combine(["ym", "policyid"], **aggregates)
    return merged(monthly_changes(changes), folder, product_history, merge_rule)


def live_covers(changes: DataFrame, folder: str) -> LiveTable:
    """Maintain the latest state and the ``changes`` count for each coverage."""
    states = cover_states(changes).withColumn("changes", F.lit(1))
    return merged(
        states,
        folder,
        _merge_coverage_states,
        MergeRule([*COVER_KEY], _merge_coverage_states),
    )


def _merge_coverage_states(states: DataFrame) -> DataFrame:
    return (
        states.groupBy(*COVER_KEY)
        .agg(
            latest_state_agg(*COVER_VALUES).alias("state"),
            F.sum("changes").alias("changes"),
        )
        .select(*COVER_KEY, "state.*", "changes")
        .select(*COVER_STATE.names, "changes")
    )
