"""Spark session configuration and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from operator import call
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Static configuration that can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Applied unless already set by the cluster or caller. These affect performance, never results.
TUNING_DEFAULTS = {
    # Optimize skewed joins even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The extracts compress to a few bytes per row, so even small inputs warrant multiple tasks.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

# This many narrow rows use a few hundred megabytes in a sort or hash table.
ROWS_PER_TASK = 1_500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    spark = builder.appName("riskframe").getOrCreate()
    for key, value in TUNING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with ``settings`` overrides that are isolated from concurrent jobs."""
    clone = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - clone.conf.getAll.items():
        clone.conf.set(key, value)
    return clone


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses every core, with at most ``ROWS_PER_TASK`` rows per task.

    Spark sizes tasks by compressed input bytes, which is a poor estimate of memory usage when
    rows compress well or are replicated downstream.
    """
    return max(ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Results are returned in the order of ``steps``. Each step inherits the caller's job group and
    tags. If a step fails, pending steps are cancelled.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        return list(
            pool.map(call, [inheritable_thread_target(spark)(step) for step in steps])
        )
