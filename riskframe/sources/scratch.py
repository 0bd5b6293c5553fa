"""Intermediate tables stored in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage, and allows column pruning in
downstream reads.
"""

from functools import cache, partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import run_concurrently
from riskframe.sources.files import Location

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage, valid until the Spark application ends."""
    return f"{_get_app_scratch_dir(spark, get_shared_dir(spark))}/{label}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a DataFrame that reads it back."""
    return store(rows, new_scratch_path(rows.sparkSession, label))


def materialize_all(**tables: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent tables concurrently, using the keywords as labels."""
    spark = next(iter(tables.values())).sparkSession
    jobs = [partial(materialize, df, label) for label, df in tables.items()]
    return run_concurrently(spark, jobs)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return a DataFrame that reads it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a warehouse subdirectory.

    A warehouse on the local file system is only accepted when Spark runs in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    warehouse = Location(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if warehouse.is_local() and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    return (warehouse / "_scratch").path


@cache
def _get_app_scratch_dir(spark: SparkSession, parent: str) -> str:
    scratch_dir = Location(spark, parent) / f"riskframe-{uuid4().hex}"
    scratch_dir.make_temporary_folder()
    return scratch_dir.path
