"""Run this package's Python code on executors that do not have it installed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from riskframe.llm.arrays import Batches
from riskframe.sources.shipping import ship_library


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``function`` to the Arrow batches of each partition."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(function, schema)
