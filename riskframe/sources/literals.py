"""Small DataFrames of job parameters, built in the JVM to avoid starting Python workers."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame of numbers and strings. ``rows`` may be empty."""
    records_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows]
    )
    parsed = F.from_json(F.lit(records_json), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
