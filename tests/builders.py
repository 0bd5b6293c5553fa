"""Test helpers for building small DataFrames and inspecting results."""

from collections import Counter
from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.sources.schemas import EXTRACT_SCHEMAS, TIMESTAMP


def table(spark, schema, rows):
    """Create a DataFrame from tuples. Timestamps may be ISO strings."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return _from_records(
        spark, schema, [dict(zip(schema.names, row, strict=True)) for row in rows]
    )


def make_extract(spark, name, columns="", rows=(), **constants):
    """Create an extract with the space-separated ``columns`` populated from ``rows``.

    Other columns take their value from ``constants``, or are null.
    """
    records = [constants | dict(zip(columns.split(), row, strict=True)) for row in rows]
    return _from_records(spark, EXTRACT_SCHEMAS[name], records)


def extracts(spark, **tables):
    """Create an ``Extracts`` stub containing only ``tables``."""
    return SimpleNamespace(spark=spark, table=tables.get, **tables)


def collect_rows(df, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def collect_as_dict(df, key, *value_columns):
    """Collect a dict mapping each unique key to its value, or to a tuple for multiple columns."""
    rows = df.select(key, *value_columns).collect()
    result = {
        row[0]: row[1] if len(value_columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(result) == len(rows), "the key is not unique"
    return result


def evaluate(spark, schema, rows, expression):
    """Evaluate a column expression on each row and return the values in order."""
    return [row[0] for row in table(spark, schema, rows).select(expression).collect()]


def get_physical_plan(df):
    """Return the physical plan as a string. After an action on ``df``, this is the final plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Count the rows written by the final shuffle stages. Call after an action on ``df``."""
    plan = df._jdf.queryExecution().executedPlan().executedPlan().plan()
    leaves = plan.collectLeaves()
    stages = (leaves.apply(i) for i in range(leaves.size()))
    shuffles = (
        stage.shuffle() for stage in stages if stage.nodeName() == "ShuffleQueryStage"
    )
    return sum(
        shuffle.metrics().apply("shuffleRecordsWritten").value() for shuffle in shuffles
    )


def _from_records(spark, schema, records):
    def get_field_value(record, field):
        value = record.get(field.name)
        is_timestamp_string = field.dataType == TIMESTAMP and isinstance(value, str)
        return datetime.fromisoformat(value) if is_timestamp_string else value

    assert all(set(record) <= set(schema.names) for record in records)
    column_values = {
        field.name: [get_field_value(record, field) for record in records]
        for field in schema
    }
    return spark.createDataFrame(
        pa.table(column_values, schema=to_arrow_schema(schema)), schema
    )
