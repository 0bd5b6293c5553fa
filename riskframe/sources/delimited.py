"""Delimited text with headers: lossless exports and typed reads of external extracts.

Exports are read back with one task per file, so the writer caps the number of rows per file.
An external extract may be a single very large file, so it is split across multiple tasks.
"""

from uuid import uuid4

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StructField, StructType

from riskframe.sources.extracts import replace_nans_with_null
from riskframe.sources.records import read_records
from riskframe.sources.schemas import EXAMS_SCHEMA, EXTRACT_SCHEMAS, TEXT, TIMESTAMP

TAB = "\t"
ROWS_PER_FILE = 2_000_000

# Null markers used by source systems.
MISSING_MARKERS = ("", "NA")

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?)?\z"

# Flat schemas for text extracts. The exams nested in lives arrive as a separate extract.
TEXT_SCHEMAS = {
    name: StructType(
        [field for field in columns if not isinstance(field.dataType, ArrayType)]
    )
    for name, columns in {**EXTRACT_SCHEMAS, "exams": EXAMS_SCHEMA}.items()
}


def delimited_writer(df: DataFrame, sep: str = TAB) -> DataFrameWriter:
    """Return a CSV writer that includes a header in every file.

    Whitespace is preserved. Nulls are written as empty fields, and empty strings are quoted.
    """
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = df.write.format("csv").option("maxRecordsPerFile", ROWS_PER_FILE)
    return writer.options(sep=sep, **_CSV_OPTIONS, **whitespace_options)


def delimited_reader(spark: SparkSession, sep: str = TAB) -> DataFrameReader:
    """Return a lossless reader for :func:`delimited_writer` output. Mismatched headers fail."""
    # Use a null marker that never occurs in the data, so only unquoted empty fields read as null.
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": uuid4().hex,
    }
    return spark.read.format("csv").options(
        sep=sep, multiLine=True, **_CSV_OPTIONS, **strict_options
    )


def write_delimited(
    df: DataFrame, path: str, sep: str = TAB, mode: str = "error"
) -> None:
    """Write ``df`` losslessly as delimited text. ``mode`` is the Spark save mode."""
    delimited_writer(df, sep).mode(mode).save(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, sep: str = TAB
) -> DataFrame:
    """Read files written by :func:`write_delimited`."""
    return delimited_reader(spark, sep).schema(schema).load(path)


def read_text_extract(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = TAB,
    by_position: bool = False,
    quoted: bool = True,
) -> DataFrame:
    """Read an external text extract and cast it to ``schema``.

    Headers are matched case-insensitively in any order, and extra columns are ignored. With
    ``by_position``, header names are ignored and the leading columns are used. Empty and ``NA``
    fields become null; other strings keep their whitespace. Missing columns and malformed values
    raise an error.

    Set ``quoted=False`` for sources that never quote fields, so a leading quote is read literally.
    """
    header, records_df = read_records(spark, path, sep, quoted)
    names = schema.names[: len(header)] if by_position else header
    raw_df = records_df.select(
        *(F.col("fields")[i].alias(name) for i, name in enumerate(names))
    )
    raw_df = lower_case_headers(raw_df)

    missing_cols = [name for name in schema.names if name not in raw_df.columns]
    if missing_cols:
        raise ValueError(f"{path} lacks the columns {missing_cols}")
    return replace_nans_with_null(raw_df.select(*map(_strict_cast, schema)))


def lower_case_headers(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*(name.lower() for name in df.columns))


def _strict_cast(field: StructField) -> Column:
    """Cast a string column to the field's type, failing on bad input regardless of ANSI mode."""
    raw = F.col(field.name)
    if field.dataType == TEXT:
        value = raw
    else:
        cleaned = raw
        if isinstance(field.dataType, IntegralType):
            # Tools without nullable integers export the id 3 as "3.0".
            cleaned = F.when(
                raw.endswith(".0"), F.left(raw, F.length(raw) - 2)
            ).otherwise(raw)
        elif field.dataType == TIMESTAMP:
            cleaned = F.when(raw.rlike(_TIMESTAMP_PATTERN), raw)
        error_prefix = (
            f"Malformed {field.dataType.simpleString()} in column {field.name}: "
        )
        cast_error = F.raise_error(F.concat(F.lit(error_prefix), raw))
        value = F.coalesce(cleaned.try_cast(field.dataType), cast_error)
    return F.when(~raw.isin(*MISSING_MARKERS), value).alias(field.name)
