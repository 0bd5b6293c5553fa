"""Helpers for computing corpus row keys and filtering documents by key."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators.joins import lookup

# Identifies a document even when ids are null or duplicated. Identical rows share a key.
ROW_KEY = ["doc_rank", "text_hash"]
ROW_KEY_TYPE = "doc_rank long, text_hash long"

NULL_ID_RANK = 2**63 - 1

# Word delimiters: space, and the ASCII range from tab to carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, treating null as empty and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def split_words(column: str) -> Column:
    """Split a column on whitespace. Literal replacements are several times faster than a regex."""
    normalised = F.col(column)
    for delimiter in WHITESPACE.replace(" ", ""):
        normalised = F.replace(normalised, F.lit(delimiter), F.lit(" "))
    return F.array_remove(F.split(normalised, " "), "")


def row_key() -> list[Column]:
    """Build the ``ROW_KEY`` columns: ``doc_id`` with nulls last, and a 64-bit hash of ``text``."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_RANK))
    return [rank.alias("doc_rank"), F.xxhash64("text").alias("text_hash")]


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select each document's ``ROW_KEY``, ``doc_id``, non-null ``text`` and any extra columns."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(*row_key(), doc_id, text_or_empty().alias("text"), *extra_cols)


def drop_rows_by_key(
    docs: DataFrame, rejected: DataFrame, **extra_keys: Column
) -> DataFrame:
    """Drop the ``docs`` whose ``ROW_KEY`` appears in ``rejected``, preserving all columns.

    If rejection depends on more than the text, ``extra_keys`` adds join keys. Each maps a column
    name in ``rejected`` to an expression over ``docs``.
    """
    join_keys = [*ROW_KEY, *extra_keys]
    rejected_keys = rejected.select(join_keys).distinct()
    return lookup(
        _nest_with_row_key(docs, **extra_keys), rejected_keys, join_keys, "left_anti"
    ).select("row.*")


def select_one_row_per_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all columns, for each ``ROW_KEY`` in ``selected_keys``.

    Each task deduplicates locally before the shuffle, so duplicate rows cannot skew a partition.
    """
    row_number = F.row_number().over(Window.partitionBy(ROW_KEY).orderBy(ROW_KEY))
    deduplicated = (
        _nest_with_row_key(docs).withColumn("copy", row_number).where("copy = 1")
    )
    return deduplicated.join(selected_keys.select(ROW_KEY).distinct(), ROW_KEY).select(
        "row.*"
    )


def _nest_with_row_key(docs: DataFrame, **extra_keys: Column) -> DataFrame:
    """Add the key columns, nesting the input columns in a struct to avoid name collisions."""
    extra_key_cols = (column.alias(name) for name, column in extra_keys.items())
    return docs.select(*row_key(), *extra_key_cols, F.struct("*").alias("row"))
