"""One-hot encoding with a vocabulary that is fitted once and saved.

A vocabulary table can be any size. Encoding creates one column per category, so it collects the
full vocabulary to the driver and raises an error if it exceeds the caller's ``max_indicators``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.grouping import all_not_null
from riskframe.operators.ordering import with_positions
from riskframe.sources.literals import literal_table
from riskframe.sources.schemas import INT, LONG, TEXT, schema
from riskframe.sources.scratch import materialize

VOCABULARY = schema(
    column_name=TEXT, category=TEXT, slot=INT, indicator=TEXT, row_count=LONG
)

# Exceeding this limit usually means an id or free-text column was treated as categorical.
DEFAULT_MAX_INDICATORS = 10_000


class VocabularyEntry(NamedTuple):
    """One category of a column, with its indicator column name and row count."""

    column_name: str
    category: str
    slot: int
    indicator: str
    row_count: int


@dataclass(frozen=True)
class Vocabulary:
    """The categories of ``columns`` as strings, indexed in code point order: "1", "12", "2"."""

    columns: tuple[str, ...]
    entries: tuple[VocabularyEntry, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        max_indicators: int = DEFAULT_MAX_INDICATORS,
    ) -> "Vocabulary":
        """Fit the in-memory equivalent of :func:`build_vocabulary_table` in one pass over ``df``."""
        if not columns:
            return cls((), ())
        counts = sorted(
            _collect_categories(_count_categories(df, columns), max_indicators)
        )
        entries = (
            VocabularyEntry(name, category, slot, f"{name}_{slot}", count)
            for name, category_rows in groupby(counts, key=lambda row: row.column_name)
            for slot, (_, category, count) in enumerate(category_rows)
        )
        return cls(tuple(columns), tuple(entries))

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        columns: Sequence[str],
        max_indicators: int = DEFAULT_MAX_INDICATORS,
    ) -> "Vocabulary":
        """Load the saved vocabulary for ``columns``."""
        rows = _collect_categories(read_vocabulary(spark, path), max_indicators)
        return cls(tuple(columns), tuple(sorted(VocabularyEntry(*row) for row in rows)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the entries to a new Parquet table."""
        literal_table(spark, self.entries, VOCABULARY).write.parquet(path)

    @property
    def indicators(self) -> list[str]:
        """The names of all indicator columns, in order."""
        return [
            entry.indicator
            for column in self.columns
            for entry in self._entries_of(column)
        ]

    @property
    def sizes(self) -> tuple[int, ...]:
        """The number of categories in each column."""
        return tuple(len(self._entries_of(column)) for column in self.columns)

    def slots(self) -> list[Column]:
        """Return each column's category index, mapping null and unseen values to one past the last."""
        slots = []
        for column, size in zip(self.columns, self.sizes):
            categories = F.lit([entry.category for entry in self._entries_of(column)])
            position = F.array_position(
                categories.cast("array<string>"), F.col(column).cast("string")
            )
            slot = F.pmod(F.coalesce(position, F.lit(0)) - 1, size + 1)
            slots.append(slot.cast("int").alias(f"_{column}_slot"))
        return slots

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Add one 0/1 column per entry. Out-of-vocabulary values are encoded as all zeros."""
        indicators = {}
        for column in self.columns:
            string_value = F.col(column).cast("string")
            for entry in self._entries_of(column):
                indicators[entry.indicator] = string_value.eqNullSafe(
                    entry.category
                ).cast("int")
        return df.withColumns(indicators)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the categorical columns with their indicator columns."""
        return self.with_indicators(df).drop(*self.columns)

    def hot_indicators(self) -> dict[str, Column]:
        """Return ``<column>_hot`` expressions naming each encoded row's active indicator, or null."""
        active_indicators = {}
        for column in self.columns:
            names = [entry.indicator for entry in self._entries_of(column)]
            position = F.array_position(F.array(*names).cast("array<int>"), 1)
            name = F.concat(F.lit(f"{column}_"), (position - 1).cast("string"))
            active_indicators[f"{column}_hot"] = F.when(position > 0, name)
        return active_indicators

    def _entries_of(self, column: str) -> list[VocabularyEntry]:
        return [entry for entry in self.entries if entry.column_name == column]


def build_vocabulary_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index the categories of all ``columns`` in parallel, without dropping rare categories."""
    counts = materialize(_count_categories(df, columns), "categories")
    return (
        with_positions(counts, ["category"], by=["column_name"])
        .withColumn("slot", F.col("position").cast("int"))
        .withColumn("indicator", F.concat_ws("_", "column_name", "slot"))
        .select(*VOCABULARY.names)
    )


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved vocabulary as a DataFrame."""
    return spark.read.schema(VOCABULARY).parquet(path)


def _count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.select(*(F.col(name).cast("string") for name in columns))
        .unpivot([], list(columns), "column_name", "category")
        .where(all_not_null("category"))
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("row_count"))
    )


def _collect_categories(categories: DataFrame, max_indicators: int) -> list[Row]:
    rows = categories.take(max_indicators + 1)
    if len(rows) > max_indicators:
        raise ValueError(
            f"Raise max_indicators to encode more than {max_indicators} categories"
        )
    return rows
