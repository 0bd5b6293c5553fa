"""Flags, code mappings and arithmetic with explicit null handling."""

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import chain
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return F.col(value) if isinstance(value, str) else value


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that missing numbers have a single representation."""
    return F.nanvl(value, F.lit(None).cast("double"))


def total(value: ColumnOrName) -> Column:
    """Sum over a group, treating nulls as 0. The result is never null."""
    return or_zero(F.sum(value))


def row_sum(columns: Iterable[ColumnOrName]) -> Column:
    """Sum across columns, treating nulls as 0."""
    return reduce(add, map(or_zero, columns))


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return or_zero(F.try_divide(numerator, denominator))


def map_codes(code: ColumnOrName, mapping: Mapping) -> Column:
    """Map codes to values; codes missing from ``mapping`` become null."""
    lookup_map = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.try_element_at(lookup_map, as_column(code))


def recode(code: ColumnOrName, mapping: Mapping) -> Column:
    """Map codes to other codes; codes missing from ``mapping`` are unchanged."""
    return F.coalesce(map_codes(code, mapping), code)


def collapse_placeholders(
    code: ColumnOrName, placeholders: Iterable[str], into: str
) -> Column:
    """Replace null and missing-value placeholder codes with the single category ``into``."""
    code = as_column(code)
    return F.when(~code.isin(*placeholders), code).otherwise(into)
