"""Helpers for ``timestamp_ntz`` values and yyyyMM months, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.values import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
SECONDS_PER_AVERAGE_MONTH = 2_629_746
DAYS_PER_YEAR_OF_AGE = 365

_DATE_WITH_OPTIONAL_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def timestamp_or_null(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` string; otherwise return null."""
    text = as_column(text)
    return F.when(text.rlike(_DATE_WITH_OPTIONAL_TIME), text.try_cast("timestamp_ntz"))


def year_month(timestamp: ColumnOrName) -> Column:
    """Return the yyyyMM month of a date or timestamp."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def month_number(ym: ColumnOrName) -> Column:
    """Convert yyyyMM to months since January of year 0, so months can be added and subtracted."""
    ym = as_column(ym)
    return (F.floor(ym / 100) * 12 + F.pmod(ym, 100) - 1).cast("int")


def month_from_number(number: ColumnOrName) -> Column:
    """Convert a :func:`month_number` back to yyyyMM."""
    number = as_column(number)
    return (F.floor(number / 12) * 100 + F.pmod(number, 12) + 1).cast("int")


def shift_month(ym: ColumnOrName, months: int) -> Column:
    """Add ``months`` to the yyyyMM month ``ym``."""
    return month_from_number(month_number(ym) + months) if months else as_column(ym)


def month_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of the yyyyMM months from ``start`` to ``end``, inclusive."""
    return F.transform(
        F.sequence(month_number(start), month_number(end)), month_from_number
    )


def month_start(ym: ColumnOrName) -> Column:
    """Return the timestamp at the start of a yyyyMM month."""
    ym = as_column(ym)
    return F.make_date(F.floor(ym / 100), F.pmod(ym, 100), F.lit(1)).cast(
        "timestamp_ntz"
    )


def elapsed_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed time in average-length months, rounded up: 365 days give 12, 366 give 13."""
    return F.ceil(_elapsed_seconds(start, end) / SECONDS_PER_AVERAGE_MONTH)


def age_in_years(birth_date: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return age in completed 365-day years, which gains a day on calendar age per leap year."""
    days = F.floor(_elapsed_seconds(birth_date, as_of) / SECONDS_PER_DAY)
    return F.floor(days / DAYS_PER_YEAR_OF_AGE).cast("int")


def _elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")
