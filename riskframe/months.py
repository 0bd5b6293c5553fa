"""Calendar months (as yyyyMM integers) and date ranges used as job parameters."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.dates import timestamp_ntz_literal


def parse_month(value: int | str) -> int:
    """Parse ``value`` as a yyyyMM integer, raising ``ValueError`` if it is not a valid month."""
    text = str(value)
    is_six_digits = (
        len(text) == 6 and text.isascii() and text.isdigit() and text[0] != "0"
    )
    if not (is_six_digits and 1 <= int(text[4:]) <= 12):
        raise ValueError(f"{value!r} is not a valid yyyyMM month")
    return int(text)


def add_months(ym: int, months: int) -> int:
    """Add ``months``, which may be negative, to the yyyyMM month ``ym``."""
    year, month = divmod(ym // 100 * 12 + ym % 100 - 1 + months, 12)
    return year * 100 + month + 1


def month_of(day: date) -> int:
    """Return the yyyyMM month containing ``day``."""
    return day.year * 100 + day.month


def first_day(ym: int) -> date:
    """Return the first day of the month ``ym``."""
    return date(ym // 100, ym % 100, 1)


@dataclass(frozen=True)
class Period:
    """The half-open interval ``[start, end)``, with both bounds at midnight."""

    start: date
    end: date

    def contains(self, column: str) -> Column:
        """Return a range predicate on a timestamp column that supports predicate pushdown."""
        return (F.col(column) >= timestamp_ntz_literal(self.start)) & (
            F.col(column) < timestamp_ntz_literal(self.end)
        )


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months, which is empty if ``start`` is after ``end``."""

    start: int
    end: int

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", parse_month(self.start))
        object.__setattr__(self, "end", parse_month(self.end))

    def __iter__(self) -> Iterator[int]:
        ym = self.start
        while ym <= self.end:
            yield ym
            ym = add_months(ym, 1)

    @property
    def period(self) -> Period:
        """The period covering all months in the range."""
        return Period(first_day(self.start), first_day(add_months(self.end, 1)))
