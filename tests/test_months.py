from datetime import date

import pytest

from riskframe.months import MonthRange, Period, add_months, parse_month
from tests.builders import evaluate


@pytest.mark.parametrize(
    "value", [201900, 201913, 20191, 2019011, "2019-1", "", "001901", None]
)
def test_rejects_invalid_months(value):
    with pytest.raises(ValueError, match="yyyyMM"):
        parse_month(value)
    with pytest.raises(ValueError, match="yyyyMM"):
        MonthRange(201901, value)


def test_month_arithmetic_crosses_year_boundaries():
    assert list(MonthRange(201811, 201902)) == [201811, 201812, 201901, 201902]
    assert add_months(201901, -1) == 201812
    assert add_months(201912, 25) == 202201


def test_month_range_accepts_strings():
    assert MonthRange("201811", "201902") == MonthRange(201811, 201902)


def test_reversed_month_range_is_empty():
    assert list(MonthRange(201902, 201901)) == []


def test_month_range_includes_entire_end_month(spark):
    period = MonthRange(201901, 201902).period
    assert period == Period(date(2019, 1, 1), date(2019, 3, 1))
    timestamps = [
        "2018-12-31 23:59:59.999999",
        "2019-01-01",
        "2019-02-28 23:59:59",
        "2019-03-01",
    ]
    in_period = evaluate(
        spark, "t timestamp_ntz", zip(timestamps), period.contains("t")
    )
    assert in_period == [False, True, True, False]
