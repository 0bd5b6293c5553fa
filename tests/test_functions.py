from datetime import datetime

from pyspark.sql import functions as F

from riskframe.functions import dates, text, values
from tests.builders import evaluate, collect_as_dict, table

TIMESTAMP_PAIR_SCHEMA = "a timestamp_ntz, b timestamp_ntz"


def assert_maps(spark, data_type, expression, expected):
    assert evaluate(spark, f"v {data_type}", zip(expected), expression) == list(
        expected.values()
    )


def test_zero_padding_never_truncates(spark):
    expected = {12: "000000012", 1234567890: "1234567890", None: None}
    assert_maps(spark, "long", text.zero_pad("v", 9), expected)


def test_application_key_appends_the_life_number(spark):
    keys = evaluate(
        spark, "p long, l int", [(2000928, 1), (5, 12)], text.application_key("p", "l")
    )
    assert keys == ["0020009281", "00000000512"]


def test_integer_parsing_is_strict(spark):
    valid = {"12": 12, " 5 ": 5, "3.0": 3, "-1": -1, "+7": 7, "999999999": 999999999}
    invalid = ["2.5", "3.00", "few", "", "1e3", "1 2", "\t5", "5\n", "1234567890", None]
    invalid.append("\N{ARABIC-INDIC DIGIT THREE}")
    assert_maps(
        spark, "string", text.parse_integer("v"), valid | dict.fromkeys(invalid)
    )


def test_is_digits_rejects_signs_whitespace_and_non_ascii_digits(spark):
    invalid = dict.fromkeys(["", " 1", "+1", "1.0", "C1", "1\n", "\u0663"], False)
    assert_maps(
        spark, "string", text.is_digits("v"), {"007": True, None: None, **invalid}
    )


def test_stripping_removes_ascii_whitespace_only(spark):
    expected = {" \t a b\r\n": "a b", "\u00a0a": "\u00a0a", " ": ""}
    assert_maps(spark, "string", text.strip_whitespace("v"), expected)


def test_parses_only_valid_dates_in_supported_formats(spark):
    valid = {
        "1980-02-29": datetime(1980, 2, 29),
        "2019-03-10 02:30:00": datetime(2019, 3, 10, 2, 30),
        "0198-04-11": datetime(198, 4, 11),
    }
    invalid = [
        "1985-02-30",
        "0000-01-01",
        "1980-1-1",
        "1980",
        " 1980-01-01",
        "1980-01-01 24:00:00",
    ]
    invalid += ["1980-01-01T10:00:00", "1980-01-01\n", "unknown", "", None]
    assert_maps(
        spark, "string", dates.timestamp_or_null("v"), valid | dict.fromkeys(invalid)
    )


def test_elapsed_months_uses_average_month_length_and_rounds_up(spark):
    cases = {
        "2018-12-01": -1,
        "2018-12-02": 0,
        "2019-01-31 10:29:06": 1,
        "2019-01-31 10:29:06.000001": 2,
        "2020-01-01": 12,
        "2020-01-02": 13,
        None: None,
    }
    pairs = [("2019-01-01", end) for end in cases]
    assert evaluate(
        spark, TIMESTAMP_PAIR_SCHEMA, pairs, dates.elapsed_months("a", "b")
    ) == list(cases.values())


def test_age_uses_whole_days_and_365_day_years(spark):
    ages = {
        ("1980-01-01", "2019-12-25"): 40,
        ("2001-01-01 12:00", "2002-01-01"): 0,
        ("2020-01-01", "2019-12-31"): -1,
        ("2018-03-11", "2019-03-11"): 1,
    }
    assert evaluate(
        spark, TIMESTAMP_PAIR_SCHEMA, ages, dates.age_in_years("a", "b")
    ) == list(ages.values())


def test_month_arithmetic(spark):
    assert_maps(spark, "int", dates.shift_month("v", 1), {201812: 201901, None: None})
    assert_maps(spark, "int", dates.shift_month("v", -13), {201901: 201712})
    assert_maps(spark, "int", dates.month_start("v"), {201903: datetime(2019, 3, 1)})
    to_january = dates.month_sequence("v", F.lit(201901))
    assert_maps(spark, "int", to_january, {201811: [201811, 201812, 201901]})


def test_map_codes_nulls_unknown_codes_and_recode_preserves_them(spark):
    assert_maps(
        spark,
        "string",
        values.map_codes("v", {"a": 1.5}),
        {"a": 1.5, "A": None, None: None},
    )
    assert_maps(
        spark,
        "string",
        values.recode("v", {"a": "b"}),
        {"a": "b", "A": "A", None: None},
    )


def test_placeholders_and_nulls_map_to_one_value(spark):
    collapsed = values.collapse_placeholders("v", ["", "U"], into="?")
    assert_maps(spark, "string", collapsed, {"": "?", "U": "?", None: "?", "u": "u"})


def test_flag_returns_zero_for_null_condition(spark):
    assert_maps(spark, "int", values.flag(F.col("v") > 0), {1: 1, 0: 0, None: 0})


def test_sums_ignore_nulls_and_share_handles_division_by_zero(spark):
    pairs = [(1, 2), (None, 2), (3, 0), (None, None)]
    assert evaluate(spark, "a int, b int", pairs, values.row_sum("ab")) == [3, 2, 3, 0]
    assert evaluate(spark, "a int, b int", pairs, values.share("a", "b")) == [
        0.5,
        0,
        0,
        0,
    ]
    amounts = table(spark, "k string, v double", [("a", None), ("b", 1.0), ("b", None)])
    totals = amounts.groupBy("k").agg(values.total("v").alias("v"))
    assert collect_as_dict(totals, "k", "v") == {"a": 0, "b": 1}
