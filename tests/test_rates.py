import pytest

from riskframe import rates
from tests.builders import make_extract, collect_as_dict, collect_rows


def cubic(term):
    return 1 + 0.5 * term - 0.01 * term**2 + 0.0001 * term**3


def make_term_sheet(spark, rows):
    columns = "benefit_term factor_pow7 factor_others"
    return make_extract(spark, "product_sheets", columns, rows, sheet="term_factors")


def test_sheet_entries_take_max_value_of_complete_rows(spark):
    rows = [
        ("product_index", "WL1", "WLB0", 9.0),
        ("product_index", "WL1", "WLB1", None),
        ("product_index", "WL1", None, None),
        ("code_factors", None, None, 1.0),
        ("notes", "WL1", "X", 1.0),
    ]
    sheets = make_extract(
        spark, "product_sheets", "sheet code productcode factor_2", rows
    )
    expected_row = ("product_index", "WL1", "WLB1", None, None, None, None, 2)
    assert collect_rows(rates.union_sheet_entries(sheets)) == {expected_row: 1}


def test_curve_extrapolates_exact_cubic_without_filling_gaps(spark):
    terms = [term for term in range(1, 48) if term != 41]
    curve = rates.build_term_factor_curve(
        make_term_sheet(spark, [(t, cubic(t), 2.0 * t) for t in terms])
    )
    actual = collect_as_dict(
        curve, "benefit_term", "factor_pow7", "factor_others", "predicted"
    )
    assert sorted(actual) == [*terms, *range(48, 78)]
    assert actual[50] == pytest.approx((13.5, 100, 1))
    assert actual[47] == (cubic(47), 94, 0)


def test_listed_terms_take_precedence_over_predictions(spark):
    rows = [(1, 9.0, 9.0), (2, 9.0, 9.0), (3, 9.0, 9.0), (50, 1.0, 4.0), (50, 2.0, 3.0)]
    curve = rates.build_term_factor_curve(make_term_sheet(spark, rows))
    assert collect_rows(curve.where("benefit_term = 50")) == {(50, 2.0, 4.0, 0): 1}


def test_curve_skips_extrapolation_with_too_few_terms(spark):
    assert (
        rates.build_term_factor_curve(
            make_term_sheet(spark, [(1, 1.0, 1.0), (2, 2.0, 2.0)])
        ).count()
        == 2
    )


def test_aliases_are_not_transitive_and_never_override_direct_factors(spark):
    alias_pairs = [("A", "B"), ("B", "C"), ("D", "E"), ("F", "E"), ("G", "D")]
    factors = {"A": 2.0, "D": 1.0, "F": 3.0, "G": 0.5}
    rows = [("product_index", code, product, None) for code, product in alias_pairs]
    rows += [("code_factors", code, None, factor) for code, factor in factors.items()]
    sheets = make_extract(
        spark, "product_sheets", "sheet code productcode factor_2", rows
    )
    expected = {code: (factor, 0) for code, factor in factors.items()} | {
        "B": (2, 1),
        "E": (3, 1),
    }
    aliased = rates.code_factors_with_aliases(sheets)
    assert collect_as_dict(aliased, "code", "factor_2", "is_alias") == expected
