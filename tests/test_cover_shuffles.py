"""Test that each insured life's covers are shuffled only once when building product features."""

import re
from hashlib import sha256

from riskframe.rates import ExposureFactors, RateCard
from riskframe.underwriting import products
from tests.builders import make_extract, collect_as_dict, get_physical_plan, table


def test_covers_are_shuffled_only_by_life_id_and_deduplicated(spark):
    schema = (
        "basic_component_code string, basic_sum_assured double, basic_premium_term int"
    )
    basic_covers = [(1, 4, "B", 10, None), (2, 4, None, None, None)]
    lives = table(spark, f"la_info_id long, frequence int, {schema}", basic_covers)
    riders = [(1, "B", 10), (1, "B", 30), (1, "A", None), (1, "A", None), (9, "B", 1)]
    components = make_extract(
        spark, "components", "la_info_id component_code sum_assured", riders
    )
    by_term = table(
        spark, "benefit_term int, factor_pow7 int, factor_others int", [(10, 2, 3)]
    )
    by_code = table(spark, "code string, factor_2 double", [("B", 0.5)])
    factors = ExposureFactors(by_term.hint("broadcast"), by_code.hint("broadcast"))
    rates = RateCard(make_extract(spark, "product_sheets"))

    covers = products.build_life_covers(lives, components, rates, by_life=True)
    assert covers.count() == 3
    features_df = products.with_product_features(lives, covers, factors)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", get_physical_plan(features_df)
    )
    assert {re.sub(r"#\w+", "", keys) for keys in shuffle_keys} == {"la_info_id"}
    assert collect_as_dict(
        features_df, "la_info_id", "manually_uab", "basket_length", "basket_key"
    ) == {
        1: (20, 5, sha256(b"A,B,B").hexdigest()),
        2: (None, None, None),
    }
