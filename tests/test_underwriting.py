"""Edge-case tests for the underwriting rules."""

from datetime import datetime, timedelta
from hashlib import sha256

import pytest

from riskframe.rates import ExposureFactors, RateCard
from riskframe.underwriting import (
    agents,
    applications,
    baskets,
    decisions,
    history,
    products,
)
from riskframe.underwriting.claims import (
    LABELS,
    label_claims,
    aggregate_labels_by_client,
)
from riskframe.underwriting.questionnaire import questionnaire_features
from tests.builders import make_extract, extracts, collect_as_dict, collect_rows, table

DAYS = "Alcohol.ConsumptionDaysPerWeek"
AMOUNT = "Alcohol.ConsumptionAmount"


def test_application_spine_uses_latest_saved_proposal_version(spark):
    saved_at = "2019-01-01"
    versions = [
        (1, 7, saved_at),
        (2, 7, saved_at),
        (3, 7, None),
        (4, 8, saved_at),
        (5, 8, saved_at),
    ]
    lives = [
        (10, 1, 1),
        (11, 1, 2),
        (20, 2, 1),
        (21, 2, 1),
        (22, 2, None),
        (30, 3, 1),
        (40, 4, 1),
    ]
    data = extracts(
        spark,
        proposals=make_extract(
            spark, "proposals", "proposal_id proposal_num updated_date", versions
        ),
        lives=make_extract(spark, "lives", "la_info_id proposal_id life_seq", lives),
        customer_records=make_extract(spark, "customer_records"),
    )
    spine = applications.build_application_spine(data)
    assert collect_rows(spine, "app_key", "la_info_id", "is_po") == {
        ("0000000071", 21, None): 1
    }


def test_owner_flag_propagates_to_all_client_records(spark):
    clients = [(1, 7), (2, 7), (3, 8), (4, None)]
    records = make_extract(
        spark, "customer_records", "customer_id client_code", clients
    )
    proposals = make_extract(spark, "proposals", "po_id", [(2,), (2,), (4,), (None,)])
    result_df = applications.with_owner_flag(records, proposals, records)
    assert collect_as_dict(result_df, "customer_id", "is_po") == {
        1: 1,
        2: 1,
        3: 0,
        4: 0,
    }


def test_drops_applications_with_placeholder_birth_dates(spark):
    applicants = [
        ("1980-01-01", 200.0),
        ("1900-01-01", 0.0),
        ("1899-12-31", 170.0),
        (None, 170.0),
    ]
    rows = [(dob, height, 80.0, "2019-12-25") for dob, height in applicants]
    schema = "dob string, height double, weight double, proposal_date timestamp_ntz"
    result_df = applications.with_age_and_bmi(table(spark, schema, rows))
    assert collect_as_dict(result_df, "attended_age", "bmi") == {40: 20.0, 120: None}


CLAIM_CASES = [
    # days after issue, reported months, claim type -> months, claim12, claim24, category, labels 1-4
    ((-31, None, "MED"), (-1, 0, 0, "medci", 0, 0, 0, 0)),
    ((-30, None, "MED"), (0, 1, 1, "medci", 1, 1, 0, 1)),
    ((365, None, "CIL"), (12, 1, 1, "medci", 1, 1, 0, 1)),
    ((366, None, "CIL TPD"), (13, 0, 1, "medci", 1, 0, 0, 1)),
    ((730, None, "DTH "), (24, 0, 1, "life", 0, 0, 1, 0)),
    ((730, None, "DTH"), (24, 0, 1, "life", 0, 0, 0, 1)),
    ((731, None, "MED"), (25, 0, 0, "medci", 0, 0, 0, 0)),
    ((731, 3.5, "med"), (3.5, 1, 1, "life", 0, 0, 0, 1)),
    ((10, None, None), (1, 1, 1, "medci", 0, 0, 0, 1)),
]


def test_label_claims_derives_elapsed_months_and_labels(spark):
    issue_date = datetime(2018, 1, 1)
    rows = [
        (i, issue_date + timedelta(days), *rest)
        for i, ((days, *rest), _) in enumerate(CLAIM_CASES)
    ]
    claims = make_extract(
        spark, "claims", "la_num eventdate month_diff claimtype", rows, polno=1
    )
    policies = make_extract(spark, "policies", "policyid issue_date", [(1, issue_date)])
    columns = ("month_diff", "claim12", "claim24", "ds_claimtype", *LABELS)
    actual = collect_as_dict(label_claims(claims, policies), "la_num", *columns)
    assert actual == {i: expected for i, (_, expected) in enumerate(CLAIM_CASES)}


def test_client_labels_aggregate_claims_with_known_keys_and_timing(spark):
    rows = [(1, 9, 13.0, "MED"), (1, 8, 2.0, "DTH "), (2, 9, 30.0, "MED")]
    rows += [(3, 9, None, "MED"), (4, None, 1.0, "MED"), (None, 9, 1.0, "MED")]
    columns = "la_num polno month_diff claimtype"
    claims = make_extract(spark, "claims", columns, rows, eventdate="2019-01-01")
    labels = aggregate_labels_by_client(
        label_claims(claims, make_extract(spark, "policies"))
    )
    actual = collect_as_dict(labels, "client_code", *LABELS, "label12")
    assert actual == {1: (1, 1, 1, 1, 0), 2: (0, 0, 0, 0, 0)}


def answered(spark, columns, rows, *features):
    answers = make_extract(
        spark, "answers", f"client_id {columns}", rows, proposal_number=1
    )
    return collect_as_dict(questionnaire_features(answers), "life_seq", *features)


def test_alcohol_consumption_requires_both_latest_answers_to_be_valid(spark):
    answers_by_life = {
        1: ("3", "3-4"),
        2: (" 2.0", ">10"),
        3: ("2", "3-4 "),
        4: ("3", "1-2"),
    }
    rows = [
        (life, DAYS, days, "2019-01-01") for life, (days, _) in answers_by_life.items()
    ]
    rows += [
        (life, AMOUNT, band, "2019-01-01")
        for life, (_, band) in answers_by_life.items()
    ]
    rows += [(4, DAYS, "few", "2019-01-02"), (5, AMOUNT, "1-2", "2019-01-01")]
    columns = "question_locator answer created_date"
    actual = answered(spark, columns, rows, "daily_alcohol_consumption")
    assert actual == {1: 10.5, 2: 40.0, 3: None, 4: None, 5: None}


def test_cigarette_count_requires_tobacco_use_question(spark):
    rows = [
        (1, "Tobacco.TobaccoUse", "Yes", "true"),
        (1, "Tobacco.CigarettesPerDay", None, "12"),
        (1, "Partner.CigarettesPerDay", None, "40"),
        (2, "Tobacco.CigarettesPerDay", None, "12"),
        (3, "Tobacco.TobaccoUse", None, None),
        (3, "Tobacco.CigarettesPerDay", None, "5"),
    ]
    columns = "question_locator question_code answer"
    actual = answered(spark, columns, rows, "l12m_smoked", "avg_daily_cig")
    assert actual == {1: ("Yes", 12), 2: (None, None), 3: (None, 5)}


def test_impairment_count_is_zero_when_second_question_group_is_present(spark):
    rows = [
        (1, "x.type", "a"),
        (1, "x.type", "a"),
        (1, "subtype", ""),
        (1, "x.type", None),
    ]
    rows += [(2, "x.type", "a"), (2, "ImpairmentsGroup2.q", None)]
    rows += [
        (3, "typeOfForm", "a"),
        (3, "BloodType", "a"),
        (3, "\ntype", "a"),
        (3, None, "a"),
    ]
    actual = answered(spark, "question_locator answer", rows, "impairments_count")
    assert actual == {1: 3, 2: 0, 3: 0}


def test_total_sum_assured_includes_basic_component_for_main_life_only(spark):
    lives = [(1, 1, 9), (2, 2, 9), (3, 3, 9), (4, 1, 404), (5, 2, 404), (6, 2, None)]
    amounts = [
        (9, None, 1000.0),
        (11, 1, 100.0),
        (12, 1, 50.0),
        (13, 2, 30.0),
        (14, 2, None),
    ]
    components = make_extract(
        spark, "components", "component_id la_info_id sum_assured", amounts
    )
    totals = (
        table(spark, "la_info_id long, life_seq int, basic_component_id long", lives)
        .transform(products.with_basic_component, components)
        .transform(products.with_total_sum_assured, components)
    )
    assert collect_as_dict(totals, "la_info_id", "total_sa") == {
        1: 1150,
        2: 30,
        3: 0,
        4: None,
        5: 0,
        6: None,
    }


def test_covers_are_deduplicated_before_product_code_mapping(spark):
    component_rows = [(9, None, "EN1"), (11, 1, "EN2"), (12, 1, "EN2"), (13, 1, None)]
    components = make_extract(
        spark, "components", "component_id la_info_id component_code", component_rows
    )
    code_mappings = [("EN1", "ENB1"), ("EN2", "ENB1"), ("ENB1", "again")]
    sheets = make_extract(
        spark,
        "product_sheets",
        "code productcode",
        code_mappings,
        sheet="product_index",
    )
    lives = table(
        spark, "la_info_id long, basic_component_id long", [(1, 9), (2, 9), (3, None)]
    )
    enriched_lives = products.with_basic_component(lives, components)
    covers = products.build_life_covers(enriched_lives, components, RateCard(sheets))
    result_df = baskets.with_basket(lives, covers)
    assert collect_as_dict(result_df, "la_info_id", "basket") == {
        1: "ENB1,ENB1",
        2: "ENB1",
        3: None,
    }


@pytest.mark.parametrize(
    "step", [products.with_weighted_exposure, products.with_product_features]
)
def test_exposure_weights_waivers_by_term_and_payment_frequency(spark, step):
    factors = ExposureFactors(
        table(
            spark,
            "benefit_term int, factor_pow7 double, factor_others double",
            [(10, 2, 3)],
        ),
        table(spark, "code string, factor_2 double", [("TLR1", 0.5), ("DSR1", 99)]),
    )
    amounts = {"OPW7": 100.0, "DSR1": 100.0, "TLR1": 1000.0, "ZZZ": 7.0}
    rows = [
        (life, code, amount, 10, None)
        for life in (1, 2)
        for code, amount in amounts.items()
    ]
    schema = (
        "la_info_id long, component_code string, sum_assured double, premium_term int"
    )
    covers = table(
        spark, f"{schema}, pmkt_component_type string", [*rows, (3, "DSR1", 5, 9, None)]
    )
    lives = table(
        spark, "la_info_id long, frequence int", [(1, 4), (2, None), (3, 1), (4, 1)]
    )
    exposure = collect_as_dict(
        step(lives, covers, factors), "la_info_id", "manually_uab"
    )
    assert exposure == {1: 2500, 2: 500, 3: 0, 4: None}


def test_health_cover_matching_is_case_sensitive(spark):
    rows = [
        (1, "Savings"),
        (1, "Early CI"),
        (1, "Savings"),
        (2, "health club"),
        (3, None),
    ]
    covers = table(spark, "la_info_id long, pmkt_component_type string", rows)
    result_df = products.with_marketing_types(
        table(spark, "la_info_id long", zip([1, 2, 3])), covers
    )
    assert collect_as_dict(
        result_df, "la_info_id", "pmkt_component_type", "ds_ps_ismedci"
    ) == {
        1: ("Early CI,Savings", 1),
        2: ("health club", 0),
        3: (None, None),
    }


def test_large_basket_is_not_truncated_and_has_hashed_key(spark):
    covers = spark.range(100_000).selectExpr(
        "1 AS lifcnum", "if(id < 2, 'A ', 'A') AS crtable"
    )
    basket = baskets.build_client_baskets(covers).first()
    assert basket.basket == ",".join(["A"] * 99_998 + ["A "] * 2)
    assert (basket.cover_count, basket.basket_length) == (100_000, len(basket.basket))
    assert basket.basket_key == sha256(basket.basket.encode()).hexdigest()


def test_basket_keys_match_if_and_only_if_baskets_match(spark):
    code_lists = [["A", "B"], ["A,B"], ["", ""], [","]]
    for repeats in (1000, 1001, 1002):
        code_lists += [["A"] * repeats, ["A"] * (repeats - 2) + ["A,A"]]
    rows = [(client, code) for client, codes in enumerate(code_lists) for code in codes]
    basket_rows = baskets.build_client_baskets(
        table(spark, "lifcnum long, crtable string", rows)
    ).collect()
    assert len({row.basket_key for row in basket_rows}) == 5
    for left in basket_rows:
        for right in basket_rows:
            assert (left.basket_key == right.basket_key) == (
                left.basket == right.basket
            )


def test_basket_longer_than_any_application_basket_is_not_materialized(spark):
    counts = [(1, "A", 2), (2, "EMPLOYER", 2**31 - 1)]
    holdings = table(
        spark, "client_code long, component_code string, covers long", counts
    )
    holdings = holdings.groupBy("client_code").agg(*baskets.basket_agg_exprs())
    claims = holdings.selectExpr(
        "basket_length", "basket_counts", "201812 AS ym", "1L AS early_claims"
    )
    apps_df = holdings.where("client_code = 1").selectExpr(
        "basket_length", "basket_key", "201901 AS ym"
    )
    assert collect_rows(
        history.with_product_risk(apps_df, claims), "productline_risk_score"
    ) == {(1,): 1}


def test_client_occupations_require_digit_only_client_numbers(spark):
    rows = [
        ("00000007", "A"),
        ("7", "B"),
        ("7", None),
        (" 8", "C"),
        ("9.0", "D"),
        ("9" * 24, "E"),
    ]
    occupations = make_extract(
        spark, "client_occupations", "clntnum cleaned_occpcode", rows
    )
    assert collect_rows(history.client_occupations(occupations)) == {(7, "B"): 1}


def test_lagged_agent_features_use_prior_months_only(spark):
    sales = [(1, "2018-12-31", 5.0), (2, "2018-12-31", 6.0), (3, "2019-01-01", 7.0)]
    columns = "policyid issue_date agsale_pol_bad"
    policies = make_extract(spark, "policies", columns, sales, agentid_agsale=1)
    counts = [(201810, 1, 1), (201812, 1, 2), (201901, 1, 4)]
    claims = table(spark, "ym int, agent_code long, claims long", counts)
    apps_df = table(
        spark, "ym int, agent_code long", [(201901, 1), (201903, 1), (None, 1)]
    )
    result_df = agents.with_lagged_agent_features(apps_df, claims, policies)
    assert collect_as_dict(
        result_df, "ym", "prev_pol_bad", "prev_month_claims", "prior_claims"
    ) == {
        201901: (6.0, 2, 3),
        201903: (None, 0, 7),
        None: (None, 0, 0),
    }


def test_medical_exam_flag_is_set_by_any_exam_not_marked_inactive(spark):
    inactive, active, unknown = (
        {"status": status} for status in ("Inactive", "Active", None)
    )
    exams = [None, [], [inactive], [inactive, active], [unknown], [None]]
    lives = make_extract(spark, "lives", "la_info_id exams", enumerate(exams))
    actual = collect_as_dict(
        decisions.with_review_flags(lives), "la_info_id", "me_requested"
    )
    assert actual == dict(enumerate([0, 0, 0, 1, 1, 1]))


def test_legacy_outcome_concatenates_latest_decision_per_code(spark):
    runs = [("1A", "Decline", "2018-01-01"), ("1A", " Standard", "2018-01-02")]
    runs += [("1B", "Refer\t", "2018-01-03"), ("2A", "Standard", "2018-01-03")]
    client_nums = {
        "client_num1": "77",
        "client_num2": " ",
        "client_num3": "78",
        "client_num4": " ",
    }
    columns = "decision_code decision_data underwriten_date"
    legacy_decisions = make_extract(
        spark, "legacy_decisions", columns, runs, proposal_num=5, **client_nums
    )
    assert collect_rows(decisions.get_legacy_outcomes(legacy_decisions)) == {
        (5, 1, datetime(2018, 1, day), "00000077", "Standard,Refer", 1, 1, 0): 1
        for day in (2, 3)
    }


def test_empty_string_code_is_not_treated_as_missing(spark):
    rows = [
        (1, "No supporting code", None),
        (2, "No supporting code", ""),
        (3, None, None),
    ]
    columns = "client_id supporting_code me_code"
    runs = make_extract(spark, "engine_outcomes", columns, rows, proposal_number=1)
    assert collect_as_dict(decisions.get_engine_runs(runs), "life_seq", "no_code") == {
        1: 1,
        2: 0,
        3: 0,
    }
