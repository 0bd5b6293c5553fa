"""End-to-end query tests on five sample applications, checked against hand-calculated results.

The data is synthetic. Client 100 applies in January and again in March, with client 200 as second
life. Client 100 has medical claims in December (duplicated), January and April. A third
proposal, also from March, has one life born in 1899 and one with a missing height (stored as 0).
"""

from datetime import datetime

import pytest

from riskframe.queries import (
    audits,
    claims,
    decisions,
    features,
    history,
    lapses,
    products,
)
from tests.builders import make_extract
from tests.comparison import assert_rows_equal

JANUARY = datetime(2019, 1, 10)
MARCH = datetime(2019, 3, 10)

SAMPLE_EXTRACTS = {
    "proposals": (
        "proposal_id proposal_num proposal_date updated_date po_id policy_num agent_code frequence "
        "basic_component_id total_premium ape",
        (1, 1, JANUARY, JANUARY, 1, 11, 7, 12, 1, 9, 108),
        (2, 1, JANUARY, JANUARY, 1, 11, 7, 12, 1, 10, 120),
        (3, 2, MARCH, MARCH, 2, 12, 7, 4, 2, 30, 120),
        (4, 3, MARCH, MARCH, 99, None, 8, None, 3, 5, 5),
        (5, 3, MARCH, None, None, None, 8, 1, 77, 5, 5),
    ),
    "lives": (
        "la_info_id proposal_id life_seq customer_id uw_decision exams",
        (10, 1, 1, 1, None, None),
        (20, 2, 1, 1, "CA", None),
        (21, 2, 1, 1, None, []),
        (30, 3, 1, 2, "PP", [{"status": "Active"}]),
        (31, 3, 2, 3, None, [{"status": "Inactive"}]),
        (32, 3, None, None, None, None),
        (40, 4, 1, 4, "pp", None),
        (41, 4, 2, 5, None, None),
        (50, 5, 1, 4, None, None),
        (60, 66, 1, 88, None, None),
    ),
    "customer_records": (
        "customer_id client_code dob height weight average_income gender married_status",
        (1, 100, "1980-01-01", 200, 80, 5000, "F", "M"),
        (2, 100, "1980-01-01", 200, 80, None, "F", "U"),
        (3, 200, "1990-06-15", 160, 64, float("nan"), "M", None),
        (4, 300, "1899-12-31", 170, 70, 1, "M", "S"),
        (5, 400, "1970-01-01", 0, 70, 1, "M", "S"),
    ),
    "components": (
        "component_id component_code sum_assured la_info_id premium_term",
        (1, "UL1", 1000, None, 10),
        (2, "UL1", 2000, None, 10),
        (3, "UL1", 500, None, 10),
        (4, "HCR1", 100, 21, 10),
        (5, "HCR1", 200, 30, 10),
        (6, "OPW7", 10, 31, 10),
        (7, "DSR1", 5, 31, 99),
        (8, "ZZZ", 7, 40, 10),
        (9, "ZZZ", None, 41, 10),
        (10, "HCR1", None, 40, 10),
        (11, "OPW7", 20, 41, 10),
        (12, "HCR1", 1, 999, 10),
        (13, "ULB1", 1234567889623.45, 41, 10),
    ),
    "product_sheets": (
        "sheet code productcode pmkt_component_type factor_2 benefit_term factor_pow7 "
        "factor_others",
        ("product_index", "UL1", "ULB1", None, None, None, None, None),
        ("marketing_types", "ULB1", None, "Savings", None, None, None, None),
        ("marketing_types", "HCR1", None, "Health", None, None, None, None),
        ("code_factors", "ULB1", None, None, 1, None, None, None),
        ("code_factors", "HCR1", None, None, 0.5, None, None, None),
        ("term_factors", None, None, None, None, 10, 2, 3),
    ),
    "policies": (
        "policyid issue_date agentid_agsale agsale_pol_bad xpressdcs",
        (10, "2018-10-01", 7, 0, "RAT"),
        (11, "2019-01-20", 7, 1, "RAT "),
        (12, "2019-03-25", 7, 2, None),
        (13, "2018-10-15", 8, 5, "RCI"),
    ),
    "claims": (
        "polno agentnumber la_num claimtype month_diff eventdate",
        (10, 7, 100, "MED ", 2.5, "2018-12-31"),
        (10, 7, 100, "MED ", 2.5, "2018-12-31"),
        (11, 7, 100, "CIL TPD", None, "2019-01-25"),
        (10, 7, 100, "MED ", 7, "2019-04-01"),
        (13, 8, 200, "DTH ", 4, "2019-02-01"),
        (55, 9, 400, "MED ", 0, "2019-02-02"),
        (13, 8, 300, "MED ", 25, "2020-11-01"),
    ),
    # The health rider (HCR1) is reassigned from client 500 to 100, the unknown one (ZZZ) from 100 to 500.
    "coverages": (
        "change_id policyid life crtable lifcnum statcode datime",
        (1, 10, 1, "ULB1", 100, "IF", "2018-10-01"),
        (2, 10, 1, "HCR1", 500, "IF", "2018-10-01"),
        (3, 10, 1, "HCR1", 100, "IF", "2018-11-01"),
        (4, 10, 1, "ZZZ", 100, "IF", "2018-10-01"),
        (5, 10, 1, "ZZZ", 500, "IF", "2018-11-01"),
        (6, 13, 1, "ULB1", 200, "IF", "2018-10-15"),
        (7, 13, 1, "ULB1", 200, "LA", "2019-12-01"),
    ),
    "client_occupations": (
        "clntnum cleaned_occpcode",
        *[
            ("00000100", "OFF"),
            ("200", "ART"),
            ("200", "DRV"),
            (" 300", "OFF"),
            ("400", "OFF"),
        ],
    ),
    "answers": (
        "proposal_number client_id question_locator question_code answer",
        (1, 1, "Tobacco.TobaccoUse", "Yes", None),
        (1, 1, "Tobacco.CigarettesPerDay", None, "5"),
        (1, 1, "Alcohol.ConsumptionDaysPerWeek", None, "2"),
        (1, 1, "Alcohol.ConsumptionAmount", None, "3-4"),
        (1, 1, "ImpairmentsGroup1[0].type", None, "asthma"),
        (2, 1, "Tobacco.TobaccoUse", "No", None),
        (2, 2, "Tobacco.TobaccoUse", "No", None),
    ),
    "legacy_decisions": (
        "proposal_num underwriten_date decision_code decision_data client_num1 client_num2",
        (1, "2019-01-11", "1A", "Standard", "100", " "),
        (2, "2019-03-11", "1A", "Standard", "100", "200"),
        (2, "2019-03-12", "1B", "Refer", "100", "200"),
        (2, "2019-03-12", "2A", "pending", "100", "200"),
    ),
    "engine_outcomes": (
        "proposal_number client_id created_date final_decision",
        (2, 1, "2019-03-11", "Refer"),
        (2, 1, "2019-03-10", "Accept"),
        (3, 1, "2019-03-10", "Decline"),
    ),
    "premium_payments": (
        "bill_id policyid due_date amount_due paid_date amount_paid",
        (1, 10, "2019-07-31 23:00", 99, None, None),
        (2, 10, "2019-08-01", 10, "2019-07-20", 10),
        (3, 10, "2020-07-21 23:00", 20, "2020-09-01 01:00", -5),
        (4, 11, "2021-06-30", None, None, 3),
        (5, None, "2021-01-01", 1, None, None),
    ),
}

EXPECTED = {
    features.clean_features: [
        (
            1,
            1,
            "0000000011",
            JANUARY,
            "xpress",
            1,
            12,
            1,
            "F",
            "M",
            201901,
            10,
            120,
            200,
            80,
        )
        + (5000, 1100, 7, 1, 5, 1, 39, 20, 1, 1, 1, 1050, 2, 2),
        (
            2,
            1,
            "0000000021",
            MARCH,
            "PP",
            1,
            4,
            1,
            "F",
            "unknown",
            201903,
            30,
            120,
            200,
            80,
        )
        + (0, 2200, 0, 0, 0, 0, 39, 20, 1, 2, 0, 2100, 3, 4),
        (
            2,
            2,
            "0000000022",
            MARCH,
            "xpress",
            0,
            4,
            0,
            "M",
            "unknown",
            201903,
            30,
            120,
            160,
            64,
        )
        + (0, 15, 0, 0, 0, 0, 28, 25, 0, 2, 0, 2080, 0, 0),
    ],
    history.product_risk_score: [
        (1, 1, 201901, "HCR1,ULB1", 2),
        (2, 1, 201903, "HCR1,ULB1", 3),
        (2, 2, 201903, "DSR1,OPW7,ULB1", 0),
        (3, 1, 201903, "HCR1,ULB1,ZZZ", 0),
        (3, 2, 201903, "OPW7,ULB1,ULB1,ZZZ", 0),
    ],
    history.occupation_risk_score: [
        (1, 1, 201901, "OFF", 2),
        (2, 1, 201903, "OFF", 4),
        (2, 2, 201903, "DRV", 0),
        (3, 1, 201903, None, None),
        (3, 2, 201903, "OFF", 4),
    ],
    history.client_prior_exposure: [
        (1, 1, 100, 201901, 0, 0, 0),
        (2, 1, 100, 201903, 1, 1100, 1050),
        (2, 2, 200, 201903, 0, 0, 0),
        (3, 1, 300, 201903, 0, 0, 0),
        (3, 2, 400, 201903, 0, 0, 0),
    ],
    decisions.labeled_applications: [
        (
            1,
            1,
            100,
            1,
            0,
            0,
            None,
            "Standard",
            1,
            0,
            0,
            "Health,Savings",
            1,
            1,
            1,
            0,
            1,
        ),
        (
            2,
            1,
            100,
            1,
            1,
            1,
            "Refer",
            "Standard,Refer",
            1,
            1,
            0,
            "Health,Savings",
            1,
            1,
            1,
            0,
            1,
        ),
        (2, 2, 200, 1, 0, 0, None, "pending", 0, 0, 0, "Savings", 0, 0, 0, 1, 0),
        (
            3,
            1,
            300,
            0,
            0,
            0,
            "Decline",
            None,
            None,
            None,
            None,
            "Health,Savings",
            1,
            0,
            0,
            0,
            0,
        ),
        (3, 2, 400, 1, 0, 0, None, None, None, None, None, "Savings", 0, 1, 1, 0, 1),
    ],
    decisions.decision_engine_agreement: [
        ("Standard", "none", 1, 1, 1),
        ("Refer", "Refer", 1, 1, 1),
        ("other", "none", 1, 0, 1),
        ("none", "Decline", 1, 0, 0.5),
        ("none", "none", 1, 1, 0.5),
    ],
    decisions.claim_rate_by_decision: [
        ("xpress", 0, 3, 0.6, 3, 2, 2 / 3),
        ("PP", 1, 1, 0.2, 1, 1, 1),
        ("pp", 0, 1, 0.2, 0, 0, 0),
    ],
    decisions.legacy_policy_flag: [
        (10, None, "RAT", 1),
        (11, None, "RAT ", 0),
        (12, None, None, 0),
        (13, None, "RCI", 1),
    ],
    claims.top_agents_by_early_claims: [(1, 7, 4, 1, 3, 4 / 3), (2, 9, 1, 1, 0, None)],
    claims.early_claim_emergence: [
        (
            cohort,
            month,
            size,
            int(month == first_claim),
            int(month >= first_claim),
            (month >= first_claim) / size,
        )
        for cohort, size, first_claim in (
            (201810, 2, 3),
            (201901, 1, 1),
            (201903, 1, 99),
        )
        for month in range(25)
    ],
    products.unrated_components: [
        ("DSR1", "no_term_factor", 1, 1, 5),
        ("ZZZ", "no_code_factor", 2, 2, 7),
        ("HCR1", "no_amount", 1, 1, 0),
        ("OPW7", "no_frequence", 1, 1, 20),
    ],
    audits.label_leakage_audit: [(201901, 1, 1, 1, 1, 0), (201903, 4, 2, 0, 2, 1)],
    audits.application_attrition: [
        *[
            (1, "no_proposal", 1),
            (2, "draft", 1),
            (3, "superseded", 1),
            (4, "no_life_seq", 1),
        ],
        *[(5, "repeated_life", 1), (6, "bad_birth_date", 1), (7, "missing_feature", 1)],
        (8, "kept", 3),
    ],
    audits.broken_link_audit: [
        ("lives.proposal_id", 10, 0, 1, 1),
        ("lives.customer_id", 10, 1, 1, 1),
        ("proposals.po_id", 5, 1, 1, 1),
        ("proposals.basic_component_id", 5, 0, 1, 1),
        ("components.la_info_id", 13, 3, 1, 1),
        ("answers.proposal_number", 7, 0, 0, 0),
        ("engine_outcomes.proposal_number", 3, 0, 0, 0),
        ("legacy_decisions.proposal_num", 4, 0, 0, 0),
        ("claims.polno", 7, 0, 1, 1),
        ("coverages.policyid", 7, 0, 0, 0),
    ],
    audits.repeated_row_audit: [
        ("answers", 7, 0, 1),
        ("claims", 7, 1, 2),
        ("client_occupations", 5, 0, 1),
        ("engine_outcomes", 3, 0, 1),
        ("legacy_decisions", 4, 0, 1),
    ],
    audits.tobacco_disclosure_conflicts: [(2, 1, 100, 201903, 201901)],
    lapses.persistency_by_cohort: [
        *[(201810, 13, 2, 2, 1), (201810, 25, 1, 2, 0.5)],
        *(
            (cohort, duration, 0, 1, 0)
            for cohort in (201901, 201903)
            for duration in (13, 25)
        ),
    ],
    lapses.payment_history: [
        (202007, 10, 2, 1, 1, 10, 30, 10),
        (202008, 10, 1, 1, 1, 41, 20, 0),
        *(
            (ym, 10, 1, 0, 1, 42, 20, -5)
            for ym in (*range(202009, 202013), *range(202101, 202107))
        ),
        (202106, 11, 1, 1, 0, 0, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("book")
    for name, (columns, *rows) in SAMPLE_EXTRACTS.items():
        make_extract(spark, name, columns, rows).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, book, query):
    assert_rows_equal(query(spark, book).collect(), EXPECTED[query])


def test_null_profile_counts_nulls_before_fill_or_drop(spark, book):
    fill_counts = {
        "uw_decision": 3,
        "married_status": 1,
        "average_income": 2,
        "l12m_smoked": 1,
    }
    fill_counts |= {"daily_alcohol_consumption": 3, "avg_daily_cig": 3, "label1": 0}
    fill_counts |= {"agsale_pol_bad": 1, "agsale_risk_score": 3}
    fill_counts |= {"productline_risk_score": 0, "job_historical_riskscore": 0}
    null_counts = fill_counts | {"frequence": 1, "bmi": 1}
    profile = audits.feature_null_profile(spark, book).collect()
    assert len(profile) == 29
    for name, *stats in profile:
        count = null_counts.get(name, 0)
        assert stats == [
            4,
            count,
            count / 4,
            "fill" if name in fill_counts else "drop",
        ], name


def test_exposure_is_not_rounded(spark, book):
    exposure = {
        row[:2]: row[2] for row in products.weighted_exposure(spark, book).collect()
    }
    assert exposure[3, 2] == 1234567890123.45
