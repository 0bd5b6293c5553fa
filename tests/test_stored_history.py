"""Precomputed coverage and client data is reused without another sort or shuffle."""

from riskframe.underwriting import features
from tests.builders import make_extract, extracts, collect_as_dict


def changes(spark):
    rows = [(n, n % 2, f"2019-01-{1 + n:02}") for n in range(20)]
    rows += [
        (20, 0, "2019-02-01"),
        (21, 2, "2019-02-20"),
        (22, 1, "2019-03-01"),
        (23, 1, None),
    ]
    return make_extract(
        spark, "coverages", "change_id policyid datime", rows, life=1, crtable="A"
    )


def test_client_features_include_occupation_owner_flag_and_labels(spark):
    claims = [(7, "MED", 3), (7, "DTH ", 20), (9, "MED", 30), (None, "MED", 1)]
    defaults = {"polno": 1, "eventdate": "2019-01-05"}
    records = [(1, 7), (2, 7), (3, 6), (4, 8)]
    data = extracts(
        spark,
        claims=make_extract(
            spark, "claims", "la_num claimtype month_diff", claims, **defaults
        ),
        policies=make_extract(spark, "policies"),
        proposals=make_extract(spark, "proposals", "po_id", zip([1, 1, 2, 3])),
        customer_records=make_extract(
            spark, "customer_records", "customer_id client_code", records
        ),
        client_occupations=make_extract(
            spark,
            "client_occupations",
            "clntnum cleaned_occpcode",
            [("07", "A"), ("8", "B")],
        ),
    )
    clients = features._build_client_features(data, features._prepare_claims(data))
    assert collect_as_dict(
        clients, "client_code", "cleaned_occpcode", "is_po", "label1", "label3"
    ) == {
        6: (None, 1, None, None),
        7: ("A", 1, 1, 1),
        8: ("B", None, None, None),
        9: (None, None, 0, 0),
    }
