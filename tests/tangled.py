"""Generate fuzzed extracts for testing.

Each column is sampled from a small set of edge-case values so that keys collide, timestamps tie and
fall on period boundaries, and every rule is exercised against every edge case.
"""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from riskframe.sources.schemas import (
    DOUBLE,
    EXTRACT_SCHEMAS,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
)
from tests.rough import PRIMARY_KEYS

ROW_COUNTS = {
    "proposals": 600,
    "lives": 1500,
    "customer_records": 500,
    "components": 3000,
    "answers": 8000,
    "claims": 1500,
    "policies": 300,
    "coverages": 1500,
    "client_occupations": 400,
    "legacy_decisions": 3000,
    "engine_outcomes": 2000,
    "premium_payments": 3000,
    "product_sheets": 50,
}

TIMESTAMPS = (
    *(
        "0001-01-01",
        "1582-10-10",
        "1969-12-31 23:59:59.999999",
        "2011-12-31 23:59",
        "2012-01-01",
    ),
    *(
        "2017-01-01",
        "2018-03-11 02:30",
        "2018-12-31 23:59:59.999999",
        "2019-01-01",
        "2019-02-28",
    ),
    *(
        "2019-05-31 23:59:59",
        "2019-06-01",
        "2020-01-01",
        "2020-07-01",
        "2021-06-30 23:59:59",
    ),
    *("2021-07-01", "9999-12-31 23:59:59"),
)

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
STRINGS = ("", " ", "NA", "a", "A", "a ", 'x\t"y"\r\n', "\uffee", "\U0001f600")
CODES = (
    "OPW7",
    "OPW71",
    "xDSR1",
    "opw7",
    "UL1",
    "UL1 ",
    "ULB1",
    "",
    "\uffee",
    "\U0001f600",
)
LOCATORS = (
    *(
        "ConsumptionDaysPerWeek",
        "ConsumptionAmount",
        "TobaccoUse",
        "Tobacco.CigarettesPerDay",
    ),
    *(
        "CigarettesPerDay",
        "TobaccoUse.CigarettesPerDay.type",
        "type",
        "\ntype",
        "\rtype",
        "x.type",
    ),
    "ImpairmentsGroup2",
)


def ids(count):
    """Return IDs that include 0, negative values and the int64 minimum and maximum."""
    return [-(2**63), 2**63 - 1, *range(-3, count - 5)]


CLIENT_IDS = ids(300)
VALUES_BY_TYPE = {
    LONG: ids(8),
    INT: (1, 1, 1, 2, 2, 4, 12, 0, -1),
    DOUBLE: (0.0, -0.0, 0.5, 1.0, 12.0, 24.0, 24.5, -1.0, 170.0, 1e6, float("nan")),
    TEXT: STRINGS,
    TIMESTAMP: tuple(map(datetime.fromisoformat, TIMESTAMPS)),
}
VALUES_BY_COLUMN = {
    "proposal_id": ids(ROW_COUNTS["proposals"]),
    "proposal_num proposal_number": (*range(400), 2**63 - 1),
    "la_info_id": ids(ROW_COUNTS["lives"]),
    "customer_id po_id": ids(ROW_COUNTS["customer_records"] + 10),
    "basic_component_id": ids(ROW_COUNTS["components"] + 10),
    "client_code la_num lifcnum": CLIENT_IDS,
    "policyid polno policy_num": ids(ROW_COUNTS["policies"] + 10),
    "agent_code agentnumber agentid_agsale": (*ids(40), *[1] * 10),
    "premium_term benefit_term": (1, 2, 3, 10, 30, 47, 48, 50, 77, 78, 0),
    "component_code crtable code productcode": CODES,
    "sheet": (
        "product_index",
        "marketing_types",
        "code_factors",
        "term_factors",
        "other",
    ),
    "pmkt_component_type": ("CI", "Health", "health", "", "C", "I"),
    "dob": (
        *["1980-01-01", "2030-02-03 04:05:06", "1900-01-01"] * 3,
        "1899-12-31",
        "1980-02-30",
    ),
    "married_status": ("U", "DD", *STRINGS),
    "uw_decision": ("CA", "ME/IS", "ca", "xpress", ""),
    "exams": (
        [],
        [None],
        [{"status": None}],
        [{"status": "Inactive"}],
        [{"status": "Active"}],
    ),
    "question_locator": LOCATORS,
    "question_code": ("Yes", "No", "yes", ""),
    "answer": (
        "3",
        " 5 ",
        "-1.0",
        "+999999999",
        "1234567890",
        "1-2",
        ">10",
        "3-4 ",
        "",
        "5\n",
    ),
    "claimtype": ("MED ", "CIL TPD", "DTH ", "DTH", "med", ""),
    "statcode": ("IF", "IF", "LA", "CF", "if"),
    "rider_type": ("ADD", "CIR", "HCR", "HSR", "TLR", "add", "", "ci_r", "other_r"),
    "clntnum": (
        *map(str, CLIENT_IDS),
        *map("{:030}".format, CLIENT_IDS),
        "9" * 19,
        " 1",
        "1\n",
        "",
    ),
    "decision_code": ("1A", "1B", "1", "2A", "4A", "5A", "PA", ""),
    "decision_data": ("Standard", " Refer\n", "\vDecline", *STRINGS),
    "supporting_code": ("No supporting code", ""),
}


def write_fuzzed_extracts(target: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    choices = {
        name: values
        for names, values in VALUES_BY_COLUMN.items()
        for name in names.split()
    }
    for name, schema in EXTRACT_SCHEMAS.items():
        columns = {}
        for field in schema:
            if field.name == PRIMARY_KEYS.get(name):
                columns[field.name] = rng.sample(
                    ids(ROW_COUNTS[name]), ROW_COUNTS[name]
                )
                continue
            values = rng.choices(
                choices.get(field.name) or VALUES_BY_TYPE[field.dataType],
                k=ROW_COUNTS[name],
            )
            null_rate = 0 if field.name == "sheet" else 0.04
            columns[field.name] = [
                None if rng.random() < null_rate else v for v in values
            ]
        table = pa.table(columns, schema=to_arrow_schema(schema))
        pq.write_table(table, target / f"{name}.parquet")
