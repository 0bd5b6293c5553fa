"""Explicit schemas for the raw extracts. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend(base: StructType, **columns: DataType) -> StructType:
    """Return a new schema with ``columns`` appended to ``base``."""
    return StructType([*base, *schema(**columns)])


PROPOSALS_SCHEMA = schema(
    proposal_id=LONG,
    proposal_num=LONG,
    proposal_date=TIMESTAMP,
    updated_date=TIMESTAMP,
    po_id=LONG,
    policy_num=LONG,
    agent_code=LONG,
    frequence=INT,
    is_po_la=TEXT,
    office_code=TEXT,
    basic_component_id=LONG,
    total_premium=DOUBLE,
    ape=DOUBLE,
)

LIVES_SCHEMA = schema(
    la_info_id=LONG,
    proposal_id=LONG,
    life_seq=INT,
    customer_id=LONG,
    uw_decision=TEXT,
    exams=ArrayType(schema(status=TEXT, me_it_date=TIMESTAMP)),
)

# Flattened form of lives.exams, as delivered in text extracts.
EXAMS_SCHEMA = schema(la_info_id=LONG, status=TEXT, me_it_date=TIMESTAMP)

CUSTOMER_RECORDS_SCHEMA = schema(
    customer_id=LONG,
    client_code=LONG,
    dob=TEXT,
    height=DOUBLE,
    weight=DOUBLE,
    average_income=DOUBLE,
    gender=TEXT,
    married_status=TEXT,
)

COMPONENTS_SCHEMA = schema(
    component_id=LONG,
    component_code=TEXT,
    sum_assured=DOUBLE,
    la_info_id=LONG,
    component_uw_decision=TEXT,
    component_status=TEXT,
    nb_component_status=TEXT,
    policy_term=INT,
    premium_term=INT,
)

ANSWERS_SCHEMA = schema(
    proposal_number=LONG,
    client_id=INT,
    created_date=TIMESTAMP,
    question_locator=TEXT,
    question_code=TEXT,
    answer=TEXT,
)

CLAIMS_SCHEMA = schema(
    polno=LONG,
    agentnumber=LONG,
    la_num=LONG,
    po_num=LONG,
    claimstatus=TEXT,
    claimtype=TEXT,
    month_diff=DOUBLE,
    accident=TEXT,
    faceamount=DOUBLE,
    totalamount=DOUBLE,
    eventdate=TIMESTAMP,
)

POLICIES_SCHEMA = schema(
    policyid=LONG,
    issue_date=TIMESTAMP,
    agentid_agsale=LONG,
    agsale_pol_bad=DOUBLE,
    xpressdcs=TEXT,
    datime=TIMESTAMP,
)

COVERAGES_SCHEMA = schema(
    change_id=LONG,
    policyid=LONG,
    life=INT,
    crtable=TEXT,
    lifcnum=LONG,
    statcode=TEXT,
    sumins=DOUBLE,
    rider_type=TEXT,
    rider_flag=INT,
    datime=TIMESTAMP,
)

CLIENT_OCCUPATIONS_SCHEMA = schema(clntnum=TEXT, cleaned_occpcode=TEXT)

LEGACY_DECISIONS_SCHEMA = schema(
    proposal_num=LONG,
    underwriten_date=TIMESTAMP,
    decision_code=TEXT,
    decision_data=TEXT,
    client_num1=TEXT,
    client_num2=TEXT,
    client_num3=TEXT,
    client_num4=TEXT,
)

ENGINE_OUTCOMES_SCHEMA = schema(
    proposal_number=LONG,
    client_id=INT,
    created_date=TIMESTAMP,
    supporting_code=TEXT,
    requirement_code=TEXT,
    me_code=TEXT,
    is_code=TEXT,
    adjustment=TEXT,
    final_decision=TEXT,
)

PREMIUM_PAYMENTS_SCHEMA = schema(
    bill_id=LONG,
    policyid=LONG,
    due_date=TIMESTAMP,
    amount_due=DOUBLE,
    paid_date=TIMESTAMP,
    amount_paid=DOUBLE,
    pay_method=TEXT,
)

PRODUCT_SHEETS_SCHEMA = schema(
    sheet=TEXT,
    code=TEXT,
    productcode=TEXT,
    pmkt_component_type=TEXT,
    factor_2=DOUBLE,
    benefit_term=INT,
    factor_pow7=DOUBLE,
    factor_others=DOUBLE,
)

EXTRACT_SCHEMAS = {
    "proposals": PROPOSALS_SCHEMA,
    "lives": LIVES_SCHEMA,
    "customer_records": CUSTOMER_RECORDS_SCHEMA,
    "components": COMPONENTS_SCHEMA,
    "answers": ANSWERS_SCHEMA,
    "claims": CLAIMS_SCHEMA,
    "policies": POLICIES_SCHEMA,
    "coverages": COVERAGES_SCHEMA,
    "client_occupations": CLIENT_OCCUPATIONS_SCHEMA,
    "legacy_decisions": LEGACY_DECISIONS_SCHEMA,
    "engine_outcomes": ENGINE_OUTCOMES_SCHEMA,
    "product_sheets": PRODUCT_SHEETS_SCHEMA,
    "premium_payments": PREMIUM_PAYMENTS_SCHEMA,
}
