"""Snapshots and monthly slices of the coverage change log."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.dates import timestamp_ntz_literal, year_month
from riskframe.months import MonthRange, add_months, month_of
from riskframe.operators.grouping import latest_per_key, all_not_null
from riskframe.operators.joins import lookup, bloom_semi_join, bloom_prefilter
from riskframe.rates import RateCard
from riskframe.sources.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP, schema
from riskframe.sources.scratch import materialize

IN_FORCE, LAPSED = "IF", "LA"

COVER_KEY = {"policyid": LONG, "life": INT, "crtable": TEXT}
COVER_VALUES = {
    "lifcnum": LONG,
    "statcode": TEXT,
    "sumins": DOUBLE,
    "rider_type": TEXT,
    "rider_flag": INT,
}

# States are ordered by effective time; posting order only breaks ties.
STATE_ORDER = ("datime", "change_id")

_STATE = {**COVER_KEY, "change_id": LONG, **COVER_VALUES, "datime": TIMESTAMP}
COVER_STATE = schema(**_STATE)
SNAPSHOT = schema(snapshot_ym=INT, **_STATE)
PRODUCT_INFO = schema(snapshot_ym=INT, **_STATE, productcode=TEXT)
MONTHLY_CHANGES = schema(
    change_id=LONG, ym=INT, **COVER_KEY, **COVER_VALUES, datime=TIMESTAMP
)


def cover_states(changes: DataFrame, before: date | None = None) -> DataFrame:
    """Select changes with a non-null cover key and effective time, optionally ``before`` a date."""
    states = changes.where(all_not_null(*COVER_KEY, "datime")).select(
        *COVER_STATE.names
    )
    return (
        states.where(F.col("datime") < timestamp_ntz_literal(before))
        if before
        else states
    )


def current_covers(changes: DataFrame, before: date | None = None) -> DataFrame:
    """Return each cover's latest state. Late-arriving rows never override a newer state."""
    return latest_per_key(cover_states(changes, before), COVER_KEY, STATE_ORDER)


def latest_state_agg(*columns: str, among: Column | None = None) -> Column:
    """Aggregate to a struct of the latest state's ``columns``, optionally filtered by ``among``."""
    return F.max(sortable_state_struct(*columns, among=among))


def sortable_state_struct(*columns: str, among: Column | None = None) -> Column:
    """Build a struct with ``columns`` that sorts by ``STATE_ORDER``; null where ``among`` fails."""
    state = F.struct(*STATE_ORDER, *columns)
    return state if among is None else F.when(among, state)


def snapshot_month(run_date: date) -> int:
    """Return the snapshot's partition month, which is the month before ``run_date``."""
    return add_months(month_of(run_date), -1)


def snapshot(changes: DataFrame, run_date: date) -> DataFrame:
    """Return the state of every cover, in force or not, as of the start of ``run_date``."""
    snapshot_ym = F.lit(snapshot_month(run_date)).alias("snapshot_ym")
    return current_covers(changes, before=run_date).select(snapshot_ym, "*")


def snapshot_client_covers(
    changes: DataFrame, clients: DataFrame, run_date: date, others_too: bool = False
) -> DataFrame:
    """Return the :func:`snapshot` of covers whose ``lifcnum`` ever matched one of ``clients``.

    A cover can transfer between clients, so its full history is needed to determine the owner.

    Set ``others_too`` if the caller joins on client afterwards. The result may then include extra
    snapshot rows, and the log is reduced to latest states before it is shuffled.
    """
    states = cover_states(changes, before=run_date)
    if others_too:
        policies = bloom_prefilter(changes, clients).select("policyid")
        return snapshot(
            bloom_prefilter(states, materialize(policies.distinct(), "policies")),
            run_date,
        )
    cover_keys = bloom_semi_join(states, clients).select(*COVER_KEY)
    return snapshot(bloom_semi_join(states, cover_keys), run_date)


def with_product_codes(covers: DataFrame, rates: RateCard) -> DataFrame:
    """Add each cover's ``productcode``, or null if the product index does not list it."""
    product_index = rates.product_index.withColumnRenamed("code", "crtable")
    return lookup(covers, product_index, "crtable").select(
        *covers.columns, "productcode"
    )


def monthly_changes(changes: DataFrame, months: MonthRange | None = None) -> DataFrame:
    """Select dated changes, optionally limited to ``months``, and add the effective month ``ym``."""
    date_filter = months.period.contains("datime") if months else all_not_null("datime")
    return changes.where(date_filter).withColumn("ym", year_month("datime"))
