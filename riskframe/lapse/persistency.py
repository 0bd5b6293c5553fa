"""Monthly in-force, lapse and persistency metrics for policies."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.dates import (
    timestamp_ntz_literal,
    month_from_number,
    month_number,
    year_month,
)
from riskframe.functions.values import flag, map_codes, row_sum, total
from riskframe.lapse.coverage import (
    COVER_KEY,
    IN_FORCE,
    LAPSED,
    cover_states,
    latest_state_agg,
    sortable_state_struct,
)
from riskframe.lapse.riders import (
    NAMED_GROUPS,
    RIDER_COLUMNS,
    RIDER_GROUPS,
    rider_group,
)
from riskframe.months import MonthRange
from riskframe.operators.grouping import maxima, partial_maxima, all_not_null
from riskframe.operators.joins import lookup
from riskframe.session import compute_task_count

# Movement types for covers coming into force, and the exit type for each status code.
ENTRIES = ("started", "reinstated")
EXIT_BY_STATUS = {LAPSED: "lapsed", "SU": "surrendered", "CF": "cancelled"}
EXITS = (*EXIT_BY_STATUS.values(), "other_exits")


def build_policy_month_panel(changes: DataFrame, months: MonthRange) -> DataFrame:
    """Return each policy's in-force covers, lives, riders and sum insured at every month end.

    All months are computed in one scan by forward-filling each cover's month-end state until its
    next change. History before the range is collapsed into the first month, so a cover has at most
    one state per month. Tasks are sized for the row count after the forward fill.
    """
    first_month = month_number(F.lit(months.start))
    last_month = month_number(F.lit(months.end))
    spark = changes.sparkSession
    change_count = changes.count()
    num_partitions = compute_task_count(spark, change_count * len(list(months)))
    effective_month = F.greatest(month_number(year_month("datime")), first_month).alias(
        "since"
    )
    month_end_states = (
        cover_states(changes, before=months.period.end)
        .where(first_month <= last_month)
        .select(
            *COVER_KEY,
            effective_month,
            sortable_state_struct("statcode", "rider_flag", "sumins").alias("state"),
        )
        .transform(
            partial_maxima,
            [*COVER_KEY, "since"],
            compute_task_count(spark, change_count),
        )
        # Reused by the window and per-life aggregation. Including life avoids group scheme skew.
        .repartition(num_partitions, "policyid", "life")
        .transform(maxima, [*COVER_KEY, "since"])
        .select(
            *COVER_KEY, "since", "state.statcode", "state.rider_flag", "state.sumins"
        )
    )
    next_change = F.lead("since").over(Window.partitionBy(*COVER_KEY).orderBy("since"))
    return (
        month_end_states.withColumn("until", F.coalesce(next_change - 1, last_month))
        .where(F.col("statcode") == IN_FORCE)
        .withColumn("month", F.explode(F.sequence("since", "until")))
        .groupBy("month", "policyid", "life")
        .agg(
            F.count("*").alias("covers"),
            total("rider_flag").alias("riders"),
            total("sumins").alias("sumins"),
        )
        .withColumn("ym", month_from_number("month"))
        .repartition(num_partitions, "ym", "policyid")
        .groupBy("ym", "policyid")
        .agg(
            F.sum("covers").alias("covers"),
            F.count("*").alias("insured_lives"),
            F.sum("riders").alias("riders"),
            F.sum("sumins").alias("sumins"),
        )
    )


def compute_cover_movements(changes: DataFrame) -> DataFrame:
    """Count opening and closing in-force covers, entries and exits for each month with changes.

    Only month-end states are compared, so a lapse reversed within the same month is not counted.
    This also limits each cover to one row per month, regardless of how often it changed.
    """
    cover_window = Window.partitionBy(*COVER_KEY).orderBy("ym")
    in_force = F.col("in_force")
    was_in_force = F.lag(in_force, default=False).over(cover_window)
    was_ever_in_force = F.max(in_force).over(
        cover_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    entry_type = F.when(was_ever_in_force, "reinstated").otherwise("started")
    exit_type = F.coalesce(map_codes("statcode", EXIT_BY_STATUS), F.lit("other_exits"))
    movement = F.when(
        in_force != was_in_force, F.when(in_force, entry_type).otherwise(exit_type)
    )

    net_change = row_sum(ENTRIES) - row_sum(EXITS)
    closing = F.sum(net_change).over(Window.orderBy("ym"))
    return (
        cover_states(changes)
        .groupBy(*COVER_KEY, year_month("datime").alias("ym"))
        .agg(latest_state_agg("statcode")["statcode"].alias("statcode"))
        .withColumn("in_force", F.col("statcode").eqNullSafe(IN_FORCE))
        .withColumn("movement", movement)
        .groupBy("ym")
        .agg(
            *(
                F.count_if(F.col("movement") == kind).alias(kind)
                for kind in (*ENTRIES, *EXITS)
            )
        )
        .select(
            "ym",
            (closing - net_change).alias("opening"),
            *ENTRIES,
            *EXITS,
            closing.alias("closing"),
        )
    )


def compute_lapse_outcomes(changes: DataFrame, start: date, end: date) -> DataFrame:
    """Summarise the policies in force at ``start`` and flag those that lapsed by ``end``.

    A policy has lapsed if it ends with at least one lapsed cover and none in force. Both snapshots
    come from a single aggregation over the change log.
    """
    is_before_start = F.col("datime") < timestamp_ntz_literal(start)
    was_in_force = F.col("statcode") == IN_FORCE
    group_at_start = rider_group(map_codes("rider_type", RIDER_GROUPS))
    covers = (
        cover_states(changes, before=end)
        .groupBy(*COVER_KEY)
        .agg(
            latest_state_agg(
                "statcode", "rider_type", "sumins", among=is_before_start
            ).alias("then"),
            latest_state_agg("statcode")["statcode"].alias("outcome"),
        )
        .select(
            "policyid", "then.statcode", "then.rider_type", "then.sumins", "outcome"
        )
        .withColumn("rider_group", F.when(was_in_force, group_at_start))
    )
    outcome = F.col("outcome")
    return (
        covers.groupBy("policyid")
        .agg(
            F.count_if(was_in_force).alias("covers"),
            F.count_if(~was_in_force).alias("ended_covers"),
            *(
                F.count_if(F.col("rider_group") == group).alias(group)
                for group in RIDER_COLUMNS
            ),
            total(F.when(was_in_force, F.col("sumins"))).alias("sumins"),
            flag(F.bool_or(outcome == LAPSED) & ~F.bool_or(outcome == IN_FORCE)).alias(
                "lapsed"
            ),
        )
        .where(F.col("covers") > 0)
    )


def lapse_rates_by_rider_mix(outcomes: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_lapse_outcomes` into a lapse rate per rider group combination."""
    rider_flags = (
        flag(F.col(g) > 0).alias(f"has_{g.removesuffix('_r')}") for g in NAMED_GROUPS
    )
    return (
        outcomes.groupBy(*rider_flags)
        .agg(F.count("*").alias("policy_count"), F.sum("lapsed").alias("lapsed"))
        .withColumn("lapse_rate", F.col("lapsed") / F.col("policy_count"))
    )


def compute_cohort_persistency(
    changes: DataFrame,
    policies: DataFrame,
    last_month: int,
    durations: Sequence[int] = (13, 25),
) -> DataFrame:
    """Compute the fraction of each monthly cohort in force ``durations`` months after issue.

    Month 13 follows the first annual renewal and month 25 the second. A policy is in force if any
    of its covers is in force at month end. Durations ending after ``last_month`` are excluded.
    """
    issued_policies = policies.where(all_not_null("issue_date")).select(
        "policyid", year_month("issue_date").alias("issue_ym")
    )
    months_since_issue = month_number(year_month("datime")) - month_number("issue_ym")
    duration_cols = {f"in_force_{months}": months for months in durations}
    states = (
        sortable_state_struct("statcode", among=months_since_issue <= n).alias(name)
        for name, n in duration_cols.items()
    )
    num_partitions = compute_task_count(changes.sparkSession, changes.count())
    in_force_flags = (
        # A shuffle hash join on one narrow row per policy avoids sorting the change log.
        lookup(
            cover_states(changes),
            issued_policies.hint("shuffle_hash"),
            "policyid",
            "inner",
        )
        .where(months_since_issue <= max(durations))
        .select(*COVER_KEY, *states)
        .transform(partial_maxima, COVER_KEY, num_partitions)
        .repartition(num_partitions, *COVER_KEY)
        .transform(maxima, COVER_KEY)
        .groupBy("policyid")
        .agg(
            *(
                F.bool_or(F.col(name)["statcode"] == IN_FORCE).alias(name)
                for name in duration_cols
            )
        )
    )
    counts = F.map_from_arrays(
        F.lit(list(duration_cols.values())), F.array(*map(F.count_if, duration_cols))
    )
    return (
        issued_policies.join(in_force_flags, "policyid", "left")
        .groupBy("issue_ym")
        .agg(F.count("*").alias("issued"), counts.alias("counts"))
        .select("issue_ym", F.explode("counts").alias("duration", "in_force"), "issued")
        .where(
            month_number("issue_ym") + F.col("duration")
            <= month_number(F.lit(last_month))
        )
        .withColumn("persistency", F.col("in_force") / F.col("issued"))
    )
