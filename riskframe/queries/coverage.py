"""Queries on coverage snapshots, monthly extracts and the lapse features built from them."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.lapse import coverage, monitoring
from riskframe.plans.lapse import CurrentCovers, LapseStore
from riskframe.queries import parameters
from riskframe.queries.parameters import HISTORY_MONTHS, RUN_DATE
from riskframe.sources.extracts import Extracts
from riskframe.sources.scratch import new_scratch_path


def _create_temp_store(spark: SparkSession) -> LapseStore:
    return LapseStore(spark, new_scratch_path(spark, "lapse"))


def coverage_snapshot_sql(cutoff_date: str) -> str:
    """Return SQL for the latest state of each coverage before ``cutoff_date``."""
    return f"""
    SELECT policyid, life, crtable, change_id, lifcnum, statcode, sumins, rider_type, rider_flag,
        datime
    FROM coverages
    WHERE policyid IS NOT NULL AND life IS NOT NULL AND crtable IS NOT NULL AND datime < '{cutoff_date}'
    QUALIFY row_number() OVER (
        PARTITION BY policyid, life, crtable ORDER BY datime DESC, change_id DESC) = 1
    """


def coverage_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the coverage snapshot as of the run date to the prior month's partition and read it back."""
    store = _create_temp_store(spark)
    store.store_snapshot(Extracts(spark, data_dir).coverages, RUN_DATE)
    return store.snapshots.read()


COVERAGE_SNAPSHOT_SQL = (
    f"SELECT 202106 AS snapshot_ym, * FROM ({coverage_snapshot_sql('2021-07-01')})"
)


def product_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add product codes to last month's stored snapshot, write the result and read it back."""
    data = Extracts(spark, data_dir)
    store = _create_temp_store(spark)
    store.store_snapshot(data.coverages, RUN_DATE)
    store.store_product_info(data.product_sheets, RUN_DATE)
    return store.product_info.read()


PRODUCT_INFO_SQL = f"""
SELECT *, (
    SELECT max(productcode) FROM product_sheets WHERE sheet = 'product_index' AND code = crtable
) AS productcode
FROM ({COVERAGE_SNAPSHOT_SQL})
"""


def coverage_month_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the coverage changes partitioned by month and read them back."""
    store = _create_temp_store(spark)
    store.store_changes(Extracts(spark, data_dir).coverages, HISTORY_MONTHS)
    return store.changes.read()


COVERAGE_MONTH_EXTRACT_SQL = """
SELECT change_id, strftime(datime, '%Y%m')::INT AS ym, policyid, life, crtable, lifcnum, statcode,
    sumins, rider_type, rider_flag, datime
FROM coverages WHERE datime >= '2012-01-01' AND datime < '2021-07-01'
"""


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rider counts by type and total sum insured per policy and month from stored partitions."""
    store = _create_temp_store(spark)
    store.run_months(Extracts(spark, data_dir).coverages, HISTORY_MONTHS)
    return store.history.read()


def product_history_sql(changes_sql: str) -> str:
    """Return SQL for the product history of the monthly changes selected by ``changes_sql``."""
    return f"""
    SELECT ym, policyid,
        (sum(flag) FILTER (rider_type IN ('ADD', 'accident_r')))::BIGINT AS accident_r,
        (sum(flag) FILTER (rider_type IN ('CIR', 'ci_r')))::BIGINT AS ci_r,
        (sum(flag) FILTER (rider_type IN ('HCR', 'HSR', 'health_r')))::BIGINT AS health_r,
        (sum(flag) FILTER (rider_type IN ('TLR', 'term_r')))::BIGINT AS term_r,
        (sum(flag) FILTER (rider_type NOT IN ('ADD', 'CIR', 'HCR', 'HSR', 'TLR',
            'accident_r', 'ci_r', 'health_r', 'term_r')))::BIGINT AS other_r,
        coalesce(sum(sumins), 0) AS sumins,
        coalesce(sum(flag) FILTER (rider_type IS NOT NULL), 0)::BIGINT AS rider_flag
    FROM (SELECT *, coalesce(rider_flag, 0) AS flag FROM ({changes_sql}))
    WHERE policyid IS NOT NULL GROUP BY ym, policyid
    """


PRODUCT_HISTORY_SQL = product_history_sql(COVERAGE_MONTH_EXTRACT_SQL)


def lapse_feature_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monthly lapse job and return the control totals of its four output tables."""
    data = Extracts(spark, data_dir)
    store = _create_temp_store(spark)
    store.run(data.coverages, data.product_sheets, RUN_DATE, HISTORY_MONTHS)
    return store.manifest()


LAPSE_FEATURE_RUN_SQL = f"""
SELECT output_name, ym, count(*) AS row_count, count(DISTINCT policyid) AS policy_count,
    coalesce(sum(sumins), 0) AS sumins
FROM (
    SELECT 'coverage_snapshot', snapshot_ym, policyid, sumins FROM ({COVERAGE_SNAPSHOT_SQL})
    UNION ALL SELECT 'product_info', snapshot_ym, policyid, sumins FROM ({PRODUCT_INFO_SQL})
    UNION ALL SELECT 'product_history', ym, policyid, sumins FROM ({PRODUCT_HISTORY_SQL})
    UNION ALL
    SELECT 'coverage_month_extract', ym, policyid, sumins FROM ({COVERAGE_MONTH_EXTRACT_SQL})
) outputs(output_name, ym, policyid, sumins)
GROUP BY output_name, ym
"""


def month_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only eight monthly partitions and return totals for each, including empty months."""
    store = _create_temp_store(spark)
    store.store_changes(Extracts(spark, data_dir).coverages, HISTORY_MONTHS)
    return monitoring.compute_monthly_totals(store.changes, parameters.INVENTORY_MONTHS)


MONTH_RANGE_READ_SQL = f"""
SELECT ym, strptime(ym::TEXT, '%Y%m') AS month_start, count(change_id) AS row_count,
    count(DISTINCT policyid) AS policy_count, coalesce(sum(sumins), 0) AS sumins
FROM unnest([201811, 201812, 201901, 201902, 202105, 202106, 202107, 202108]) requested(ym)
LEFT JOIN ({COVERAGE_MONTH_EXTRACT_SQL}) USING (ym)
GROUP BY ym
"""


def latest_snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three monthly snapshots, then read only the latest partition."""
    changes = Extracts(spark, data_dir).coverages
    store = _create_temp_store(spark)
    store.store_snapshots(changes, parameters.SNAPSHOT_SERIES)
    return store.snapshots.read_latest().select(
        "snapshot_ym", *coverage.COVER_KEY, "statcode"
    )


LATEST_SNAPSHOT_READ_SQL = f"""
SELECT 202105 AS snapshot_ym, policyid, life, crtable, statcode
FROM ({coverage_snapshot_sql("2021-06-01")})
"""


def coverage_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert six-month batches of coverage changes into the January 2020 snapshot."""
    changes = Extracts(spark, data_dir).coverages
    current_covers = CurrentCovers(spark, new_scratch_path(spark, "current-covers"))
    current_covers.start_from(coverage.snapshot(changes, parameters.MERGE_START))
    initial_snapshot = current_covers.table.read()
    for batch_months in parameters.MERGE_BATCHES:
        current_covers.apply(coverage.monthly_changes(changes, batch_months))
    current_covers.table.rewrite()
    return current_covers.compared_with(initial_snapshot)


COVERAGE_SNAPSHOT_MERGE_SQL = f"""
SELECT merged.*, CASE WHEN start.change_id IS NULL THEN 'inserted'
    WHEN start.change_id <> merged.change_id THEN 'updated' ELSE 'unchanged' END AS action
FROM ({coverage_snapshot_sql("2021-07-01")}) merged
LEFT JOIN ({coverage_snapshot_sql("2020-01-01")}) start USING (policyid, life, crtable)
"""


def late_coverage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving changes (posted after month end) to show which monthly extracts need a rerun."""
    return monitoring.find_late_postings(Extracts(spark, data_dir).coverages)


LATE_COVERAGE_ROWS_SQL = """
SELECT strftime(datime, '%Y%m')::INT AS ym, count(*) AS row_count,
    count(*) FILTER (delay > 0) AS late_rows,
    count(DISTINCT policyid) FILTER (delay > 0) AS late_policies,
    max(delay)::INT AS max_delay_months
FROM (
    SELECT *, date_diff('month', datime, max(datime) OVER (ORDER BY change_id)) AS delay
    FROM coverages WHERE datime IS NOT NULL
)
GROUP BY ym
"""


def approx_monthly_insured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct policies and clients with changes per month, and cumulative distinct clients."""
    return monitoring.estimate_distinct_counts(Extracts(spark, data_dir).coverages)
