"""Queries that export tables as text files and validate the exported data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskframe.plans import exports
from riskframe.plans.features import store_agent_claims
from riskframe.plans.intake import Intake, LoadedExtracts
from riskframe.plans.lapse import LapseStore
from riskframe.queries import coverage
from riskframe.queries.applications import APPLICATIONS_SQL
from riskframe.queries.history import AGENT_MONTHLY_CLAIMS_SQL
from riskframe.queries.parameters import HISTORY_MONTHS, RUN_DATE
from riskframe.session import run_concurrently
from riskframe.sources.extracts import Extracts
from riskframe.sources.monthly import MonthlyText
from riskframe.sources.scratch import new_scratch_path
from riskframe.underwriting.applications import (
    APPLICATION_KEY,
    get_current_applications,
)
from riskframe.underwriting.decisions import with_exam_summary


def medical_exam_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip lives and exams through text files, then summarise exams per application."""
    text_dir = new_scratch_path(spark, "text-extracts")
    exports.export_extract(
        Extracts(spark, data_dir), "lives", text_dir, upper_case=True
    )
    intake = Intake.of(
        spark, new_scratch_path(spark, "typed-extracts"), "lives", "exams"
    )
    intake.load(text_dir)
    loaded = LoadedExtracts(spark, data_dir, intake)
    applications = get_current_applications(loaded).select(
        *APPLICATION_KEY, "la_info_id"
    )
    return with_exam_summary(applications, loaded.exams)


MEDICAL_EXAM_LOAD_SQL = f"""
SELECT proposal_num, life_seq, la_info_id, count(life) AS exam_count,
    max(exam.me_it_date) AS last_exam_date,
    count(life) FILTER (coalesce(exam.status, '') IN ('', 'NA')) AS no_status,
    count(life) FILTER (exam.status IS DISTINCT FROM 'Inactive') AS requested_exams,
    (requested_exams > 0)::INT AS me_requested
FROM ({APPLICATIONS_SQL})
LEFT JOIN (SELECT la_info_id AS life, unnest(exams) AS exam FROM lives) ON life = la_info_id
GROUP BY proposal_num, life_seq, la_info_id
"""


def monthly_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five monthly outputs as TSV files and return a reconciliation manifest."""
    data = Extracts(spark, data_dir)
    store_dir = new_scratch_path(spark, "outputs")
    export_dir = new_scratch_path(spark, "delivery")
    sources = data.coverages, data.product_sheets
    lapse_run = partial(
        LapseStore(spark, store_dir).run, *sources, RUN_DATE, HISTORY_MONTHS
    )
    run_concurrently(spark, [lapse_run, partial(store_agent_claims, data, store_dir)])

    def export_output(output_name: str) -> MonthlyText:
        months = exports.get_monthly_output_table(
            spark, store_dir, output_name
        ).months()
        return exports.export_months(spark, store_dir, output_name, months, export_dir)

    export_tasks = [
        partial(export_output, output_name) for output_name in exports.CONTROL_COLUMNS
    ]
    return exports.manifest(run_concurrently(spark, export_tasks))


def _manifest_sql(
    output_name: str, source_sql: str, month_column: str, *text_columns: str
) -> str:
    return f"""
    SELECT '{output_name}' AS output_name, {month_column}::INT AS ym, count(*) AS row_count,
        sum(len(cells) - list_count(cells))::BIGINT AS null_cells,
        sum(length(concat({", ".join(text_columns) or "NULL"})))::BIGINT AS text_chars,
        coalesce(sum({exports.CONTROL_COLUMNS[output_name]}::DOUBLE), 0) AS total
    FROM (SELECT *, [*COLUMNS(*)] AS cells FROM (SELECT COLUMNS(*)::TEXT FROM ({source_sql})))
    GROUP BY {month_column}
    """


_CODE_COLUMNS = ("crtable", "statcode", "rider_type")

MONTHLY_TEXT_EXPORT_SQL = "UNION ALL".join(
    _manifest_sql(*output_spec)
    for output_spec in (
        (
            "coverage_snapshot",
            coverage.COVERAGE_SNAPSHOT_SQL,
            "snapshot_ym",
            *_CODE_COLUMNS,
        ),
        (
            "product_info",
            coverage.PRODUCT_INFO_SQL,
            "snapshot_ym",
            *_CODE_COLUMNS,
            "productcode",
        ),
        (
            "coverage_month_extract",
            coverage.COVERAGE_MONTH_EXTRACT_SQL,
            "ym",
            *_CODE_COLUMNS,
        ),
        ("product_history", coverage.PRODUCT_HISTORY_SQL, "ym"),
        ("agent_monthly_claims", AGENT_MONTHLY_CLAIMS_SQL, "ym"),
    )
)
