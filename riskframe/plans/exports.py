"""TSV exports of extracts and monthly outputs for a downstream team."""

import logging
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.values import flag, row_sum, total
from riskframe.operators.grouping import union_by_name
from riskframe.plans.features import get_agent_claims_table
from riskframe.plans.lapse import LapseStore
from riskframe.session import clone_session
from riskframe.sources.delimited import TEXT_SCHEMAS, read_delimited, write_delimited
from riskframe.sources.extracts import Extracts, replace_nans_with_null
from riskframe.sources.monthly import MonthlyTable, MonthlyText
from riskframe.sources.schemas import TEXT

log = logging.getLogger(__name__)

# The control total column of each monthly output, which consumers can use for reconciliation.
CONTROL_COLUMNS = {
    "coverage_snapshot": "sumins",
    "product_info": "sumins",
    "coverage_month_extract": "sumins",
    "product_history": "sumins",
    "agent_monthly_claims": "claims",
}

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def export_extract(
    extracts: Extracts, name: str, export_path: str, upper_case: bool = False
) -> DataFrame:
    """Overwrite ``<export_path>/<name>.tsv`` with an extract and read it back.

    Exporting ``lives`` also writes ``exams.tsv`` beside it. ``upper_case`` applies to the headers.
    """
    tables = {
        name: extracts.table(name),
        **({"exams": extracts.exams} if name == "lives" else {}),
    }
    for table_name, df in tables.items():
        columns = TEXT_SCHEMAS[table_name].names
        df = df.select(columns).toDF(
            *(map(str.upper, columns) if upper_case else columns)
        )
        write_delimited(df, f"{export_path}/{table_name}.tsv", mode="overwrite")
        log.info("Exported %s to %s", table_name, export_path)
    return read_delimited(
        extracts.spark, f"{export_path}/{name}.tsv", TEXT_SCHEMAS[name]
    )


def export_months(
    spark: SparkSession,
    store_path: str,
    table_name: str,
    months: Iterable[int],
    export_path: str,
) -> MonthlyText:
    """Export ``months`` of a table in ``store_path`` to ``<export_path>/<table_name>/month=<ym>``.

    Other month partitions are left untouched, and a month that no longer has rows is cleared.

    Each task keeps a file writer open for every month it reads. Spark would otherwise sort the
    task's rows by month first, which spills to disk for large outputs.
    """
    months = list(months)
    export_session = clone_session(spark, {_OPEN_FILES_SETTING: str(len(months) + 1)})
    source_table = get_monthly_output_table(export_session, store_path, table_name)
    if not source_table.months():
        log.warning("Nothing is stored at %s", source_table.path)
    export = MonthlyText(
        export_session,
        f"{export_path}/{table_name}",
        source_table.schema,
        source_table.month_column,
    )
    export.replace(source_table.read(months), months, by_month=True)
    log.info("Exported %s months of %s", len(months), table_name)
    return replace(export, spark=spark)


def get_monthly_output_table(
    spark: SparkSession, store_path: str, table_name: str
) -> MonthlyTable:
    """Return the named output table of the lapse job or agent job under ``store_path``."""
    tables = [
        *LapseStore(spark, store_path).tables,
        get_agent_claims_table(spark, store_path),
    ]
    return {table.name: table for table in tables}[table_name]


def manifest(exports: Iterable[MonthlyText]) -> DataFrame:
    """Compute monthly row, null and character counts and control totals from the exported files."""

    def summarize_export(export: MonthlyText) -> DataFrame:
        null_count = row_sum(flag(F.isnull(name)) for name in export.schema.names)
        string_lengths = (
            F.length(field.name) for field in export.schema if field.dataType == TEXT
        )
        return (
            replace_nans_with_null(export.read())
            .groupBy(
                F.lit(export.name).alias("output_name"),
                F.col(export.month_column).alias("ym"),
            )
            .agg(
                F.count("*").alias("row_count"),
                total(null_count).alias("null_cells"),
                total(row_sum([F.lit(0), *string_lengths])).alias("text_chars"),
                total(CONTROL_COLUMNS[export.name]).cast("double").alias("total"),
            )
        )

    return union_by_name(map(summarize_export, exports))
