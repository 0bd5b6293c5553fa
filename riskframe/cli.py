"""The command line: one subcommand per scheduled job."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from riskframe.models.forest import read_spec
from riskframe.models.validation import TimeSplit
from riskframe.months import MonthRange, Period, first_day, parse_month
from riskframe.plans import assessment, exports, features, retention, scoring, training
from riskframe.plans.intake import Intake, LoadedExtracts
from riskframe.plans.lapse import LapseStore
from riskframe.queries.catalog import all_queries
from riskframe.session import build_session
from riskframe.sources.database import DatabaseTable
from riskframe.sources.delimited import TEXT_SCHEMAS
from riskframe.sources.extracts import Extracts
from riskframe.sources.schemas import EXTRACT_SCHEMAS
from riskframe.sources.scratch import store
from riskframe.streaming import coverage, underwriting
from riskframe.streaming.live import LiveTable, read_parquet_stream
from riskframe.underwriting.features import MODEL_TABLE_SCHEMA
from riskframe.underwriting.model import (
    EARLY_CLAIM_MODEL,
    TARGETS,
    get_claim_model_spec,
)

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]

# Each live table's function, the extract that it streams, and the fixed extracts that it joins.
STREAMS = {
    "coverage-months": (coverage.live_monthly_changes, "coverages", ()),
    "product-history": (coverage.live_product_history, "coverages", ()),
    "covers": (coverage.live_covers, "coverages", ()),
    "applications": (underwriting.live_applications, "proposals", ("lives",)),
    "questionnaire": (underwriting.live_questionnaire_features, "answers", ()),
    "agent-claims": (underwriting.live_agent_claims, "claims", ("policies",)),
    "client-labels": (underwriting.live_client_labels, "claims", ("policies",)),
}

FOREST_OPTIONS = ("trees", "max_depth", "max_fit_rows", "max_indicators")

SUMMARY_ROWS = 500


def load_extracts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load tab-separated extracts into validated, typed tables."""
    intake = Intake.for_delivery(spark, args.output, args.text, args.unquoted)
    intake.load(args.text)
    return intake.report()


def export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export an extract as tab-separated text that reads back without loss."""
    return (
        exports.export_extract(_extracts(spark, args), args.table, args.output)
        .groupBy()
        .count()
    )


def export_months(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export some months of a stored monthly output as tab-separated text."""
    months = MonthRange(args.start, args.end)
    text = exports.export_months(spark, args.store, args.table, months, args.output)
    return exports.manifest([text]).orderBy("ym")


def lapse_features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the coverage snapshot, product info, monthly extracts and product history."""
    data = _extracts(spark, args)
    store = LapseStore(spark, args.output)
    if args.database:
        source = DatabaseTable(**json.loads(args.database.read_text()))
    else:
        source = data.coverages
    months = MonthRange(args.start, args.end)
    store.run(source, data.product_sheets, args.run_date, months, args.incremental)
    return store.manifest().orderBy("output_name", "ym")


def payment_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store each policy's late and unpaid bills as known at the end of each month."""
    store = LapseStore(spark, args.output)
    months = MonthRange(args.start, args.end)
    store.store_payments(_extracts(spark, args).premium_payments, months)
    return (
        store.payments.read(months)
        .groupBy("ym")
        .sum("bills", "unpaid_bills")
        .orderBy("ym")
    )


def lapse_risk(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain the lapse forest, backtest it and score every policy in force."""
    data = _extracts(spark, args)
    return retention.run_retention(
        data, args.month, args.output, args.payments
    ).summary()


def agent_claims(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store each agent's monthly claim counts."""
    stored = features.store_agent_claims(_extracts(spark, args), args.output)
    return stored.read().groupBy("ym").sum("claims").orderBy("ym")


def model_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the model table with all four labels, from the monthly jobs' stored outputs."""
    data, lag = _extracts(spark, args), args.agent_lag
    table = features.publish_model_table(data, *args.stored, args.output, lag)
    return table.groupBy("ym").count().orderBy("ym")


def underwriting_features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the one-hot encoded model table as tab-separated text."""
    table = _build_model_table(spark, args)
    return features.run_features(table, args.output).column_counts()


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain the early-claim forest and publish it with its features and reports."""
    sizes = {name: getattr(args, name) for name in FOREST_OPTIONS}
    spec = replace(get_claim_model_spec(args.label), **sizes)
    split = TimeSplit(*args.split)
    table = _build_model_table(spark, args)
    return training.run_training(table, split, args.output, spec, args.folds).summary()


def evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Measure the latest published model on a period, without fitting anything."""
    model_path = training.ModelRun.latest(spark, args.model).model_path
    period = Period(*args.period)
    label = args.label or read_spec(spark, model_path).label
    table = _build_model_table(spark, args, period)
    reports = assessment.assess(model_path, table, period, label, args.output)
    return reports.report("months").orderBy("ym")


def score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score and route new applications with the latest published model."""
    run = training.ModelRun.latest(spark, args.model)
    table = _build_model_table(spark, args, Period(first_day(args.start), date.max))
    routes = scoring.run_scoring(
        run, table, args.start, args.tolerated_rate, args.output
    )
    return routes.groupBy("ym", "route").count().orderBy("ym", "route")


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a table current from a folder in which Parquet files arrive."""
    maintain, streamed, fixed = STREAMS[args.table]
    feed = read_parquet_stream(
        spark, args.feed, EXTRACT_SCHEMAS[streamed], args.files_per_batch
    )
    fixed_tables = map(_extracts(spark, args).table, fixed)
    return _run_stream(maintain(feed, *fixed_tables, args.output), args)


def stream_scores(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score model table rows as their Parquet files arrive, with the latest published model."""
    model = training.ModelRun.latest(spark, args.model).load_model()
    feed = read_parquet_stream(
        spark, args.feed, MODEL_TABLE_SCHEMA, args.files_per_batch
    )
    return _run_stream(underwriting.live_scores(feed, model, args.output), args)


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the result of a ready-made query as Parquet, and show its first rows."""
    return store(all_queries()[args.name].run(spark, args.data), args.output)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    parser = argparse.ArgumentParser(prog="riskframe", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Job, reads_extracts: bool = True, dated: bool = False) -> Callable:
        """Add a job with the common options, and return the function that adds its own."""
        sub = commands.add_parser(job.__name__.replace("_", "-"), help=job.__doc__)
        sub.formatter_class = argparse.RawTextHelpFormatter
        sub.set_defaults(job=job)
        sub.add_argument("--output", required=True, help="folder for the results")
        if reads_extracts:
            sub.add_argument("--data", help="folder of the Parquet extracts")
            sub.add_argument(
                "--typed", help="output of load-extracts, to use in their place"
            )
        if dated:
            sub.add_argument(
                "--run-date", type=date.fromisoformat, default=date.today()
            )
        return sub.add_argument

    def feature_command(job: Job) -> Callable:
        """Add a job that works on the model table, with the options that say where to get it."""
        option = command(job, dated=job is not model_table)
        builds_only = job is model_table
        stored = "outputs of lapse-features and agent-claims, to use in place of the coverage log"
        option(
            "--stored",
            nargs=2,
            required=builds_only,
            metavar=("LAPSE", "AGENTS"),
            help=stored,
        )
        option(
            "--agent-lag",
            type=int,
            default=0,
            help="in months; score with that of training",
        )
        if not builds_only:
            option(
                "--features",
                help="output of model-table, to use without building anything",
            )
        return option

    option = command(load_extracts, reads_extracts=False)
    option("--text", required=True, help="folder of the <name>.tsv extracts")
    option(
        "--unquoted",
        nargs="+",
        default=(),
        choices=TEXT_SCHEMAS,
        help="those that never quote",
    )

    option = command(export)
    option("table", choices=EXTRACT_SCHEMAS)

    command(agent_claims)
    feature_command(model_table)
    feature_command(underwriting_features)

    lapse_option = command(lapse_features, dated=True)
    lapse_option(
        "--database", type=Path, help="JSON file that describes a database of coverages"
    )
    lapse_option(
        "--incremental", action="store_true", help="start from the last stored snapshot"
    )
    export_option = command(export_months, reads_extracts=False)
    export_option("table", choices=exports.CONTROL_COLUMNS)
    export_option(
        "--store", required=True, help="output folder of the job that stored the table"
    )
    for option in (lapse_option, export_option, command(payment_history)):
        option("--start", type=_month, required=True, help="first month, as yyyyMM")
        option("--end", type=_month, required=True, help="last month, as yyyyMM")

    option = command(lapse_risk)
    option(
        "--month", type=_month, required=True, help="the last closed month, as yyyyMM"
    )
    option(
        "--payments", action="store_true", help="also learn from the premium payments"
    )

    option = feature_command(train)
    dates = ("TRAIN_START", "TEST_START", "TEST_END")
    option("--split", type=date.fromisoformat, nargs=3, required=True, metavar=dates)
    option("--label", choices=TARGETS, default=EARLY_CLAIM_MODEL.label)
    option("--folds", type=int, default=10)
    for name in FOREST_OPTIONS:
        option(
            f"--{name.replace('_', '-')}",
            type=int,
            default=getattr(EARLY_CLAIM_MODEL, name),
        )

    option = feature_command(evaluate)
    option("--model", required=True, help="output folder of the train command")
    option(
        "--period",
        type=date.fromisoformat,
        nargs=2,
        required=True,
        metavar=("START", "END"),
    )
    option(
        "--label",
        choices=TARGETS,
        help="by default, the one that the model was trained for",
    )

    option = feature_command(score)
    option("--model", required=True, help="output folder of the train command")
    option(
        "--start", type=_month, required=True, help="first month to score, as yyyyMM"
    )
    option(
        "--tolerated-rate",
        type=float,
        required=True,
        help="claim rate of express approvals",
    )

    table_option = command(stream)
    score_option = command(stream_scores, reads_extracts=False)
    table_option("table", choices=STREAMS)
    score_option("--model", required=True, help="output folder of the train command")
    for option in (table_option, score_option):
        option("--feed", required=True, help="folder in which the files arrive")
        option("--files-per-batch", type=int)
        option(
            "--every", help='keep running, with a batch per interval such as "1 minute"'
        )

    queries = all_queries()
    listing = "\n".join(f"{name}: {entry.purpose}" for name, entry in queries.items())
    option = command(query, reads_extracts=False)
    option("name", choices=queries, metavar="NAME", help=listing.replace("%", "%%"))
    option("--data", required=True, help="folder of the Parquet extracts")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its summary."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    with build_session() as spark:
        args.job(spark, args).show(SUMMARY_ROWS, truncate=False)


def _extracts(spark: SparkSession, args: argparse.Namespace) -> Extracts:
    if not args.data:
        raise SystemExit("This job needs --data, the folder of the Parquet extracts")
    if args.typed:
        return LoadedExtracts(spark, args.data, Intake.latest(spark, args.typed))
    return Extracts(spark, args.data)


def _build_model_table(
    spark: SparkSession, args: argparse.Namespace, only: Period | None = None
) -> DataFrame:
    if args.features:
        return features.load_latest_model_table(spark, args.features)
    as_of = (
        features.load_stored_history(spark, *args.stored)
        if args.stored
        else args.run_date
    )
    return features.build_model_table(
        _extracts(spark, args), as_of, only, args.agent_lag
    )


def _run_stream(live: LiveTable, args: argparse.Namespace) -> DataFrame:
    if args.every:
        live.follow(args.every).awaitTermination()
    else:
        live.catch_up()
    return live.read().groupBy().count()


def _month(text: str) -> int:
    try:
        return parse_month(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None
