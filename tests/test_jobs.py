"""Tests for the scheduled jobs, run through the CLI where a command exists."""

import csv
import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from riskframe.cli import build_parser
from riskframe.models.encoding import Vocabulary
from riskframe.models.forest import RiskModel
from riskframe.models.validation import TimeSplit
from riskframe.plans.features import load_latest_features, load_latest_model_table
from riskframe.plans.intake import Intake, LoadedExtracts, TextExtract
from riskframe.plans.retention import RetentionRun
from riskframe.queries.claims import CLIENT_LABELS_SQL
from riskframe.queries.coverage import COVERAGE_SNAPSHOT_SQL, LAPSE_FEATURE_RUN_SQL
from riskframe.queries.history import AGENT_MONTHLY_CLAIMS_SQL
from riskframe.queries.lapses import POLICY_MONTH_PANEL_SQL, lapse_model
from riskframe.sources.delimited import write_delimited
from riskframe.sources.extracts import Extracts
from riskframe.underwriting.applications import (
    build_application_spine,
    with_age_and_bmi,
)
from riskframe.underwriting.features import model_table
from riskframe.underwriting.labels import build_flagged_applications
from tests.builders import collect_as_dict, collect_rows
from tests.comparison import assert_rows_equal, compute_roc_auc, run_sql
from tests.databases import load_changes

RUN_DATE = date(2021, 7, 1)
SPLIT_DATES = (date(2017, 1, 1), date(2019, 1, 1), date(2019, 6, 1))


@pytest.fixture(scope="module")
def run(spark, shared_features):
    def run_command(command):
        args = build_parser().parse_args(command.split())
        return args.job(spark, args)

    return run_command


@pytest.fixture(scope="module")
def trained(run, tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("model")
    split = " ".join(map(str, SPLIT_DATES))
    options = f"--run-date {RUN_DATE} --split {split} --trees 10 --folds 3"
    run(f"train --data {tiny_dir} --output {output_dir} {options}")
    return str(output_dir)


def test_cli_rejects_invalid_month_before_running_job(run, capsys):
    with pytest.raises(SystemExit):
        run("lapse-features --data in --output out --start 201913 --end 202001")
    assert "not a valid yyyyMM month" in capsys.readouterr().err


def test_lapse_features_job_reads_coverages_from_database(
    spark, run, tiny_dir, tmp_path
):
    connection = load_changes(Extracts(spark, tiny_dir).coverages)
    source = {"name": "changes", "primary_key": "change_id", "date_column": "datime"}
    (tmp_path / "source.json").write_text(
        json.dumps({"connection": connection, **source})
    )

    options = f"--run-date {RUN_DATE} --start 202105 --end 202106 --database {tmp_path}/source.json"
    manifest_df = run(f"lapse-features --data {tiny_dir} --output {tmp_path} {options}")
    expected = run_sql(f"FROM ({LAPSE_FEATURE_RUN_SQL}) WHERE ym >= 202105", tiny_dir)
    assert_rows_equal(manifest_df.collect(), expected)


def test_lapse_risk_scores_in_force_policies_and_runs_backtest(
    spark, run, tiny_dir, tmp_path
):
    summary = run(
        f"lapse-risk --data {tiny_dir} --output {tmp_path} --month 202106"
    ).first()
    latest_run = RetentionRun.latest(spark, str(tmp_path))
    scores = latest_run.table("scores").collect()
    in_force_sql = (
        f"SELECT policyid, ym, sumins FROM ({POLICY_MONTH_PANEL_SQL}) WHERE ym = 202106"
    )
    assert_rows_equal([row[:3] for row in scores], run_sql(in_force_sql, tiny_dir))
    assert summary.expected_lapses == pytest.approx(sum(row.risk_pct for row in scores))

    backtest_scores = [
        (row.risk_pct, row.lapsed) for row in lapse_model(spark, tiny_dir).collect()
    ]
    assert summary.backtest_auc == pytest.approx(compute_roc_auc(backtest_scores))
    decile_totals = (
        latest_run.table("backtest_deciles").groupBy().sum("total", "positives").first()
    )
    assert decile_totals == (len(backtest_scores), summary.backtest_lapses)


def test_export_rerun_overwrites_only_its_own_output(spark, run, tiny_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    counts = [
        run(f"export answers --data {tiny_dir} --output {tmp_path}").first()
        for _ in "12"
    ]
    assert counts == [(Extracts(spark, tiny_dir).answers.count(),)] * 2
    assert (tmp_path / "notes.txt").exists()


def test_agent_claims_preserves_partitions_without_applications(
    spark, run, tiny_dir, tmp_path
):
    existing_df = spark.range(1).selectExpr("id AS agent_code", "5L AS claims")
    existing_df.write.parquet(f"{tmp_path}/agent_monthly_claims/ym=200001")
    totals = collect_as_dict(
        run(f"agent-claims --data {tiny_dir} --output {tmp_path}"), "ym", "sum(claims)"
    )
    sql = f"SELECT ym, sum(claims) FROM ({AGENT_MONTHLY_CLAIMS_SQL}) GROUP BY ym"
    assert totals == {200001: 5, **dict(run_sql(sql, tiny_dir))}


def test_stream_command_processes_all_available_files(run, rough_dir, tmp_path):
    options = (
        f"--data {rough_dir} --feed {rough_dir}/claims.parquet --files-per-batch 2"
    )
    summary = run(f"stream client-labels --output {tmp_path} {options}").first()
    assert summary == (len(run_sql(CLIENT_LABELS_SQL, rough_dir)),)


def test_rejected_rows_are_quarantined_with_reason(spark, tmp_path):
    header = "CUSTOMER_ID\tCLIENT_CODE\tDOB\tHEIGHT\tWEIGHT\tAVERAGE_INCOME\tGENDER\tMARRIED_STATUS"
    lines = [
        "1\t7\t1980-01-01\t\t\t\tF\t ",
        "2\t7\t1985-02-30\t\t\t\tM\tNA",
        "3\tNA\t\t\t\t\t\tS",
    ]
    (tmp_path / "customer_records.tsv").write_text("\n".join([header, *lines]))
    extract = TextExtract(
        "customer_records", ("client_code", "gender"), keyed_dates=("dob",)
    )
    intake = Intake(spark, str(tmp_path / "typed"), [extract])
    for _ in range(2):
        intake.load(str(tmp_path))

    loaded = collect_as_dict(
        intake.loaded("customer_records"), "customer_id", "dob", "married_status"
    )
    assert loaded == {1: (datetime(1980, 1, 1), " "), 2: (None, None)}
    rejected = collect_as_dict(
        intake.rejected("customer_records"), "customer_id", "reason"
    )
    assert rejected == {3: "missing client_code, missing gender"}
    assert ("customer_records", "dob", 2, 1, 1) in collect_rows(intake.report())


def test_failed_load_preserves_previous_tables(spark, tmp_path):
    tsv_path = tmp_path / "client_occupations.tsv"
    intake = Intake(spark, str(tmp_path / "typed"), [TextExtract("client_occupations")])
    tsv_path.write_text("CLNTNUM\tCLEANED_OCCPCODE\n7\tBA01")
    intake.load(str(tmp_path))
    tsv_path.write_text("CLNTNUM\tCLEANED_OCCPCODE\n8\tBA01\tone field too many")
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        intake.load(str(tmp_path))
    assert collect_rows(intake.loaded("client_occupations")) == {("7", "BA01"): 1}


def test_downstream_jobs_read_loaded_text_extracts(spark, run, tiny_dir, tmp_path):
    original = Extracts(spark, tiny_dir)
    for name in ("proposals", "lives", "customer_records", "coverages"):
        run(f"export {name} --data {tiny_dir} --output {tmp_path}")
    run(f"load-extracts --text {tmp_path} --output {tmp_path}/typed")

    def build_applications(extracts):
        # Exams are tested separately, and the birth date is compared in its parsed form.
        return with_age_and_bmi(build_application_spine(extracts)).drop("exams", "dob")

    loaded = LoadedExtracts(spark, tiny_dir, Intake.latest(spark, f"{tmp_path}/typed"))
    assert collect_rows(build_applications(loaded)) == collect_rows(
        build_applications(original).replace(["", "NA"], None)
    )

    options = (
        f"--typed {tmp_path}/typed --run-date {RUN_DATE} --start 202106 --end 202106"
    )
    manifest_df = run(
        f"lapse-features --data {tiny_dir} --output {tmp_path}/lapse {options}"
    )
    expected = run_sql(f"FROM ({LAPSE_FEATURE_RUN_SQL}) WHERE ym = 202106", tiny_dir)
    assert_rows_equal(manifest_df.collect(), expected)


def test_exam_flags_round_trip_through_tsv_and_require_exams_file(
    spark, run, small_dir, tmp_path
):
    def collect_flags(extracts):
        return collect_rows(
            build_flagged_applications(extracts), "la_info_id", "me_requested"
        )

    def load_extracts():
        run(f"load-extracts --text {tmp_path}/text --output {tmp_path}/typed")
        return LoadedExtracts(
            spark, small_dir, Intake.latest(spark, f"{tmp_path}/typed")
        )

    original = Extracts(spark, small_dir)
    write_delimited(original.lives.drop("exams"), f"{tmp_path}/text/lives.tsv")
    without_exams = load_extracts()
    assert (
        build_application_spine(without_exams).count()
        == build_application_spine(original).count()
    )
    with pytest.raises(Exception, match="without exams.tsv"):
        collect_flags(without_exams)
    with pytest.raises(Exception, match="exams.tsv"):
        Intake.of(spark, f"{tmp_path}/typed", "lives", "exams").load(f"{tmp_path}/text")

    run(f"export lives --data {small_dir} --output {tmp_path}/text")
    assert collect_flags(load_extracts()) == collect_flags(original) and any(
        flag for _, flag in collect_flags(original)
    )


@pytest.fixture(scope="module")
def stored(run, tiny_dir, tmp_path_factory):
    """Return a directory of monthly job outputs, with the derived model table under ``table``."""
    output_dir = tmp_path_factory.mktemp("stored")
    data_option = f"--data {tiny_dir}"
    date_options = f"--run-date {RUN_DATE} --start 202105 --end 202106"
    run(f"lapse-features {data_option} --output {output_dir} {date_options}")
    run(f"agent-claims {data_option} --output {output_dir}")
    run(
        f"model-table {data_option} --stored {output_dir} {output_dir} --output {output_dir}/table"
    )
    return output_dir


def test_model_table_from_stored_outputs_matches_raw_build(spark, stored, tiny_dir):
    published_df = load_latest_model_table(spark, f"{stored}/table")
    expected_df = model_table(Extracts(spark, tiny_dir), RUN_DATE).select(
        published_df.columns
    )
    assert_rows_equal(published_df.collect(), expected_df.collect())


def test_model_table_requires_stored_snapshot(run, stored, tiny_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="No coverage snapshot"):
        run(
            f"model-table --data {tiny_dir} --stored {tmp_path} {stored} --output {tmp_path}/table"
        )


def test_evaluate_does_not_refit_or_modify_model(
    run, trained, stored, tmp_path, monkeypatch
):
    def get_model_mtimes():
        return {path: path.stat().st_mtime_ns for path in Path(trained).rglob("*")}

    for estimator_cls in (RiskModel, Vocabulary, Estimator):
        monkeypatch.delattr(estimator_cls, "fit")
    mtimes_before = get_model_mtimes()
    options = (
        f"--model {trained} --features {stored}/table --period 2019-06-01 2020-06-01"
    )
    first, second = (
        run(f"evaluate {options} --output {tmp_path}").collect() for _ in "12"
    )
    assert_rows_equal(first, second)
    assert len(first) == 12 and get_model_mtimes() == mtimes_before
    reports = {path.name for path in (tmp_path / "version=2").iterdir()}
    assert reports == {"scores", "months", "deciles", "confusion"}


def test_exports_only_requested_months(run, stored, tmp_path):
    options = f"--store {stored} --output {tmp_path} --start 202106 --end 202107"
    assert [
        row.ym for row in run(f"export-months product_history {options}").collect()
    ] == [202106]


def test_load_rejects_directory_without_extracts(run, tmp_path):
    with pytest.raises(FileNotFoundError, match="no known extract"):
        run(f"load-extracts --text {tmp_path} --output {tmp_path}/typed")


def test_rerun_replaces_encoded_feature_table(spark, run, tiny_dir, tmp_path):
    command = f"underwriting-features --data {tiny_dir} --output {tmp_path} --run-date {RUN_DATE}"
    run(command)
    counts = collect_as_dict(run(command), "column_name", "non_null_count")
    stored_features = load_latest_features(spark, str(tmp_path))

    records = []
    for path in Path(stored_features.folder, "table.tsv").glob("*.csv"):
        with path.open(newline="") as file:
            records += csv.DictReader(file, delimiter="\t")
    assert len(records) == model_table(Extracts(spark, tiny_dir), RUN_DATE).count()
    assert counts == dict.fromkeys(records[0], len(records))
    for record in records:
        assert (
            sum(int(record[name]) for name in stored_features.vocabulary.indicators)
            == 5
        )


def test_batch_and_streaming_scores_match(spark, run, trained, tiny_dir, tmp_path):
    options = f"--model {trained} --run-date {RUN_DATE} --tolerated-rate 0.1"
    for start_month in (201906, 202001):
        run(
            f"score --data {tiny_dir} --output {tmp_path} --start {start_month} {options}"
        )

    incoming_df = model_table(Extracts(spark, tiny_dir), RUN_DATE).where("ym >= 201906")
    for predicate in ("life_seq = 1", "life_seq <> 1"):
        incoming_df.where(predicate).write.mode("append").parquet(f"{tmp_path}/feed")
        run(
            f"stream-scores --model {trained} --feed {tmp_path}/feed --output {tmp_path}/live"
        )

    columns = ("proposal_num", "life_seq", "ym", "risk_pct")
    batch_scores, routed_scores, streamed_scores = (
        collect_rows(spark.read.parquet(f"{tmp_path}/{name}"), *columns)
        for name in ("scores", "routes", "live/table")
    )
    assert batch_scores == routed_scores == streamed_scores
    assert batch_scores.total() == incoming_df.count()
