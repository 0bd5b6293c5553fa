"""Each streaming table matches its batch equivalent, regardless of micro-batching or restarts."""

import shutil
from collections import Counter
from pathlib import Path

import pytest

from riskframe.lapse.coverage import current_covers, monthly_changes
from riskframe.lapse.riders import product_history
from riskframe.sources.extracts import Extracts
from riskframe.sources.schemas import EXTRACT_SCHEMAS, PROPOSALS_SCHEMA
from riskframe.streaming import coverage, underwriting
from riskframe.streaming.live import read_parquet_stream
from riskframe.underwriting.agents import count_claims_by_agent_month
from riskframe.underwriting.applications import get_current_versions, with_lives
from riskframe.underwriting.claims import label_claims, aggregate_labels_by_client
from riskframe.underwriting.questionnaire import questionnaire_features
from tests.builders import make_extract, collect_rows
from tests.comparison import assert_rows_equal

# (streaming job, input extracts, batch equivalent). The first input is streamed; the rest are static.
JOBS = [
    (coverage.live_monthly_changes, ["coverages"], monthly_changes),
    (
        coverage.live_product_history,
        ["coverages"],
        lambda c: product_history(monthly_changes(c)),
    ),
    (coverage.live_covers, ["coverages"], current_covers),
    (underwriting.live_questionnaire_features, ["answers"], questionnaire_features),
    (
        underwriting.live_applications,
        ["proposals", "lives"],
        lambda proposals, lives: with_lives(get_current_versions(proposals), lives),
    ),
    (
        underwriting.live_agent_claims,
        ["claims", "policies"],
        lambda *tables: count_claims_by_agent_month(label_claims(*tables)),
    ),
    (
        underwriting.live_client_labels,
        ["claims", "policies"],
        lambda *tables: aggregate_labels_by_client(label_claims(*tables)),
    ),
]


def delete_checkpoint_commit(output_dir, batch_id):
    """Delete a commit file to simulate a crash between writing a batch and committing it."""
    commits_dir = output_dir / "checkpoint" / "commits"
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("live", "inputs", "batch"), JOBS, ids=[job[0].__name__ for job in JOBS]
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, rough_dir, tmp_path, live, inputs, batch
):
    source_df, *static_dfs = map(Extracts(spark, rough_dir).table, inputs)
    first_file, *remaining_files = sorted(
        Path(rough_dir, f"{inputs[0]}.parquet").iterdir()
    )
    input_dir = tmp_path / "feed"
    output_dir = tmp_path / "output"
    input_dir.mkdir()

    def ingest_files(files):
        for file in files:
            shutil.copy(file, input_dir)
        stream = read_parquet_stream(
            spark, str(input_dir), EXTRACT_SCHEMAS[inputs[0]], files_per_batch=1
        )
        return live(stream, *static_dfs, str(output_dir)).catch_up()

    ingest_files([first_file])
    delete_checkpoint_commit(output_dir, 0)
    result = ingest_files(remaining_files).drop("changes")
    assert_rows_equal(
        result.collect(),
        batch(source_df, *static_dfs).select(*result.columns).collect(),
    )


def test_new_proposal_version_deletes_removed_lives(spark, tmp_path):
    life_rows = [(10, 1, 1), (11, 1, 2), (20, 2, 1), (30, 3, 1)]
    lives = make_extract(spark, "lives", "la_info_id proposal_id life_seq", life_rows)
    input_dir = str(tmp_path / "feed")

    def ingest_and_get_life_ids(version):
        defaults = {"proposal_num": 7, "updated_date": "2019-01-01"}
        proposal = make_extract(
            spark, "proposals", "proposal_id", [(version,)], **defaults
        )
        proposal.write.mode("append").parquet(input_dir)
        stream = read_parquet_stream(spark, input_dir, PROPOSALS_SCHEMA)
        live_table = underwriting.live_applications(
            stream, lives, str(tmp_path / "output")
        )
        return sorted(row.la_info_id for row in live_table.catch_up().collect())

    assert [ingest_and_get_life_ids(version) for version in (1, 3, 2, 4)] == [
        [10, 11],
        [30],
        [30],
        [],
    ]


@pytest.mark.parametrize("live", [coverage.live_monthly_changes, coverage.live_covers])
def test_running_stream_starts_empty_and_processes_new_files(spark, tmp_path, live):
    input_dir = tmp_path / "feed"
    input_dir.mkdir()
    stream = read_parquet_stream(spark, str(input_dir), EXTRACT_SCHEMAS["coverages"])
    live_table = live(stream, str(tmp_path / "output"))
    assert live_table.read().isEmpty() and live_table.catch_up().isEmpty()

    query = live_table.follow("100 milliseconds")
    try:
        columns = "change_id policyid life crtable datime"
        change = make_extract(
            spark, "coverages", columns, [(1, 1, 1, "UL1", "2019-01-01")]
        )
        change.write.mode("append").parquet(str(input_dir))
        query.processAllAvailable()
        assert collect_rows(live_table.read(), "change_id") == {(1,): 1}
    finally:
        query.stop()


def test_catch_up_stores_one_row_per_key(spark, rough_dir, tmp_path):
    stream = read_parquet_stream(
        spark, f"{rough_dir}/coverages.parquet", EXTRACT_SCHEMAS["coverages"], 1
    )
    result = coverage.live_product_history(stream, str(tmp_path)).catch_up()
    assert set(
        collect_rows(
            spark.read.parquet(*result.inputFiles()), "ym", "policyid"
        ).values()
    ) == {1}


def test_multi_month_batch_limits_files_per_partition(
    spark, tiny_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    changes = Extracts(spark, tiny_dir).coverages.where("year(datime) = 2019")
    changes.repartition(8).write.parquet(str(tmp_path / "feed"))
    stream = read_parquet_stream(spark, str(tmp_path / "feed"), changes.schema)
    result = coverage.live_monthly_changes(stream, str(tmp_path), writers=2).catch_up()
    assert max(Counter(Path(file).parent for file in result.inputFiles()).values()) == 2
