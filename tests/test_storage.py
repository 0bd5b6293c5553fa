"""Tests for table state after reruns, failed writes and replayed batches."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskframe.sources.files import Location
from riskframe.sources.monthly import MonthlyTable, MonthlyText
from riskframe.sources.schemas import INT, LONG, TEXT, schema
from riskframe.sources.scratch import CHECKPOINT_DIR_CONF, materialize, get_shared_dir
from riskframe.sources.upserts import UpsertTable, combine, keep_latest, keep_latest_set
from riskframe.sources.versions import VersionedDirectory
from tests.builders import collect_as_dict, collect_rows, count_shuffled_rows, table

NOTES_SCHEMA = schema(ym=INT, note=TEXT)
STATES_SCHEMA = schema(k=INT, t=INT, v=TEXT)


def inject_write_failure(df, column):
    """Replace the column with an expression that raises when the DataFrame is written."""
    return df.repartition(2).withColumn(column, F.raise_error("stopped").cast("string"))


@pytest.fixture
def notes(spark, tmp_path):
    monthly_table = MonthlyTable(spark, str(tmp_path), NOTES_SCHEMA)
    rows = [(201901, "a"), (201902, "b"), (201903, "c")]
    monthly_table.replace(table(spark, NOTES_SCHEMA, rows), [201901, 201902, 201903])
    return monthly_table


def test_rerun_overwrites_target_partitions_and_clears_those_without_rows(
    spark, notes, tmp_path
):
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "ym=201903").iterdir()
    }
    for _ in range(2):
        notes.replace(
            table(spark, NOTES_SCHEMA, [(201901, "new"), (201903, "unasked")]),
            [201901, 201902],
        )
        assert collect_as_dict(notes.read(), "ym", "note") == {
            201901: "new",
            201903: "c",
        }
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes


def test_failed_rerun_preserves_existing_partitions(spark, notes):
    with pytest.raises(PySparkException, match="stopped"):
        notes.replace(
            inject_write_failure(table(spark, NOTES_SCHEMA, [(201901, "new")]), "note"),
            [201901, 201902],
        )
    assert collect_as_dict(notes.read(), "ym", "note") == {
        201901: "a",
        201902: "b",
        201903: "c",
    }


def test_read_prunes_unrequested_partitions(notes, tmp_path):
    # Corrupt this partition so that any attempt to read it fails.
    for path in (tmp_path / "ym=201901").glob("*.parquet"):
        path.write_text("not parquet")
    assert collect_rows(notes.read([201902, 202001])) == {(201902, "b"): 1}
    assert collect_rows(notes.read_latest()) == {(201903, "c"): 1}


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing = MonthlyTable(spark, str(tmp_path / "nothing"), NOTES_SCHEMA)
    for df in (missing.read(), missing.read([201901]), missing.read_latest()):
        assert df.isEmpty() and df.dtypes == [("ym", "int"), ("note", "string")]


def test_latest_ignores_uncommitted_versions(spark, tmp_path):
    versions = VersionedDirectory(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versions.latest()
    with versions.publish() as first:
        Path(first).mkdir()
    with pytest.raises(KeyboardInterrupt), versions.publish() as uncommitted:
        Path(uncommitted).mkdir()
        raise KeyboardInterrupt
    assert versions.latest() == first
    with versions.publish() as third:
        Path(third).mkdir()
    assert versions.latest() == third != uncommitted


def test_upserts_keep_latest_record_across_replays_and_compaction(spark, tmp_path):
    states = UpsertTable(
        spark, str(tmp_path), STATES_SCHEMA, keep_latest(["k"], ["t"]), compact_after=2
    )
    assert states.read().isEmpty()
    states.replace(table(spark, STATES_SCHEMA, [(1, 5, "base"), (2, 5, "base")]))
    batch = table(
        spark, STATES_SCHEMA, [(1, 4, "stale"), (2, 6, "newer"), (3, 1, "inserted")]
    )
    for _ in range(3):
        states.upsert(batch)
        assert collect_as_dict(states.read(), "k", "v") == {
            1: "base",
            2: "newer",
            3: "inserted",
        }
    assert len({Path(file).parent for file in states.read().inputFiles()}) == 2


def test_failed_upsert_preserves_previous_state(spark, tmp_path):
    states = UpsertTable(spark, str(tmp_path), STATES_SCHEMA, keep_latest(["k"]))
    states.upsert(table(spark, STATES_SCHEMA, [(1, 1, "first")]))
    second_batch = table(spark, STATES_SCHEMA, [(1, 0, "second")])
    with pytest.raises(PySparkException, match="stopped"):
        states.upsert(inject_write_failure(second_batch, "v"))
    assert collect_as_dict(states.read(), "k", "v") == {1: "first"}
    states.upsert(second_batch)
    assert collect_as_dict(states.read(), "k", "v") == {1: "second"}


def test_keep_latest_set_replaces_all_rows_for_key(spark, tmp_path):
    states = UpsertTable(spark, str(tmp_path), STATES_SCHEMA, keep_latest_set(["k"]))
    states.upsert(
        table(
            spark, STATES_SCHEMA, [(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (2, 2, "d")]
        )
    )
    states.upsert(table(spark, STATES_SCHEMA, [(1, 1, "e")]))
    assert collect_rows(states.read(), "k", "v") == {
        (1, "e"): 1,
        (2, "c"): 1,
        (2, "d"): 1,
    }


def test_upsert_with_batch_id_is_idempotent_after_compaction(spark, tmp_path):
    counts_schema = schema(k=INT, n=LONG)
    counts = UpsertTable(
        spark, str(tmp_path), counts_schema, combine(["k"], n=F.sum), compact_after=1
    )
    for batch_id in (0, 0, 1, 1, 2):
        counts.upsert(table(spark, counts_schema, [(7, 10**batch_id)]), batch_id)
    assert collect_rows(counts.read()) == {(7, 111): 1}


def test_small_batches_are_compacted_without_rewriting_base_snapshot(spark, tmp_path):
    counts_schema = schema(k=INT, n=LONG)
    counts = UpsertTable(
        spark, str(tmp_path), counts_schema, combine(["k"], n=F.sum), compact_after=2
    )
    all_keys_df = table(spark, counts_schema, [(k, 1) for k in range(100)])

    def get_scanned_versions():
        return {Path(file).parent.name for file in counts.read().inputFiles()}

    counts.replace(all_keys_df)
    for batch_id in (0, 1, 1, 2):
        counts.upsert(table(spark, counts_schema, [(7, 10)]), batch_id)
    assert "version=1" in get_scanned_versions() and len(get_scanned_versions()) == 2
    assert collect_as_dict(counts.read(), "k", "n") == {
        **dict.fromkeys(range(100), 1),
        7: 31,
    }

    counts.upsert(all_keys_df, 3)
    assert len(get_scanned_versions()) == 1
    assert collect_as_dict(counts.read(), "k", "n") == {
        **dict.fromkeys(range(100), 2),
        7: 32,
    }


def test_read_after_small_batch_shuffles_only_changed_keys(spark, tmp_path):
    counts_schema = schema(k=INT, n=LONG)
    counts = UpsertTable(spark, str(tmp_path), counts_schema, combine(["k"], n=F.sum))
    counts.replace(table(spark, counts_schema, [(k, 1) for k in (None, *range(1000))]))
    counts.upsert(table(spark, counts_schema, [(None, 10), (7, 10), (-1, 10)]))
    current = counts.read()
    assert dict(current.collect()) == {
        **dict.fromkeys(range(1000), 1),
        None: 11,
        7: 11,
        -1: 10,
    }
    assert count_shuffled_rows(current) <= 5


def test_writer_lists_existing_versions_only_once(spark, tmp_path, monkeypatch):
    states = UpsertTable(spark, str(tmp_path), STATES_SCHEMA, keep_latest(["k"]))
    reader = UpsertTable(spark, str(tmp_path), STATES_SCHEMA, keep_latest(["k"]))
    states.upsert(table(spark, STATES_SCHEMA, [(1, 1, "first")]), 0)
    assert collect_as_dict(reader.read(), "k", "v") == {1: "first"}
    with monkeypatch.context() as patch:
        patch.delattr(Location, "names")
        states.upsert(table(spark, STATES_SCHEMA, [(1, 1, "second")]), 1)
    assert collect_as_dict(reader.read(), "k", "v") == {1: "second"}


def test_monthly_text_round_trips_and_overwrites_by_partition(spark, tmp_path):
    text_table = MonthlyText(spark, str(tmp_path), NOTES_SCHEMA)
    edge_case_rows = [
        (201901, note) for note in (None, "", "NA", ' "é"\t', "a\r\nb", "note")
    ]
    initial_df = table(
        spark, NOTES_SCHEMA, [*edge_case_rows, (201902, "b"), (201903, "c")]
    )
    text_table.replace(initial_df, [201901, 201902, 201903])
    text_table.replace(table(spark, NOTES_SCHEMA, [(201902, "new")]), [201902, 201903])
    assert collect_rows(text_table.read()) == dict.fromkeys(
        [*edge_case_rows, (201902, "new")], 1
    )
    assert {path.read_text().split("\n")[0] for path in tmp_path.glob("*/*.csv")} == {
        "ym\tnote"
    }


def test_materialize_writes_to_shared_dir(spark):
    materialized = materialize(spark.range(3), "numbers")
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert materialized.count() == 3
    assert all(shared_dir in file for file in materialized.inputFiles())


def test_shared_warehouse_is_required_without_checkpoint_dir(spark):
    def make_fake_session(master, conf):
        sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf=conf, sparkContext=sc, _jvm=spark._jvm, _jsc=spark._jsc
        )

    local_conf, hdfs_conf = (
        {"spark.sql.warehouse.dir": d} for d in ("/house", "hdfs://localhost/house")
    )
    assert (
        get_shared_dir(make_fake_session("local[2]", local_conf)) == "/house/_scratch"
    )
    assert (
        get_shared_dir(make_fake_session("yarn", hdfs_conf))
        == "hdfs://localhost/house/_scratch"
    )
    assert (
        get_shared_dir(
            make_fake_session("yarn", local_conf | {CHECKPOINT_DIR_CONF: "/shared"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_dir(make_fake_session("yarn", local_conf))
