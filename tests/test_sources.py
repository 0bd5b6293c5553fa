"""Tests for reading and writing delimited text files."""

import csv
import random
from collections import Counter
from datetime import datetime
from itertools import product
from uuid import uuid4

import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from riskframe.sources.delimited import (
    read_delimited,
    read_text_extract,
    write_delimited,
)
from riskframe.sources.records import read_records
from riskframe.sources.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, schema
from tests.builders import collect_as_dict, get_physical_plan, collect_rows, table

EVENTS_SCHEMA = schema(id=LONG, at=TIMESTAMP, note=TEXT)

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "DTH ",
    "\t",
    "a\r\nb",
    "\n",
    "\r",
    '"',
    '""',
    "\\",
    '\\"',
]
EDGE_CASE_STRINGS += ["#x", "\x00", "\ufeffx", "e\u0301", "\u00e9", "x" * 20_000]


def assert_export_round_trip(spark, df, path, sep="\t"):
    write_delimited(df, str(path), sep, mode="overwrite")
    assert collect_rows(
        read_delimited(spark, str(path), df.schema, sep)
    ) == collect_rows(df)


@pytest.mark.parametrize("sep", ["\t", ","])
def test_export_round_trips_edge_case_strings(spark, tmp_path, sep):
    df = table(spark, "a string, b string", product(EDGE_CASE_STRINGS, repeat=2))
    assert_export_round_trip(spark, df, tmp_path, sep)


@given(
    st.lists(st.tuples(st.none() | st.text(), st.none() | st.datetimes()), min_size=30)
)
def test_export_overwrite_round_trips_arbitrary_strings_and_timestamps(
    spark, tmp_path, rows
):
    assert_export_round_trip(
        spark, table(spark, "note string, at timestamp_ntz", rows), tmp_path
    )


def test_read_delimited_rejects_header_mismatch(spark, tmp_path):
    path = str(tmp_path / "export")
    write_delimited(table(spark, "a string, b string", [("1", "2")]), path)
    with pytest.raises((Py4JJavaError, PySparkException), match="header"):
        read_delimited(spark, path, schema(b=TEXT, a=TEXT)).collect()


def read_lines(spark, directory, *lines, layout=EVENTS_SCHEMA, **options):
    path = directory / f"{uuid4().hex}.tsv"
    path.write_text("\n".join(lines))
    return read_text_extract(spark, str(path), layout, **options)


def test_extract_headers_match_in_any_case_and_order(spark, tmp_path):
    lines = [
        "NOTE\tExtra\tAt\tID",
        "DTH \tx\t2019-03-10 02:30:00\t3.0",
        '"a\tb\nc"\t\tNA\t4',
    ]
    lines += ['"NA"\t\t\t5', '""\t\t2019-01-01\t6']
    assert collect_as_dict(read_lines(spark, tmp_path, *lines), "id", "at", "note") == {
        3: (datetime(2019, 3, 10, 2, 30), "DTH "),
        4: (None, "a\tb\nc"),
        5: (None, None),
        6: (datetime(2019, 1, 1), None),
    }


def test_read_by_position_ignores_header_names(spark, tmp_path):
    df = read_lines(
        spark, tmp_path, "x\tx\t\tmore", "1\t\thello\tignored", by_position=True
    )
    assert collect_rows(df) == {(1, None, "hello"): 1}


@pytest.mark.parametrize("note", ["x", "a\tb", "two\nlines"])
def test_large_file_is_read_by_multiple_tasks(spark, tmp_path, configure, note):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines = ["id\tat\tnote", *(f'{row_id}\t\t"{note}"' for row_id in range(2000))]
    df = read_lines(spark, tmp_path, *lines)
    assert max(collect_rows(df, F.spark_partition_id()).values()) < 1000
    assert collect_rows(df) == {(row_id, None, note): 1 for row_id in range(2000)}
    assert ("Exchange" in get_physical_plan(df)) == ("\n" in note)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_edge_case_strings_are_preserved_across_input_splits(
    spark, tmp_path, configure, ending
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "97",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng = random.Random(0)
    tokens = ['"', '""', "\n", "\r\n", "\r", "\t", "x", " ", "é"]
    notes = ["".join(rng.choices(tokens, k=rng.choice((1, 3, 8)))) for _ in range(300)]
    rows = [*zip(notes, reversed(notes)), ("many lines\n" * 50, "x")]
    with (tmp_path / "notes.tsv").open("w", newline="") as file:
        writer = csv.writer(
            file, delimiter="\t", lineterminator=ending, quoting=csv.QUOTE_ALL
        )
        writer.writerows([("A", "B"), *rows])
    df = read_text_extract(spark, str(tmp_path), schema(a=TEXT, b=TEXT))
    assert collect_rows(df) == Counter(rows)


@pytest.mark.parametrize("note", ['"5 ft', '"5" ft'])
def test_malformed_quote_raises_unless_quoting_is_disabled(spark, tmp_path, note):
    lines = ["id\tat\tnote", f"1\t\t{note}", "2\t\tsecond", "3\t\tthird"]
    with pytest.raises(PySparkException, match="Malformed record"):
        read_lines(spark, tmp_path, *lines).collect()
    unquoted_df = read_lines(spark, tmp_path, *lines, quoted=False)
    assert collect_as_dict(unquoted_df, "id", "note") == {
        1: note,
        2: "second",
        3: "third",
    }


def test_quote_inside_unquoted_field_is_literal(spark, tmp_path):
    lines = ["id\tat\tnote", '1\t\t5"10', '2\t\t"x\r\ny"\r', '3\t\t6"1\r']
    actual = collect_as_dict(read_lines(spark, tmp_path, *lines), "id", "note")
    assert actual == {1: '5"10', 2: "x\r\ny", 3: '6"1'}


def test_keeps_rows_of_empty_fields_and_skips_blank_lines(spark, tmp_path):
    df = read_lines(spark, tmp_path, "\ufeffid\tat\tnote", "\t\t", "", "1\t\tx", "")
    assert collect_rows(df) == {(None, None, None): 1, (1, None, "x"): 1}


def test_inconsistent_headers_across_files_raise(spark, tmp_path):
    (tmp_path / "1.tsv").write_text("a\tb\nx\ty")
    (tmp_path / "2.tsv").write_text("b\ta\ny\tx")
    with pytest.raises(PySparkException, match="Malformed record"):
        read_text_extract(spark, str(tmp_path), schema(a=TEXT, b=TEXT)).collect()


def test_nan_is_read_as_null(spark, tmp_path):
    df = read_lines(
        spark, tmp_path, "amount", "NaN", "1.5", layout=schema(amount=DOUBLE)
    )
    assert collect_rows(df) == {(None,): 1, (1.5,): 1}


@pytest.mark.parametrize("by_position", [False, True])
def test_missing_column_raises(spark, tmp_path, by_position):
    with pytest.raises(ValueError, match="note"):
        read_lines(spark, tmp_path, "id\tat", "1\t", by_position=by_position)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("line", ["1\t2019-02-30\tx", "1\t2019\tx", "1.5\t\tx"])
def test_malformed_value_raises(spark, tmp_path, configure, ansi, line):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(PySparkException, match="Malformed"):
        read_lines(spark, tmp_path, "id\tat\tnote", line).collect()


def test_sparse_multiline_records_do_not_trigger_full_shuffle(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "32k",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
    notes = [(str(n), "a\n" * 120 if n % 1000 == 0 else "plain") for n in range(20_000)]
    with (tmp_path / "notes.tsv").open("w", newline="") as file:
        csv.writer(file, delimiter="\t").writerows([("id", "note"), *notes])

    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        records = read_records(spark, str(tmp_path), "\t")[1].collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(tuple(row.fields) for row in records) == sorted(notes)

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    assert (
        sum(
            status_store.lastStageAttempt(stage).shuffleWriteRecords()
            for stage in stages
        )
        < 200
    )
