"""Test suffix merge sort and deduplication against a plain sort and a brute-force window index."""

import os.path
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import parcels
from riskframe.llm.sorted_runs import FrontCoded, merge_runs
from riskframe.llm.suffix_dedup import remove_earlier_strings
from tests.llm.samples import documents, sort_rows, make_edge_case_rows, generate_text


def brute_force(rows, length):
    texts = [
        (float("inf") if i is None else i, (text or "").encode()) for i, text in rows
    ]
    earliest = {}
    for rank, text in sorted(texts):
        for start in range(len(text) - length + 1):
            earliest.setdefault(text[start : start + length], rank)
    for (doc_id, _), (rank, text) in zip(rows, texts):
        removed = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if earliest[text[start : start + length]] < rank:
                removed[start : start + length] = b"\x01" * length
        retained = bytes(
            byte for byte, is_removed in zip(text, removed) if not is_removed
        )
        yield doc_id, len(text), sum(removed), (b"\x00" + removed).count(
            b"\x00\x01"
        ), retained


def assert_exact(spark, rows, length, clashing=False, **options):
    result = remove_earlier_strings(
        documents(spark, rows, clashing=clashing), length, **options
    )
    actual = [
        (r.doc_id, r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept))
        for r in result.collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, length))
    return actual


STRINGS = st.lists(st.sampled_from([0, 1, 255]), min_size=5, max_size=5).map(bytes)


@settings(max_examples=300)
@given(st.lists(st.lists(STRINGS, max_size=9).map(sorted), min_size=1, max_size=11))
def test_loser_tree_returns_sort_order_and_common_prefix_lengths(runs):
    matrices = [np.frombuffer(b"".join(run), np.uint8).reshape(-1, 5) for run in runs]
    encoded = FrontCoded.joined(list(map(FrontCoded.of, matrices)))
    assert (encoded.decoded() == np.concatenate(matrices)).all()

    order, lcp_lengths = merge_runs(encoded, list(map(len, runs)))
    strings = [string for run in runs for string in run]
    merged = [strings[i] for i in order]
    assert merged == sorted(strings) and sorted(order) == list(range(len(strings)))
    assert list(lcp_lengths) == [
        len(os.path.commonprefix(p)) for p in zip([b"", *merged], merged)
    ]


@pytest.mark.parametrize("frequent_seed", [2, 5, 10_000])
@pytest.mark.parametrize("length", [2, 13])
def test_binary_alphabet_matches_reference(spark, length, frequent_seed):
    rng = random.Random(length)
    rows = [(i, "".join(rng.choices("a\x00", k=rng.randint(0, 90)))) for i in range(60)]
    assert_exact(spark, rows, length, frequent_seed=frequent_seed)


@pytest.mark.parametrize(
    ("frequent_seed", "fan_out"), [(4, 1024), (10_000, 1024), (6, 3)]
)
def test_substrings_near_minimum_match_length(
    spark, monkeypatch, frequent_seed, fan_out
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    rng = random.Random(1)
    source = generate_text(1, 900)

    def sample_span():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(40, 70)]

    rows = [
        (rng.randrange(500), sample_span() + sample_span() + sample_span())
        for _ in range(200)
    ]
    actual = assert_exact(
        spark, [*rows, (250, source)], 50, frequent_seed=frequent_seed
    )
    assert {0, 50} <= {n_removed for _, _, n_removed, _, _ in actual}


def test_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "a" * 40_000),
        (21, "a" * 49),
        (22, "a" * 50),
        (23, "b" + "a" * 900),
    ]
    assert_exact(spark, rows, 50, clashing=True)


def test_matches_do_not_cross_documents(spark):
    text = generate_text(3, 12)[:60]
    actual = assert_exact(spark, [(1, text[:30]), (2, text[30:]), (3, text)], 50)
    assert not any(n_removed for _, _, n_removed, _, _ in actual)


def test_short_boilerplate_and_frequent_passage(spark):
    line = "all rights are reserved by the owner"
    passage = generate_text(-1, 30)
    rows = [
        (i, f"{generate_text(i, 3)} {line} {generate_text(i % 50, 3)} ")
        for i in range(900)
    ]
    assert_exact(spark, [(i, text + passage * (i % 3 == 0)) for i, text in rows], 50)


def test_empty_input(spark):
    assert assert_exact(spark, [], 50) == []
