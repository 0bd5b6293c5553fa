"""Test seeded greedy string tiling against a brute-force search over all document-item pairs."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import decontamination
from riskframe.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_greedy_tiles,
)
from tests.llm.samples import documents, sort_rows, make_edge_case_rows, generate_text


def reference_tiles(item, text, min_tile):
    item, text, tiles = [*item, "end"], [*text, "stop"], []
    while True:
        longest_match = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                length = next(k for k in range(len(item)) if item[i + k] != text[j + k])
                longest_match = (
                    (i, j, length) if length > longest_match[2] else longest_match
                )
        i, j, length = longest_match
        if length < min_tile:
            return tiles
        item[i : i + length], text[j : j + length] = ["end"] * length, ["stop"] * length
        tiles.append(longest_match)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "1 AS item"
    )


TOKENS = st.lists(st.integers(1, 2), max_size=45)


@settings(max_examples=300)
@given(TOKENS, TOKENS, st.sampled_from([1, 3, 4, 20]))
def test_running_karp_rabin_tiling_matches_brute_force(item, text, min_tile):
    arrays = (np.array(tokens, np.uint64) for tokens in (item, text))
    assert find_greedy_tiles(*arrays, min_tile) == reference_tiles(item, text, min_tile)


@pytest.mark.parametrize("min_coverage", [0.3, 0.7])
def test_candidate_filters_have_no_false_negatives(spark, min_coverage):
    rng = random.Random(0)
    items = [(i, " ".join(rng.choices("abc", k=rng.randint(2, 14)))) for i in range(15)]
    rows = [(i, " ".join(rng.choices("abcd", k=rng.randint(0, 30)))) for i in range(80)]
    expected = []
    for doc_id, text in rows:
        tilings = [
            (i, item.split(), reference_tiles(item.split(), text.split(), 3))
            for i, item in items
        ]
        matches = [
            (sum(t[2] for t in tiles) / len(words), -i) for i, words, tiles in tilings
        ]
        matches = [match for match in matches if match[0] >= min_coverage]
        coverage, negated_id = max(matches, default=(None, None))
        expected.append(
            (doc_id, bool(matches), len(matches), negated_id and -negated_id, coverage)
        )
    result_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), 3, min_coverage
    )
    assert sort_rows(row[2:7] for row in result_df.collect()) == sort_rows(expected)


def test_detects_reordered_and_reformatted_items_but_not_fragments(spark):
    words = generate_text(-1, 40).split()
    chunks = [" ".join(words[start : start + 5]) for start in range(0, 40, 5)]
    texts = [
        f" {generate_text(2, 9)} ".join(reversed(chunks)),
        re.sub(" ", " — ", "”, “".join(chunks).upper()),
        " ".join(chunks[::2]),
        f" {generate_text(3, 9)} ".join(chunks[:3] * 5),
        " ".join(sorted(words)),
    ]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = make_benchmark_df(spark, [(7, generate_text(-1, 40))])
    result_df = (
        find_contamination(docs_df, benchmark_df)
        .orderBy("doc_id")
        .select("coverage", "n_tiles")
    )
    assert result_df.collect() == [(1, 8), (1, 1), (0.5, 4), (None, None), (None, None)]


@pytest.fixture
def pairs(monkeypatch):
    """Capture the candidate (document, item) pairs passed to tiling."""
    captured_pairs = []
    original_candidates = decontamination._candidates

    def spy_candidates(*args):
        candidates_df = original_candidates(*args)
        captured_pairs.extend(candidates_df.collect())
        return candidates_df

    monkeypatch.setattr(decontamination, "_candidates", spy_candidates)
    return captured_pairs


def test_document_containing_full_benchmark_is_tiled_per_item(spark, pairs):
    items = [(i, generate_text(i, 20)) for i in range(200)]
    docs_df = documents(spark, [(1, " ".join(text for _, text in items))])
    assert (
        find_contamination(docs_df, make_benchmark_df(spark, items)).first().n_items
        == 200
    )
    assert [len(pair.shared) for pair in pairs] == [17] * 200


def test_common_phrase_does_not_cause_join_explosion(spark, pairs):
    phrase = generate_text(-1, 12)
    items = [(i, f"{phrase} {generate_text(1000 + i, 20)}") for i in range(50)]
    rows = [(i, f"{phrase} {generate_text(i, 20)} {phrase}") for i in range(2, 100)] + [
        items[1]
    ]
    result_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert [row.doc_id for row in result_df.where("contaminated").collect()] == [1]
    assert len(pairs) == 1


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = documents(spark, make_edge_case_rows(), clashing=True)
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, generate_text(8, 50)),
        *[(4, generate_text(7, 70))] * 2,
    ]
    expected = [
        row for row in docs_df.collect() if generate_text(7, 9) not in (row.text or "")
    ]
    expected = [row for row in expected if generate_text(8, 9) not in (row.text or "")]
    actual = drop_contaminated(docs_df, make_benchmark_df(spark, items)).collect()
    assert (
        sort_rows(actual) == sort_rows(expected)
        and len(expected) == len(make_edge_case_rows()) - 3
    )


def test_handles_empty_inputs(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        not find_contamination(documents(spark, rows), make_benchmark_df(spark, []))
        .first()
        .n_items
    )
