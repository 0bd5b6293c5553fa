"""Test repeated word window removal against a brute-force count of all windows."""

import random
from collections import Counter

import pytest

from riskframe.llm import parcels
from riskframe.llm.substring_dedup import Cover, remove_repeated_windows
from tests.builders import get_physical_plan
from tests.llm.samples import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def brute_force(rows, window):
    texts = [split_words(text) for _, text in rows]
    windows = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)] for w in texts
    ]
    counts = Counter(ngram for ngrams in windows for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, texts, windows):
        removed = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def assert_matches_reference(spark, rows, window, **options):
    result = remove_repeated_windows(
        documents(spark, rows, **options), window
    ).collect()
    actual = [(r.doc_id, r.n_words, r.n_removed, split_words(r.text)) for r in result]
    assert sort_rows(actual) == sort_rows(brute_force(rows, window))
    return result


@pytest.mark.parametrize("window", [1, 2, 5, 9, 20, 35, 50])
def test_any_position_pair_shifts_into_cover_within_one_window(window):
    cover = Cover.for_window(window)
    shifts = range(window - cover.anchor_words + 1)
    for a in range(cover.period):
        for b in range(cover.period):
            shifted = [
                {(a + shift) % cover.period, (b + shift) % cover.period}
                for shift in shifts
            ]
            assert any(pair <= set(cover.residues) for pair in shifted)


def test_detects_window_length_duplicate_at_every_alignment(spark):
    rows = []
    for case in range(21 * 21):
        passage = generate_text(case, 35 - case % 11 // 10)
        for side, offset in enumerate(divmod(case, 21)):
            rows.append(
                (
                    len(rows),
                    f"{generate_text(-1 - len(rows) - 1000, offset)} {passage} end{side}",
                )
            )
    assert {row.n_removed for row in assert_matches_reference(spark, rows, 35)} == {
        0,
        35,
    }


@pytest.mark.parametrize("window", [1, 4, 12])
def test_small_vocabulary_matches_reference(spark, window):
    rng = random.Random(window)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for i in range(50)]
    assert_matches_reference(spark, rows, window)


def test_edge_case_rows_and_column_name_collisions(spark):
    long_word = "x" * 200
    rows = [*make_edge_case_rows(), (20, "echo " * 36), (21, "solo " * 35)]
    rows += [
        (22 + i, f"{generate_text(22, 20)} {long_word}{i} {generate_text(23, 20)}")
        for i in range(2)
    ]
    assert_matches_reference(spark, rows, 35, clashing=True)


@pytest.mark.parametrize("fan_out", [1024, 2])
def test_frequent_passage_with_and_without_relays(spark, monkeypatch, fan_out):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    rows = [
        (i, f"{generate_text(i, i % 30)}\n{generate_text(-1 if i % 3 else 999, 50)}")
        for i in range(2, 600)
    ]
    assert_matches_reference(spark, rows, 35)


def test_preserves_whitespace_in_remaining_text(spark):
    first, _ = sorted(
        assert_matches_reference(spark, [(1, "a\tb x y z\nc"), (2, "x y z")], 3)
    )
    assert (first.text, first.removed) == ("a\tb \nc", [(2, 5)])


def test_text_shuffle_is_reused_across_passes(spark):
    result = remove_repeated_windows(documents(spark, make_edge_case_rows()[:8]))
    result.collect()
    final_plan = get_physical_plan(result).split("== Initial Plan ==")[0]
    assert (
        final_plan.count("ReusedExchange") == 2 and "hashpartitioning" not in final_plan
    )


def test_empty_input(spark):
    assert assert_matches_reference(spark, [], 35) == []
