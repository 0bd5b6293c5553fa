"""Test quality metrics against hand-computed values, and thresholds per language and source."""

import math
import random

import pytest
from pyspark.sql import functions as F

from riskframe.llm import quality
from tests.builders import collect_as_dict, get_physical_plan
from tests.llm.samples import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def generate_text_with_symbols(seed, fraction):
    """Generate synthetic text with roughly ``fraction`` of its words in angle brackets."""
    rng = random.Random(seed)
    return " ".join(
        f"<{w}>" if rng.random() < fraction else w
        for w in generate_text(seed, 150).split()
    )


def test_metrics_match_hand_computed_values(spark):
    expected_by_text = {
        None: (0, 0, 0, 0, 0, True),
        "a\x0bb\xa0c 😀#|": (3, 7, 2, 0, 0, True),
        "x y\nx y\n \n \nx y\r\nx y": (8, 8, 0, 2, 8, True),
        "a a a a a": (5, 5, 0, 0, 0, True),
        "a a a a a a b c d e": (10, 10, 0, 0, 6, True),
        "a b c d e f g h i j": (10, 10, 0, 0, 0, False),
        "a b c d e " * 2
        + " ".join(map(chr, range(200, 240))): (50, 50, 0, 0, 10, False),
        "a b c d e " * 2
        + " ".join(map(chr, range(200, 239))): (49, 49, 0, 0, 10, True),
    }
    metrics_df = quality.compute_quality_metrics(
        documents(spark, list(enumerate(expected_by_text)))
    )
    columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    assert collect_as_dict(metrics_df, "doc_id", *columns) == dict(
        enumerate(expected_by_text.values())
    )


def test_thresholds_adapt_to_language_and_source(spark):
    rows = [(i, generate_text_with_symbols(i, 0), "en", "news") for i in range(100)]
    rows += [
        (i, generate_text_with_symbols(i, 0.5), "en", "forum") for i in range(100, 140)
    ]
    rows += [
        (i, generate_text_with_symbols(i, 0.5), "xml", f"site{i}")
        for i in range(140, 180)
    ]
    groups = [
        ("en", "news"),
        ("en", "forum"),
        ("en", "new"),
        ("xml", "new"),
        ("new", "new"),
    ]
    rows += [
        (1000 + n, generate_text_with_symbols(1000, 0.5), *group)
        for n, group in enumerate(groups)
    ]
    quality_df = quality.evaluate_quality(documents(spark, rows))
    rejected = collect_as_dict(quality_df.where("NOT kept"), "doc_id", "outliers")
    assert rejected.keys() == {1000, 1002, 1004} and "symbols" in rejected[1000]
    assert not any(
        node in get_physical_plan(quality_df)
        for node in ("Python", "Arrow", "NestedLoop")
    )


def test_drops_row_only_from_source_where_it_is_an_outlier(spark):
    rows = [(i, generate_text_with_symbols(i, 0), "en", "news") for i in range(40)]
    rows += [
        (i, generate_text_with_symbols(i, 0.5), "en", "forum") for i in range(40, 80)
    ]
    rows += [
        (None, generate_text_with_symbols(1000, 0.5), "en", source)
        for source in ("news", "forum")
    ]
    filtered_df = quality.drop_low_quality(documents(spark, rows)).where(
        "doc_id IS NULL"
    )
    assert [row.source for row in filtered_df.collect()] == ["forum"]


def test_flags_each_corruption_type_when_a_third_of_source_is_corrupted(spark):
    # Synthetic corruptions of clean text, keyed by the signal each should trigger.
    corruptions = {
        "capitals": str.upper,
        "punctuation": lambda text: text.replace(" ", "?!; "),
        "word_length": lambda text: text.replace(" ", "ooooooooo "),
        "stutters": lambda text: " ".join(f"{word} {word}" for word in text.split()),
        "repeated_lines": lambda text: text.replace(" ", "\nmenu\n"),
    }
    rows = [(i, generate_text(i, 200)) for i in range(100)]
    signal_by_id = {100 + i: signal for i, signal in enumerate(list(corruptions) * 10)}
    rows += [
        (i, corruptions[signal](generate_text(i, 200)))
        for i, signal in signal_by_id.items()
    ]
    outliers = collect_as_dict(
        quality.evaluate_quality(documents(spark, rows)), "doc_id", "outliers"
    )
    assert all(
        signal_by_id[i] in flagged if i in signal_by_id else not flagged
        for i, flagged in outliers.items()
    )


def test_merged_histograms_give_same_fences_as_full_dataset(spark):
    rows = [(i, generate_text_with_symbols(i, i / 200)) for i in range(101)]
    metrics_df = quality.compute_quality_metrics(documents(spark, rows))
    histograms = [
        quality.build_signal_histograms(metrics_df.where(F.col("doc_id") % 2 == parity))
        for parity in (0, 1)
    ]
    merged = quality.fences(histograms[0].union(histograms[1])).first()
    assert merged == quality.fences(quality.build_signal_histograms(metrics_df)).first()
    median = sorted(row.n_symbols / row.word_chars for row in metrics_df.collect())[50]
    assert math.exp(merged.fences["symbols"].median) == pytest.approx(
        median + 0.02, rel=0.011
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = documents(spark, make_edge_case_rows(), clashing=True)
    assert quality.evaluate_quality(docs_df).count() == len(make_edge_case_rows())
    expected = [row for row in docs_df.collect() if len(split_words(row.text)) >= 10]
    assert sort_rows(quality.drop_low_quality(docs_df).collect()) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert quality.evaluate_quality(documents(spark, [])).collect() == []
