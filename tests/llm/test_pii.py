"""Test high-confidence PII spans against reference regexes, and the classifier on held-out text.

Every address, number, key and password in this file is synthetic.
"""

import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskframe.llm.pii import candidates, redaction
from riskframe.llm.pii.boosting import BoostedTrees, precision_threshold
from riskframe.llm.pii.examples import generate_synthetic_examples
from riskframe.llm.pii.redaction import Detector, detect_pii, redact
from riskframe.llm.tasks import map_batches
from tests.builders import get_physical_plan
from tests.llm.samples import documents, sort_rows, make_edge_case_rows, generate_text


def reference_validated_spans(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value):
        luhn_terms = (
            sum(divmod(d << i % 2, 10))
            for i, d in enumerate(reversed(extract_digits(value)))
        )
        return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [
    "a",
    "_",
    "é",
    "@",
    ".",
    "b.c",
    "-",
    " ",
    "+",
    "(",
    "0",
    "1.",
    "256",
    "1.2.3",
]
FRAGMENTS += ["=", ":", "4111", "1111 1111", "0000000", " (at) ", "AB12", "wordwordwo"]


@settings(max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_high_confidence_spans_match_reference_and_prefilter_has_no_false_negatives(
    text,
):
    high_confidence_spans = candidates.find_high_confidence_spans(text)
    assert high_confidence_spans == reference_validated_spans(text)
    candidate_spans = candidates.find_candidate_spans(text, high_confidence_spans)
    assert all(candidates.features(text, span) for span in candidate_spans)
    assert (
        re.search(candidates.CANDIDATE_PREFILTER, text)
        or not high_confidence_spans + candidate_spans
    )


@pytest.mark.parametrize(
    "unit", ["a", "7", "a@", "@a", "+1 ", "a:", "=", "AB12", "(at)"]
)
def test_scans_adversarial_text_in_linear_time(unit):
    text = unit * 200_000 + "é"
    start = time.process_time()
    candidates.find_candidate_spans(text, candidates.find_high_confidence_spans(text))
    assert time.process_time() - start < 10


def test_boosted_probabilities_are_calibrated_on_feature_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((9000, 4))
    true_probs = np.where((x[:, 0] > 0.3) & (x[:, 1] < 0.6), 0.9, 0.1)
    y = rng.random(9000) < true_probs
    model = BoostedTrees.fit(x[:4000], y[:4000], trees=15, depth=2)
    predicted_probs = model.calibrated(x[4000:6000], y[4000:6000]).probabilities(
        x[6000:]
    )
    assert np.abs(predicted_probs - true_probs[6000:]).mean() < 0.05


def test_threshold_increases_to_meet_target_precision():
    p = np.array([0.555, 0.655, 0.9, 0.95])
    y = np.array([True, False, True, True])
    assert [
        precision_threshold(p, y, target) for target in (0.7, 0.9)
    ] == pytest.approx([0.5, 0.66])


@pytest.fixture(scope="module")
def examples(spark):
    docs_df = documents(spark, [(i, generate_text(i, 99)) for i in range(20)])
    return generate_synthetic_examples(docs_df, 5000).collect()


@pytest.fixture(scope="module")
def detector(spark, examples):
    return Detector.fit(spark.createDataFrame(examples[:4000]))


def test_held_out_precision_and_recall(detector, examples):
    expected = set()
    high_confidence = set()
    detected = set()
    for index, (text, true_spans) in enumerate(examples[4000:]):
        for span_set, spans in zip(
            (high_confidence, detected, expected), (*detector.detect(text), true_spans)
        ):
            span_set.update((index, *span) for span in spans)
    model_only = detected - high_confidence
    assert high_confidence <= detected and len(high_confidence & expected) < 0.4 * len(
        expected
    )
    assert len(model_only & expected) > 0.97 * len(model_only) and len(
        detected & expected
    ) > 0.95 * len(expected)


def test_redacts_handwritten_examples_without_false_positives(spark, detector):
    expected_redactions = {
        "😀 mail a.b@example.org or 192.0.2.1.": "😀 mail [EMAIL] or [IP].",
        "write to jo.doe [at] example [dot] org soon": "write to [EMAIL] soon",
        "please call (415) 555-0132 after noon": "please call [PHONE] after noon",
        "see +1 (269) 555-0196 4111111111111111 there": "see [PHONE] [CARD] there",
        "pay to DE89 3704 0044 0532 0130 00 today": "pay to [IBAN] today",
        "the number 219-09-9999 is on file": "the number [SSN] is on file",
        "log in with password=b7db7aa4a5fcc78305 now": "log in with password=[SECRET] now",
        "from host 2001:db8::8a2e at night": "from host [IP] at night",
    }
    non_pii_texts = [
        "released on 2021-03-15 at 12:30:45 under version 2.0.",
        "the total was 12 345 678 in 1998-2004, order 48213377",
        "fixed in commit 3f2a9c1d8e7b6a5f4c3d2e1f0a9b8c7d6e5f4a3b last week",
        "note: everything is INCOMPREHENSIBILITIES with mode=standard",
    ]
    texts = [*expected_redactions, *non_pii_texts]
    docs_df = documents(spark, enumerate(texts)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    result = redact(docs_df, detector).orderBy("doc_id").collect()
    assert [row.text for row in result] == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]
    assert all(row.n_chars == len(row.text) for row in result)


def test_handles_edge_case_rows_and_conflicting_columns(spark, detector):
    docs_df = documents(spark, make_edge_case_rows(), clashing=True)
    assert redact(docs_df, detector).dtypes == docs_df.dtypes
    assert sort_rows(redact(docs_df, detector).collect()) == sort_rows(
        docs_df.collect()
    )

    text = generate_text(1, 100_000) + " a@example.org"
    result_df = detect_pii(documents(spark, [(None, text)] * 2 + [(1, None)]), detector)
    spans = [("email", len(text) - 13, len(text))]
    assert sorted(result_df.collect(), key=repr) == [
        (1, [], []),
        *[(None, spans, spans)] * 2,
    ]


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        redact(
            docs_df, Detector.fit(generate_synthetic_examples(docs_df, 500))
        ).collect()
        == []
    )


def test_fit_uses_one_python_worker_per_task(spark, monkeypatch):
    input_plans = []

    def spy_map_batches(df, *args):
        input_plans.append(get_physical_plan(df))
        return map_batches(df, *args)

    monkeypatch.setattr(redaction, "map_batches", spy_map_batches)
    Detector.fit(generate_synthetic_examples(documents(spark, []), n_examples=400))
    assert input_plans and not any("Arrow" in plan for plan in input_plans)
