"""Train a PII detector and apply it to a corpus in a single pass."""

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.arrays import Batches, split_by_text_size
from riskframe.llm.corpus import text_or_empty
from riskframe.llm.pii import candidates
from riskframe.llm.pii.boosting import BoostedTrees, precision_threshold
from riskframe.llm.pii.candidates import KINDS, Span
from riskframe.llm.tasks import map_batches, ship_library
from riskframe.operators.grouping import hash_sample
from riskframe.sources.scratch import materialize

PII_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
PII_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

_CANDIDATE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Detector:
    """PII detector with calibrated trees and a redaction probability threshold per kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, precision: float = 0.98, max_candidates: int = 50_000
    ) -> "Detector":
        """Train on ``examples``: rows of ``text`` with ground-truth ``spans``.

        Candidate generation and feature extraction run on the executors. At most ``max_candidates``
        candidates, sampled by a hash of their text, are collected to the driver. A quarter of the
        texts is held out to calibrate probabilities and tune each kind's threshold to ``precision``.
        """
        # Materialize first, or Python-generated examples would need a second worker per task.
        # Executors reuse workers, so later jobs would hold twice as many tokenizer or model copies.
        examples = materialize(examples.select("text", "spans"), "examples")
        sampled_examples = hash_sample(
            examples, ["text"], max_candidates, examples.count()
        )
        texts = sampled_examples.select(
            F.hash("text").alias("draw"), text_or_empty().alias("text"), "spans"
        )
        schema = "draw long, kind string, x array<double>, y boolean"
        labelled = map_batches(texts, _label_candidates, schema)
        sample = labelled.orderBy(labelled.columns).limit(max_candidates).toArrow()
        holdout_mask, y = sample["draw"].to_numpy() % 4 == 0, sample["y"].to_numpy()
        if len({*zip(holdout_mask, y)}) < 4:
            raise ValueError("The examples need more true and more false candidates")
        x = pc.list_flatten(sample["x"]).to_numpy().reshape(len(y), -1)
        trees = BoostedTrees.fit(x[~holdout_mask], y[~holdout_mask])

        x, y, kinds = (
            x[holdout_mask],
            y[holdout_mask],
            sample["kind"].to_numpy()[holdout_mask],
        )
        trees = trees.calibrated(x, y)
        p = trees.probabilities(x)
        thresholds = {
            k: precision_threshold(p[kinds == k], y[kinds == k], precision)
            for k in KINDS
        }
        return cls(trees, thresholds)

    def detect(self, text: str) -> tuple[list[Span], list[Span]]:
        """Return the high-confidence spans, and those spans plus the accepted candidates.

        When candidates that meet their threshold overlap, the most probable one is accepted.
        """
        high_confidence_spans = candidates.find_high_confidence_spans(text)
        above_threshold = []
        candidate_spans = iter(
            candidates.find_candidate_spans(text, high_confidence_spans)
        )
        while batch := list(islice(candidate_spans, _CANDIDATE_BATCH_SIZE)):
            x = np.array(
                [candidates.features(text, span) for span in batch], np.float64
            )
            scored = zip(self.trees.probabilities(x).tolist(), batch)
            above_threshold += [
                (-p, span) for p, span in scored if p >= self.thresholds[span.kind]
            ]
        spans = list(high_confidence_spans)
        covered = bytearray(len(text))
        for _, span in sorted(above_threshold):
            if covered.find(1, span.start, span.end) < 0:
                covered[span.start : span.end] = b"\x01" * (span.end - span.start)
                spans.append(span)
        return high_confidence_spans, sorted(spans, key=Span.sort_key)


def detect_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Detect PII spans in the full text of each document.

    Returns ``doc_id``, the high-confidence spans (``certain``) and all ``spans``, with offsets in
    code points. There is one output row per input row, including duplicates and null ids.

    A null or empty text has no spans, and runtime is linear in text length. Ties between equally
    probable overlapping candidates are broken by kind name, then position. Other columns are
    ignored, and empty input returns no rows.
    """
    detections = docs.select(
        F.col("doc_id").cast("long"), _detect_and_redact(docs, detector).alias("found")
    )
    return detections.select("doc_id", "found.certain", "found.spans")


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each span found by :func:`detect_pii` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged into one tag. No rows are dropped, and texts without spans,
    including nulls, are unchanged. All other columns pass through, except that ``n_chars`` is
    recomputed for redacted texts.
    """
    redacted = _detect_and_redact(docs, detector)["text"].alias("redacted")
    nested_docs = docs.select(F.struct("*").alias("row"), redacted)
    updates = {"text": F.col("redacted"), "n_chars": F.length("redacted")}
    row = F.col("row")
    for name in updates.keys() & set(docs.columns):
        new_value = updates[name].cast(docs.schema[name].dataType)
        row = row.withField(name, F.coalesce(new_value, F.col("row")[name]))
    return nested_docs.select(row.alias("row")).select("row.*")


def _detect_and_redact(docs: DataFrame, detector: Detector) -> Column:
    """Return a struct column of detected spans and redacted text (null if there are no spans)."""

    @F.arrow_udf(f"certain {PII_SPANS_TYPE}, spans {PII_SPANS_TYPE}, text string")
    def detect_and_redact_udf(texts: pa.Array) -> pa.Array:
        results = [([], [], None)] * len(texts)
        for i in np.flatnonzero(
            pc.match_substring_regex(texts, candidates.CANDIDATE_PREFILTER)
        ):
            text = texts[i].as_py()
            high_confidence_spans, spans = detector.detect(text)
            results[i] = (
                high_confidence_spans,
                spans,
                _replace_spans_with_tags(text, spans) if spans else None,
            )
        fields = {
            "certain": PII_SPANS_ARROW_TYPE,
            "spans": PII_SPANS_ARROW_TYPE,
            "text": pa.string(),
        }
        return pa.array(results, pa.struct(fields))

    ship_library(docs.sparkSession)
    return detect_and_redact_udf(text_or_empty())


def _replace_spans_with_tags(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _label_candidates(batches: Batches) -> Batches:
    for batch in split_by_text_size(batches):
        rows = []
        for text_hash, text, spans in zip(*batch.to_pydict().values()):
            true_spans = {Span(**span) for span in spans or ()}
            for span in candidates.find_candidate_spans(
                text, candidates.find_high_confidence_spans(text)
            ):
                x = [float(value) for value in candidates.features(text, span)]
                rows.append(
                    {
                        "draw": text_hash,
                        "kind": span.kind,
                        "x": x,
                        "y": span in true_spans,
                    }
                )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)
