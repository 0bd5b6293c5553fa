"""Synthetic training data for an unlabelled corpus, built from corpus words and generated values.

Each text contains PII, hard negatives such as dates, amounts and checksums, or both. All values
are randomly generated and do not come from real people.
"""

import random
import re
import string
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.arrays import Batches
from riskframe.llm.corpus import text_or_empty
from riskframe.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    KEY_PREFIXES,
    Span,
    iban_remainder,
    luhn_remainder,
)
from riskframe.llm.pii.redaction import PII_SPANS_ARROW_TYPE, PII_SPANS_TYPE
from riskframe.llm.tasks import map_batches
from riskframe.operators.grouping import hash_sample

# In a template, {d3} expands to three random characters from alphabet d, and {w} to a word.
_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "l": string.ascii_lowercase,
    "x": "0123456789abcdef",
    "u": string.ascii_uppercase + "234567",
    "a": string.ascii_letters + string.digits,
    "p": string.ascii_letters + string.digits * 2 + "!#$%&*?_",
}

_PII_TEMPLATES = {
    "email": (
        "{l6}.{l5} [at] {l7} [dot] com",
        "{l5}{d2}(at){l6}.org",
        "{l8} (AT) {l4} (DOT) {l2}",
        "{l4}.{d2}@{l6}.net",
    ),
    "ip": (
        "2001:{x3}:{x4}:{x4}:{x4}:{x3}:{x4}:{x4}",
        "fe80::{x4}:{x4}:{x3}",
        "2{x3}:{x4}::{x2}",
    ),
    "card": (
        "4{d14}",
        "5{d3} {d4} {d4} {d3}",
        "4{d3}-{d4}-{d4}-{d3}",
        "37{d2} {d6} {d4}",
    ),
    "phone": (
        "({n1}{d2}) {d3}-{d4}",
        "{n1}{d2}-{d3}-{d4}",
        "{n1}{d2}.{d3}.{d4}",
        "+1 ({n1}{d2}) {d3}-{d4}",
        "+{n2} {d3} {d7}",
        "0{n1} {d2} {d2} {d2} {d2}",
        "0{n2} {d4} {d4}",
        "0{n3}/{d7}",
    ),
    "iban": (
        "DE00{d18}",
        "DE00 {d4} {d4} {d4} {d4} {d2}",
        "ES00 {d4} {d4} {d4} {d4} {d4}",
    ),
    "ssn": ("{n1}{d2}-{d2}-{d4}",),
    "secret": (
        *(
            prefix + ("{u16}" if prefix.isupper() else "{a32}")
            for prefix in KEY_PREFIXES
        ),
        *(
            "={p8}",
            "={p14}",
            ": {p10}",
            '="{a24}"',
            ' = "{x40}"',
            "={x18}",
            ": {x32}",
            "={w}{d4}",
        ),
    ),
}

_NON_PII_TEMPLATES = (
    *("20{d2}-0{n1}-1{d1}", "1{d1}.0{n1}.19{d2}", "20{d2}-1{d1}-2{d1} 1{d1}:{d2}:{d2}"),
    *(
        "19{d2}-20{d2}",
        "1{d1}:{d2}:{d2}",
        "{n2} {d3} {d3}",
        "{n1}.{d3}.{d3} €",
        "${n5}.{d2}",
    ),
    *(
        "0.{d9}",
        "{n1}.{d2}.{d5}",
        "978-{d1}-{d4}-{d4}-{d1}",
        "#{d9}",
        "{n1}{d7}",
        "{n1}{d9}",
    ),
    *(
        "{n1}{d12}",
        "{n1}{d15}",
        "{d2} {d3} {d1} {d2} {d4} {d2}",
        "{n1} {d2} {d2} {d1} {d3} {d3}",
    ),
    *(
        "{x40}",
        "{x32}",
        "{x8}-{x4}-{x4}-{x4}-{x12}",
        "{w}{w}{w}{w}{w}{w}",
        "{w}_{w}_{w}-{w}{w}",
    ),
    *(
        "XK{d2}{u12}",
        "AB{d14}",
        "https://{l6}.org/{w}/{d8}",
        "{w}::{x2}",
        "{w} (at) {w}. {w}",
    ),
    *(
        "={w}{w}",
        ": {w}{w}",
        ' = "{w}_{w}"',
        "={d6}",
        ": {x40}",
        "={w}.{w}({w})",
        ": {w}{w}.",
    ),
)

# Fallback vocabulary for a corpus with no usable words.
_FILLER_WORDS = (
    "the office will send a short answer to your question about this report tomorrow"
)


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 4000, n_sources: int = 200
) -> DataFrame:
    """Generate ``n_examples`` rows of ``text`` with ground-truth ``spans``.

    The vocabulary comes from one short passage in each of ``n_sources`` documents. These are
    sampled by a hash of their id, so the output is deterministic for a given corpus.
    """
    sources = hash_sample(docs, ["doc_id"], 2 * n_sources, docs.count()).select(
        F.xxhash64("doc_id").alias("draw"),
        F.left(text_or_empty(), F.lit(2000)).alias("passage"),
    )
    passages = [
        row.passage for row in sources.orderBy("draw", "passage").take(n_sources)
    ]
    vocabularies = [
        re.findall(r"(?<!\S)[^\W\d_]{1,19}[.,!]*(?!\S)", text) for text in passages
    ]
    vocabularies = [words for words in vocabularies if words] or [_FILLER_WORDS.split()]
    return docs.sparkSession.range(n_examples).transform(
        map_batches,
        partial(_generate_example_batches, vocabularies),
        f"text string, spans {PII_SPANS_TYPE}",
    )


def _generate_example_batches(
    vocabularies: list[list[str]], batches: Batches
) -> Batches:
    for batch in batches:
        rngs = map(random.Random, batch["id"].to_pylist())
        texts, spans = zip(
            *(_generate_example(rng, rng.choice(vocabularies)) for rng in rngs)
        )
        yield pa.record_batch(
            {"text": list(texts), "spans": pa.array(spans, PII_SPANS_ARROW_TYPE)}
        )


def _generate_example(rng: random.Random, words: list[str]) -> tuple[str, list[Span]]:
    if rng.random() < 0.15:
        words = [word.upper() for word in words]

    def generate_filler() -> str:
        return "".join(
            f"{word} " for word in rng.choices(words, k=rng.choice((0, 1, 6, 9, 9)))
        )

    text, spans = generate_filler(), []
    for _ in range(2):
        kind = rng.choice([*_PII_TEMPLATES, "phone", "secret", *["harmless"] * 9])
        value = _generate_value(rng, kind, words)
        separator = re.match(r'[ =:"]*', value)[0]
        if separator or (kind in CONTEXT_KEYWORDS and rng.random() < 0.4):
            keywords = (
                words
                if kind == "harmless" and rng.random() < 0.5
                else CONTEXT_KEYWORDS[kind].split()
            )
            text += rng.choice(keywords) + (
                "" if separator else rng.choice((" ", ": ", " is "))
            )
        if kind != "harmless":
            spans.append(
                Span(
                    kind, len(text) + len(separator), len(text) + len(value.rstrip('"'))
                )
            )
        text += value + rng.choice((" ", " ", " ", ", ", "\n")) + generate_filler()
    return text, spans


def _generate_value(rng: random.Random, kind: str, words: list[str]) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        if placeholder[1] == "w":
            return rng.choice(words).rstrip(".,!")
        return "".join(rng.choices(_ALPHABETS[placeholder[1]], k=int(placeholder[2])))

    value = re.sub(
        r"\{([a-z])([0-9]*)\}",
        fill_placeholder,
        rng.choice(_PII_TEMPLATES.get(kind, _NON_PII_TEMPLATES)),
    )
    if kind == "card":
        return value + str(-luhn_remainder(re.sub("[ -]", "", value) + "0") % 10)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value
