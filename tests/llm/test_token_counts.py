"""Test chunked token counts against tokenizing each full text."""

import random

import pytest
import sentencepiece
import tokenizers

from riskframe.llm.token_counts import count_tokens
from riskframe.llm.vocabularies import resolve_tokenizer_path
from tests.llm.samples import documents, sort_rows, make_edge_case_rows, generate_text

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def reference_token_counts(rows, tokenizer_name):
    path = resolve_tokenizer_path(tokenizer_name)
    if tokenizer_name.endswith(".model"):
        encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
    else:
        tokenizer = tokenizers.Tokenizer.from_file(path)

        def encode(text):
            return tokenizer.encode(text, add_special_tokens=False)

    return [
        (i, len((text or "").encode()), len(encode(text or ""))) for i, text in rows
    ]


def assert_matches_reference(
    spark, rows, tokenizer_name, clashing=False, **chunk_options
):
    docs = documents(spark, rows, clashing=clashing)
    result = count_tokens(
        docs, resolve_tokenizer_path(tokenizer_name), **chunk_options
    ).collect()
    assert sort_rows(row[:3] for row in result) == sort_rows(
        reference_token_counts(rows, tokenizer_name)
    )
    return result


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_MODEL_FILE, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_counts_match_reference_on_edge_case_texts(spark, name):
    rng = random.Random(0)
    parts = [
        "a",
        "aaaaaaa",
        " ",
        "     ",
        "\n",
        "the",
        "é",
        "é",
        "𒀀",
        "😀",
        "12",
        "'ll",
    ]
    parts += ["▁", "<s>", "<|endoftext|>", "漢字", "====", " word", "\t"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 400)))) for i in range(150)]
    result = assert_matches_reference(
        spark, rows, name, chunk_chars=101, overlap_chars=60
    )
    assert max(row.n_chunks for row in result) > 8


def test_overlap_expands_when_chunks_are_misaligned(spark):
    rows = [
        (1, generate_text(1, 300) + " " + "a" * 400 + " " + generate_text(2, 300)),
        (2, "=" * 3001),
    ]
    partial_repeat, full_repeat = sorted(
        assert_matches_reference(
            spark, rows, SENTENCEPIECE_MODEL_FILE, chunk_chars=101, overlap_chars=30
        )
    )
    assert 1 < partial_repeat.n_chunks < 20 and full_repeat.n_chunks < 10


def test_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *make_edge_case_rows(),
        make_edge_case_rows()[-1],
        (None, generate_text(11, 8000)),
        (10, generate_text(12, 8000)),
    ]
    result = assert_matches_reference(
        spark, rows, SENTENCEPIECE_MODEL_FILE, clashing=True
    )
    assert sum(row.n_chunks > 1 for row in result) == 4


def test_empty_input(spark):
    assert assert_matches_reference(spark, [], SENTENCEPIECE_MODEL_FILE) == []
