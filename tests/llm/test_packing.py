"""Test that sequence packing preserves the exact token ids of every document."""

import random
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import tokenizers

from riskframe.llm.packing import build_split_plan, pack_sequences, explode_pieces
from riskframe.llm.vocabularies import JsonTokenizer, resolve_tokenizer_path
from tests.llm.samples import documents, make_edge_case_rows, generate_text

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END, PAD = 1, 7


def assert_round_trip(
    spark,
    rows,
    capacity,
    tokenizer_file=WORD_TOKENIZER_FILE,
    partitions=3,
    clashing=False,
    **options,
):
    docs_df = documents(spark, rows, partitions, clashing)
    packed_df = pack_sequences(
        docs_df,
        resolve_tokenizer_path(tokenizer_file),
        END,
        capacity,
        pad_id=PAD,
        **options,
    )
    sequences = packed_df.collect()
    actual = defaultdict(list)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        length = sequence.length
        offsets = list(
            accumulate((piece.length for piece in sequence.pieces), initial=0)
        )
        assert [piece.offset for piece in sequence.pieces] + [length] == offsets
        assert (
            len(token_ids)
            == (length if length.bit_count() == 1 else capacity)
            <= capacity
        )
        assert set(token_ids[length:]) <= {PAD}
    for piece in explode_pieces(packed_df).collect():
        indexed_tokens = enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
        actual[piece.doc_id, piece.doc_tokens] += indexed_tokens

    tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    expected = defaultdict(list)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        expected[doc_id, len(token_ids)] += enumerate(token_ids)
    assert {k: sorted(v) for k, v in actual.items()} == {
        k: sorted(v) for k, v in expected.items()
    }
    return sequences


def test_split_plan_uses_fewest_pieces_within_padding_tolerance():
    slot_sizes = {2048 // k for k in range(1, 2049)}
    capacities_by_count = [{0}]
    for _ in range(4):
        capacities_by_count.append(
            {
                capacity + size
                for capacity in capacities_by_count[-1]
                for size in slot_sizes
            }
        )
    for length, pieces in enumerate(build_split_plan(2048, 0.02)):
        assert (
            sum(pieces)
            == length
            >= 0.98 * sum(2048 // (2048 // piece) for piece in pieces)
        )
        shorter_plan_capacities = set().union(*capacities_by_count[: len(pieces)])
        assert not [
            capacity
            for capacity in shorter_plan_capacities
            if 0.98 * capacity < length <= capacity
        ]
    assert all(len(pieces) <= 1 for pieces in build_split_plan(2048, 0.5))


def test_sequences_match_size_class_piece_count_with_little_padding(spark):
    rng = random.Random(0)
    rows = [(i, generate_text(i, int(rng.lognormvariate(3, 1)))) for i in range(2000)]
    sequences = assert_round_trip(spark, rows, 256, partitions=1)
    is_harmonic = [
        {256 // p.length for p in s.pieces} == {len(s.pieces)} for s in sequences
    ]
    assert sum(is_harmonic) > 0.95 * len(sequences)
    assert sum(sequence.length for sequence in sequences) > 0.98 * 256 * len(sequences)


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_texts_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    fragments = [
        " ",
        "\n",
        "\x0b",
        " ",
        "\x1c",
        "́",
        "e",
        "ΟΔΟΣ",
        "İ",
        "'",
        "s",
        "'ll",
        "42",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "😀", "...", "\x00", "ᄒ", "ᅡ"]
    rows = [(i, "".join(rng.choices(fragments, k=40))) for i in range(200)]
    assert_round_trip(spark, rows, 100, name)


def test_latin_characters_match_reference_tokenizer_across_contexts():
    reference = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    )
    caching_tokenizer = JsonTokenizer(
        Path(resolve_tokenizer_path(WORD_TOKENIZER_FILE)).read_bytes()
    )
    for c in map(chr, range(0x250)):
        text = f"{c} a{c}B {c}{c}'S 1{c}2 .{c}' '{c} '{c}e !'s{c}"
        assert (
            list(caching_tokenizer.encode(text))
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    assert_round_trip(
        spark, [*make_edge_case_rows(), (20, "long " * 250_000)], 2048, clashing=True
    )


def test_handles_empty_input(spark):
    assert assert_round_trip(spark, [], 2048) == []
