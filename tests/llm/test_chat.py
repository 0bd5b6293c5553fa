"""Test conversation formatting against plain concatenation and with round-trip parsing."""

import random
from hashlib import sha256
from itertools import groupby

from riskframe.llm.chat import PART_KEY, ChatTemplate, format_conversations
from riskframe.llm.queries import compute_chat_digests

TEMPLATE = ChatTemplate()


def make_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.selectExpr("*", "'mine' AS block", "'mine' AS part")


def assert_round_trip(spark, rows, **limits):
    def sort_key(row):
        conv_id, turn, role, text = row
        return (
            conv_id is not None,
            conv_id or 0,
            turn is None,
            turn or 0,
            role or "",
            text or "",
        )

    parts = (
        format_conversations(make_turns_df(spark, rows), **limits)
        .orderBy(PART_KEY)
        .collect()
    )
    expected = [
        (row[0], row[2] or "", row[3] or "") for row in sorted(rows, key=sort_key)
    ]
    assert [
        (p.conv_id, *turn) for p in parts for turn in TEMPLATE.parse(p.text)
    ] == expected
    loss_texts = [
        TEMPLATE.unescape(p.text[start:end])
        for p in parts
        for start, end in p.loss_spans
    ]
    assert loss_texts == [text for _, role, text in expected if role == "assistant"]
    assert all(
        p.text.count("###") == p.text.count("</turn>") == p.n_turns for p in parts
    )
    return parts


def test_formats_text_and_loss_spans_for_known_example(spark):
    # Synthetic turns.
    rows = [(1, 1, "assistant", "é\\ ### </turn>"), (1, 0, "user", "😀?")]
    (part,) = assert_round_trip(spark, rows)
    assert part.text == "### user:\n😀?</turn>\n### assistant:\né\\\\ \\o \\c</turn>\n"
    assert part.loss_spans == [(35, 44)]


def test_text_and_role_cannot_inject_turns(spark, configure):
    # Synthetic turns built from full and partial delimiters, with nulls, ties and duplicate rows.
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(0)
    fragments = [
        "#",
        "###",
        "\\",
        "o",
        "c",
        "n",
        "</turn>",
        "</",
        "turn>",
        ":\n",
        "\n",
        " ",
        "é",
        "😀",
    ]

    def random_text():
        return rng.choice(
            [None, *("".join(rng.choices(fragments, k=k)) for k in range(9))]
        )

    def random_role():
        return rng.choice(["user", "assistant", "assistant", random_text()])

    ids = [None, *range(-2, 40)]
    turns = [None, *range(-1, 5)]
    rows = [
        (rng.choice(ids), rng.choice(turns), random_role(), random_text())
        for _ in range(600)
    ]
    parts = assert_round_trip(spark, rows + rows[:50])
    assert len({part[:3] for part in parts}) == len(parts)


def test_splits_large_conversation_into_bounded_parts(spark):
    # Synthetic turns; half share the same turn number, and one is very long.
    rows = [(1, max(i, 500), "assistant", f"turn {i:04}") for i in range(1000)]
    rows.append((2, 0, "assistant", "é#" * 400_000))
    parts = assert_round_trip(spark, rows, block_turns=100, part_bytes=1000)
    sizes = {
        key: [p.n_turns for p in group]
        for key, group in groupby(parts, lambda p: p.conv_id)
    }
    assert max(sizes[1]) <= 50 and sizes[2] == [1]


def test_digests_cover_all_conversation_parts(spark):
    # Synthetic turns whose turn numbers fall in different blocks.
    rows = [
        (None, 5000, "assistant", "b###"),
        (None, 0, "user", None),
        (None, 1, "assistant", "é"),
    ]
    (digest,) = compute_chat_digests(make_turns_df(spark, rows)).collect()
    turns_text, loss_text = "user\n\nassistant\né\nassistant\nb###\n", "éb###"
    hashes = [sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)]
    assert digest[:5] == (None, 3, hashes[0], 5, hashes[1])


def test_digests_handle_mixed_single_and_multi_block_conversations(spark):
    # Synthetic turns. Even conv_ids have widely spaced turn numbers, and one turn number is null.
    rows = [
        (conv_id, turn * (1 if conv_id % 2 else 700), "assistant", f"{conv_id}.{turn} ")
        for turn in reversed(range(5))
        for conv_id in range(20)
    ]
    rows.append((1, None, "assistant", ""))
    digests = (
        compute_chat_digests(make_turns_df(spark, rows))
        .select("conv_id", "loss_sha256")
        .collect()
    )
    texts = (
        "".join(f"{conv_id}.{turn} " for turn in range(5)) for conv_id in range(20)
    )
    assert sorted(digests) == [
        (i, sha256(t.encode()).hexdigest()) for i, t in enumerate(texts)
    ]


def test_handles_empty_input(spark):
    assert (
        assert_round_trip(spark, [])
        == compute_chat_digests(make_turns_df(spark, [])).collect()
        == []
    )
