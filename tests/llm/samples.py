"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names the operators use internally, which may collide with a caller's columns.
CONFLICTING_COLUMNS = (
    "doc_rank",
    "text_hash",
    "row",
    "count",
    "words",
    "kept",
    "bucket",
    "n_tokens",
    "copy",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words of 2-3 syllables. Different seeds share no word sequences."""
    rng = random.Random(seed)
    syllables = [c + v for c in "bdfgklmnprstv" for v in ("a", "e", "i", "o", "u", "é")]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long text, duplicate ids and rows, and null ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (5, generate_text(5, 60)),
        (5, generate_text(5, 60)),
        (6, generate_text(6, 70)),
        (6, generate_text(7, 70)),
        (None, generate_text(8, 50) + "\n" + generate_text(6, 45)),
        (None, None),
        (-9, "\x00 Ünï code 😀 " + generate_text(9, 40) + " \x85"),
        (10, generate_text(10, 30_000) + "\r\n" + generate_text(7, 70)),
    ]


def documents(spark, rows, partitions=3, clashing=False):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    rows = [(*row, None, None)[:4] for row in rows]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(partitions)
    return docs_df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS if clashing)
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
