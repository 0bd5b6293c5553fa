"""Test that heavily duplicated rows neither skew shards nor produce incorrect results."""

from collections import Counter

import pyarrow as pa
import pytest

from riskframe.llm import substring_dedup, suffix_dedup
from riskframe.llm.shards import ShardedTexts
from tests.llm import test_substring_dedup, test_suffix_dedup
from tests.llm.samples import documents, generate_text

SHARD_BYTES = 8000


@pytest.fixture
def rows():
    """Return skewed rows: a third are identical, and some others repeat or have null text."""
    distinct = [
        (i, f"{generate_text(i, 40)} {generate_text(i % 7, 40)}")
        for i in range(10, 300)
    ]
    duplicates = (
        [(None, generate_text(3, 80))] * 301
        + [(5, generate_text(-500, 80))] * 3
        + [(6, None)] * 300
    )
    return distinct + duplicates


def test_duplicate_rows_do_not_skew_shard_input_or_output(spark, rows):
    def get_shard_stats(shard):
        stats = {"shard": shard.number, "n_bytes": len(shard.data)}
        columns = {name: [value] * len(shard.doc_ids) for name, value in stats.items()}
        return pa.table({"doc_id": shard.doc_ids, **columns})

    sharded_texts = ShardedTexts.of(documents(spark, rows), SHARD_BYTES)
    result = sharded_texts.results(
        get_shard_stats, "doc_id long, shard long, n_bytes long"
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert max(row.n_bytes for row in result) < 2 * SHARD_BYTES
    assert max(Counter(row.shard for row in result if row.doc_id is None).values()) < 30


def test_substring_dedup_counts_collapsed_rows_as_duplicates(spark, rows, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_SHARD_BYTES", SHARD_BYTES)
    test_substring_dedup.assert_matches_reference(spark, rows, 35)


def test_suffix_dedup_keeps_first_occurrence_in_collapsed_rows(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "_SHARD_BYTES", SHARD_BYTES)
    test_suffix_dedup.assert_exact(spark, rows, 50)
