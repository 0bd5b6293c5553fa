"""Compute exact token counts, encoding long texts in parallel as overlapping chunks.

Tokenization is unreliable near chunk boundaries, so adjacent chunks overlap and are spliced at a
token that has the same offsets in both. For byte-pair encoding (BPE), the result provably equals
the encoding of the full text. A token sequence is the encoding of its text if and only if every
adjacent token pair is the encoding of that pair's text, because the first merge across a boundary
would also occur in that pair alone. After splicing at a common token, each adjacent pair comes from
a single chunk's encoding.

If adjacent chunks share no token, for example when their token boundaries are misaligned within a
long run of one letter, the document is retried with a larger overlap.
"""

from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.arrays import Batches, split_by_text_size
from riskframe.llm.corpus import ROW_KEY, ROW_KEY_TYPE, select_keyed_texts
from riskframe.llm.tasks import map_batches
from riskframe.llm.vocabularies import broadcast_tokenizer
from riskframe.operators.joins import lookup
from riskframe.sources.scratch import materialize

_WIDENING_FACTOR = 16


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Count each text's tokens, matching the tokenizer library's count without special tokens.

    ``tokenizer_path`` points to a sentencepiece (``.model``) or tokenizers (``.json``) BPE model.
    Texts of up to ``chunk_chars`` are encoded as one chunk in their current partition. Longer texts
    are distributed across tasks. Neither the chunk size nor the overlap affects the token counts.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``n_chunks`` for every row of
    ``docs``, including duplicate rows and null or duplicate ids. Null or empty text has no tokens.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = select_keyed_texts(docs)
    is_long = (F.octet_length("text") > chunk_chars) & (F.length("text") > chunk_chars)

    attempts, pending = [], texts.where(is_long)
    while True:
        chunks = _tokenize_in_chunks(
            pending, tokenizer, max(chunk_chars, overlap_chars), overlap_chars
        )
        attempts.append(materialize(_merge_chunk_counts(chunks), "spliced"))
        unaligned = attempts[-1].where("NOT aligned")
        if unaligned.isEmpty():
            break
        pending = materialize(
            lookup(pending, unaligned, ROW_KEY, "left_semi"), "unaligned"
        )
        overlap_chars *= _WIDENING_FACTOR
    chunked_counts = reduce(DataFrame.unionByName, attempts).where("aligned")

    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    short_texts = texts.select(
        *ROW_KEY, "doc_id", n_bytes, F.when(~is_long, F.col("text")).alias("text")
    )
    unchunked_counts = short_texts.fillna("", ["text"]).transform(
        map_batches,
        partial(_count_unchunked_tokens, tokenizer),
        f"{short_texts.drop('text').schema.toDDL()}, n_whole long",
    )
    return lookup(unchunked_counts, chunked_counts, ROW_KEY).select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_tokens", "n_whole").alias("n_tokens"),
        F.coalesce("n_chunks", F.lit(1)).alias("n_chunks"),
    )


def _count_unchunked_tokens(tokenizer: Broadcast, batches: Batches) -> Batches:
    for batch in split_by_text_size(batches):
        counts = [
            len(tokenizer.value.encode(text)) for text in batch["text"].to_pylist()
        ]
        yield batch.drop_columns("text").append_column(
            "n_whole", pa.array(counts, pa.int64())
        )


def _tokenize_in_chunks(
    texts: DataFrame, tokenizer: Broadcast, step: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count and span-to-token-index maps for its two overlap regions.

    The shuffle that distributes the chunks also deduplicates chunks from duplicate rows, starting
    with a map-side pass within each task.
    """
    key_schema = f"{ROW_KEY_TYPE}, start long"
    return (
        texts.select(*ROW_KEY, "text")
        .transform(
            map_batches,
            partial(_split_into_chunks, step, overlap),
            f"{key_schema}, text string",
        )
        .distinct()
        .transform(
            map_batches,
            partial(_encode_chunk_batches, tokenizer, step, overlap),
            f"{key_schema}, n_tokens long, head map<long, long>, tail map<long, long>",
        )
    )


def _split_into_chunks(step: int, overlap: int, batches: Batches) -> Batches:
    for batch in split_by_text_size(batches):
        texts = batch["text"].to_pylist()
        chunk_positions = (
            (row, start)
            for row, text in enumerate(texts)
            for start in range(0, max(1, len(text) - overlap), step)
        )
        while position_batch := list(islice(chunk_positions, 64)):
            rows, starts = map(list, zip(*position_batch))
            chunks = [
                texts[row][start : start + step + overlap]
                for row, start in position_batch
            ]
            keys = (
                batch.select(ROW_KEY)
                .take(rows)
                .append_column("start", pa.array(starts))
            )
            yield keys.append_column("text", pa.array(chunks))


def _encode_chunk_batches(
    tokenizer: Broadcast, step: int, overlap: int, batches: Batches
) -> Batches:
    for batch in split_by_text_size(batches):
        counts, heads, tails = [], [], []
        for start, text in zip(batch["start"].to_pylist(), batch["text"].to_pylist()):
            token_starts, token_ends, can_splice = tokenizer.value.offsets(text)
            spans = (start + token_starts) << 32 | (start + token_ends)
            counts.append(len(spans))
            for span_maps, in_overlap in (
                (heads, token_ends <= overlap),
                (tails, token_starts >= step),
            ):
                token_indices = np.flatnonzero(can_splice & in_overlap)
                span_maps.append(
                    dict(zip(spans[token_indices].tolist(), token_indices.tolist()))
                )
        span_map_type = pa.map_(pa.int64(), pa.int64())
        yield (
            batch.drop_columns("text")
            .append_column("n_tokens", pa.array(counts, pa.int64()))
            .append_column("head", pa.array(heads, span_map_type))
            .append_column("tail", pa.array(tails, span_map_type))
        )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum chunk token counts per document, subtracting the overlap around each splice point."""
    chunk_window = Window.partitionBy(ROW_KEY).orderBy("start")
    chunks_with_prev = chunks.withColumns(
        {
            f"last_{name}": F.lag(name).over(chunk_window)
            for name in ("start", "n_tokens", "tail")
        }
    )
    splice_span = F.array_min(
        F.array_intersect(F.map_keys("last_tail"), F.map_keys("head"))
    )
    n_after_splice = F.col("last_n_tokens") - F.try_element_at("last_tail", splice_span)
    n_before_splice = F.try_element_at("head", splice_span)
    n_dropped = F.when(F.col("start") == 0, 0).otherwise(
        n_after_splice + n_before_splice
    )
    return chunks_with_prev.groupBy(ROW_KEY).agg(
        F.sum(F.col("n_tokens") - n_dropped).alias("n_tokens"),
        F.count("*").alias("n_chunks"),
        F.bool_and(n_dropped.isNotNull()).alias("aligned"),
    )
