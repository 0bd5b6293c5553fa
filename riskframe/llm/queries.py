"""Predefined reports that run each operator over a full table with its production settings.

For operators with large output, the report returns counts and digests instead.
"""

from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import chat, decontamination, packing, quality, simhash, url_filter
from riskframe.llm.arrays import Batches, split_by_text_size
from riskframe.llm.corpus import ROW_KEY, read_table, split_words
from riskframe.llm.pii.candidates import HIGH_CONFIDENCE_KINDS
from riskframe.llm.pii.examples import generate_synthetic_examples
from riskframe.llm.pii.redaction import Detector, detect_pii
from riskframe.llm.substring_dedup import remove_repeated_windows
from riskframe.llm.suffix_dedup import remove_earlier_strings
from riskframe.llm.tasks import map_batches
from riskframe.llm.token_counts import count_tokens
from riskframe.llm.url_filter import ALLOW, BLOCK, UrlRule
from riskframe.llm.vocabularies import resolve_tokenizer_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Keywords that flag a page as spam when they appear in its URL or title.
SPAM_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "viagra")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, plus counts and a digest of the high-confidence ones."""
    docs = read_table(spark, data_dir, "documents")

    def format_spans(column: str) -> Column:
        labels = F.transform(
            column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("certain", lambda span: span.kind == kind)).cast("long")

    return detect_pii(docs, Detector.fit(generate_synthetic_examples(docs))).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in HIGH_CONFIDENCE_KINDS),
        F.sha2(format_spans("certain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, resolve_tokenizer_path(COUNTING_TOKENIZER))
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes for its language and source."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


_WORDS = r"""words AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

# The columns of quality_verdicts that do not depend on other documents.
QUALITY_MEASURES_SQL = rf"""
WITH {_WORDS},
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS five
    FROM words
),
covered AS (
    SELECT doc_id, unnest(range(start, start + 5)) AS position
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1)
),
repeats AS (SELECT doc_id, count(DISTINCT position) AS n FROM covered GROUP BY doc_id),
lined AS (
    SELECT *,
           [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS ls
    FROM words
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(ls) - len(list_distinct(ls)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item in any order, with the match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).drop(*ROW_KEY)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse the output and hash its turns and loss spans.

    Digests are order-dependent, so all parts of a conversation stream through a single task.
    """
    return map_batches(
        chat.format_conversations_ordered(turns),
        _parse_and_digest,
        "conv_id long, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long",
    )


def _parse_and_digest(batches: Batches) -> Batches:
    template = chat.ChatTemplate()

    def compute_digest(conv_id: int | None, parts: list[dict]) -> dict:
        turns_hash = sha256()
        loss_hash = sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            formatted_chars += len(part["text"])
            for role, text in template.parse(part["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                text = template.unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
        return {
            "conv_id": pa.scalar(conv_id, pa.int64()),
            "n_turns": n_turns,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_chars": loss_chars,
            "loss_sha256": loss_hash.hexdigest(),
            "formatted_chars": formatted_chars,
        }

    rows = (row for batch in split_by_text_size(batches) for row in batch.to_pylist())
    digests = (compute_digest(*conv) for conv in groupby(rows, itemgetter("conv_id")))
    while chunk := list(islice(digests, 4096)):
        yield pa.RecordBatch.from_pylist(chunk)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the labels of its path template.

    A page is labelled bad if its URL or title contains a spam keyword, or its title is over 10%
    symbols. Other pages are labelled good if they have a title and are otherwise unlabelled.
    """
    title = F.regexp_extract("html", "(?i)<title>([^<]*)", 1)
    is_spam = F.concat_ws(" ", "url", title).rlike(rf"(?i)\b({'|'.join(SPAM_WORDS)})\b")
    n_symbols = F.regexp_count(
        F.regexp_replace(title, r"&#?\w+;", "_"), F.lit(quality.SYMBOLS)
    )
    is_bad = is_spam | F.when(title != "", 10 * n_symbols > F.length(title))
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), is_bad, URL_RULES
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into training sequences and return the pieces with token ids and checksums."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    sequences = packing.pack_sequences(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in the packed training sequences."""
    return build_training_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    return remove_earlier_strings(
        read_table(spark, data_dir, "documents"), min_match=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 35-word sequences that occur more than once."""
    normalized_text = F.array_join(split_words("text"), " ")
    return remove_repeated_windows(
        read_table(spark, data_dir, "documents"), window=35
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = f"""
WITH {_WORDS},
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS start,
           unnest([array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS run
    FROM words
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS position
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY run) > 1)
),
placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS position FROM words
),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY position) AS kept
    FROM placed ANTI JOIN removed USING (doc_id, position) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (doc_id)
"""
