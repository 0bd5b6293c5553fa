"""Near-duplicate detection using SimHash and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``2 * r`` if and only if some value is within ``r``
bits of both. Each distinct fingerprint therefore emits every *variant* within half the maximum
distance (2,081 for a distance of 4), and fingerprints that emit the same variant are linked.

Variants are bucketed by their *XOR fold*: the XOR of their fixed-width bit groups. The fold is
linear, so all variants of a fingerprint fall into a few dozen buckets, and those in each bucket can
be regenerated from the fingerprint alone. Only one row per fingerprint and bucket is shuffled.
"""

import math
from functools import partial, reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.arrays import (
    Batches,
    split_by_text_size,
    concat_ranges,
    run_start_indices,
    run_start_mask,
)
from riskframe.llm.corpus import (
    ROW_KEY,
    ROW_KEY_TYPE,
    select_keyed_texts,
    select_one_row_per_key,
)
from riskframe.llm.tasks import map_batches, ship_library
from riskframe.operators.graph import connected_components
from riskframe.operators.joins import salted_join
from riskframe.session import get_shuffle_partitions
from riskframe.sources.scratch import materialize

SHINGLE_SEED = 42

# These sizes bound per-task memory and have no effect on results.
_SHINGLE_BATCH_SIZE = 1 << 15
_VARIANTS_PER_BUCKET = 1 << 20


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns one row per row of ``docs``: its ``ROW_KEY``, ``doc_id``, the 64-bit ``fingerprint``,
    the group's smallest id as ``component_id``, and ``is_first``, which marks the canonical row.

    Null and empty texts have fingerprint 0 and are linked like any other. Long texts are not
    truncated. Duplicate rows get the same result, and ties between equal ids are broken by the
    smaller text hash. Null ids sort last, so ``component_id`` is null only if every id in the group
    is null. Other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    fingerprints = select_keyed_texts(docs).transform(
        map_batches,
        partial(_fingerprint_batches, shingle_words),
        f"{ROW_KEY_TYPE}, doc_id long, fingerprint long",
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    doc_key = F.struct(*ROW_KEY, "doc_id")
    aggregations = [F.min("first").alias("first"), F.count("*").alias("count")]
    distinct = (
        fingerprints.withColumn("first", doc_key)
        .groupBy("fingerprint")
        .agg(*aggregations)
    )
    distinct = materialize(distinct, "distinct")

    components = connected_components(
        find_hamming_edges(distinct.select("fingerprint"), max_distance)
    )
    members = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    members = materialize(members.drop("count"), "members")
    groups = members.groupBy("component").agg(*aggregations)
    linked = salted_join(
        members.drop("first"),
        groups.drop("count"),
        groups.drop("first"),
        ["fingerprint"],
    )
    # A fingerprint with a single document and no edges needs no lookup entry.
    canonical_lookup = (
        linked.select("fingerprint", "first")
        .unionByName(distinct.where("count > 1").drop("count"))
        .groupBy("fingerprint")
        .agg(F.min("first").alias("first"))
    )
    canonical_key = F.coalesce("first", doc_key)
    return salted_join(
        fingerprints, canonical_lookup, distinct.drop("first"), ROW_KEY
    ).select(
        *ROW_KEY,
        "doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == doc_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one canonical row per group from :func:`near_duplicate_groups`, with all its columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return select_one_row_per_key(docs, groups.where("is_first"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. A shingle is consecutive words
    joined by a space, weighted by frequency. A text shorter than ``shingle_words`` is one shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SHINGLE_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) connecting all distinct ``fingerprints`` within ``max_distance``.

    Fingerprints that share a variant are linked to the one nearest that variant instead of
    pairwise. This yields the same components with an edge count linear in the fingerprint count.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("Ball hashing is practical for distances from 0 to 6 bits")
    radii = range(math.ceil(max_distance / 2) + 1)
    bit_combinations = (
        bits for radius in radii for bits in combinations(range(64), radius)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )

    n_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    n_buckets = max(
        4 * n_partitions, fingerprints.count() * len(masks) / _VARIANTS_PER_BUCKET
    )
    width = math.ceil(math.log2(n_buckets))
    masks = masks[np.argsort(_xor_fold(masks, width), kind="stable")]
    mask_folds = F.lit(np.unique(_xor_fold(masks, width)).astype(np.int64))

    def find_bucket_edges(key: tuple, rows: pa.Table) -> pa.Table:
        hashes = rows["fingerprint"].to_numpy().view(np.uint64)
        a, b = _find_colliding_pairs(np.sort(hashes), key[0].as_py(), masks, width)
        is_match = np.bitwise_count(a ^ b) <= max_distance
        return pa.table(
            {"a": a[is_match].view(np.int64), "b": b[is_match].view(np.int64)}
        )

    ship_library(fingerprints.sparkSession)
    shifted = (
        F.shiftrightunsigned("fingerprint", shift) for shift in range(0, 64, width)
    )
    base_bucket = reduce(lambda acc, x: acc.bitwiseXOR(x), shifted).bitwiseAND(
        (1 << width) - 1
    )
    return (
        fingerprints.select("fingerprint", base_bucket.alias("home"))
        .withColumn("move", F.explode(mask_folds))
        .select("fingerprint", F.expr("home ^ move").alias("bucket"))
        .repartition(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_bucket_edges, "a long, b long")
        .distinct()
    )


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in split_by_text_size(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = pa.array(
            [fingerprint(text, shingle_words) for text in texts], pa.int64()
        )
        yield batch.drop_columns("text").append_column("fingerprint", fingerprints)


def _xor_fold(values: np.ndarray, width: int) -> np.ndarray:
    return reduce(xor, (values >> shift for shift in range(0, 64, width))) & (
        (1 << width) - 1
    )


def _find_colliding_pairs(
    hashes: np.ndarray, bucket: int, masks: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs of sorted ``hashes`` that share a variant in ``bucket``."""
    mask_folds = _xor_fold(masks, width)
    targets = _xor_fold(hashes, width) ^ np.uint64(bucket)
    mask_starts = np.searchsorted(mask_folds, targets)
    mask_counts = np.searchsorted(mask_folds, targets, "right") - mask_starts
    hash_idx = np.repeat(np.arange(len(hashes)), mask_counts)
    variants = hashes[hash_idx] ^ masks[concat_ranges(mask_starts, mask_counts)]

    order = np.argsort(variants)
    is_repeat = ~run_start_mask(variants[order])
    hash_idx, variants = (
        x[order[is_repeat | np.roll(is_repeat, -1)]] for x in (hash_idx, variants)
    )
    order = np.lexsort(
        (hash_idx, np.bitwise_count(variants ^ hashes[hash_idx]), variants)
    )
    hash_idx, is_first = hash_idx[order], run_start_mask(variants[order])
    nearest_idx = hash_idx[run_start_indices(is_first)][~is_first]
    other_idx = hash_idx[~is_first]
    pairs = np.unique(
        np.minimum(nearest_idx, other_idx) << 32 | np.maximum(nearest_idx, other_idx)
    )
    return hashes[pairs >> 32], hashes[pairs & 0xFFFFFFFF]
