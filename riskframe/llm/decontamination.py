"""Detect benchmark contamination, including reordered fragments, with greedy string tiling.

A *tile* is a word sequence shared by a benchmark item and a document. Tiles are selected longest
first and cannot overlap on either side, but may appear in any order (Wise, "String similarity via
greedy string tiling and running Karp-Rabin matching", 1993). A document is contaminated if its
tiles reach the coverage threshold for an item.

Every tile consists of *seeds*: n-grams of the minimum tile length. The corpus is scanned once and
reduced to the seeds that pass a Bloom filter of benchmark seeds. These are joined to the items, and
each pair is tiled on only its shared seeds, even if the document contains the whole benchmark.
"""

import heapq
from collections import defaultdict
from functools import partial
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm import arrays
from riskframe.llm.arrays import Batches
from riskframe.llm.corpus import (
    ROW_KEY,
    ROW_KEY_TYPE,
    select_keyed_texts,
    text_or_empty,
    drop_rows_by_key,
)
from riskframe.llm.hashing import KarpRabin, Words
from riskframe.llm.tasks import map_batches
from riskframe.operators.joins import lookup, salted_join
from riskframe.sources.scratch import materialize, materialize_all

# The seed filter is a fixed 8 MB Bloom filter, regardless of benchmark size. A seed's high bits
# select a 64-bit word, and its low bits select two bits within that word.
_FILTER_ADDRESS_BITS = 20

# Initial match length to search for. It is halved after each pass.
_INITIAL_SEARCH_SIZE = 16


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_tile: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Flag documents whose tiles of ``min_tile`` words or more cover ``min_coverage`` of an item.

    ``benchmark`` has ``item_id`` and ``text``. Words are lower-cased alphanumeric sequences.

    Returns one row per row of ``docs``, with ``ROW_KEY``, ``doc_id``, ``contaminated``, ``n_items``
    (the number of matched items), and the ``item_id``, ``coverage`` and ``n_tiles`` of the match
    with the highest coverage (null if there is none). Ties go to the lowest item id. Null or empty
    texts and items shorter than a tile never match. Long texts are not truncated. Duplicate
    documents get the same result, duplicate items count once, and null ids are preserved. Other
    columns are ignored. An empty corpus returns no rows, and an empty benchmark flags nothing.
    """
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "A tile has at least one word, and the coverage is a share above 0"
        )
    items = _tokenise_items(benchmark, min_tile, min_coverage)
    seeds = items.select(
        "item", "needed", F.posexplode("seeds").alias("position", "seed")
    )
    scanned = map_batches(
        select_keyed_texts(docs),
        partial(_scan, _broadcast_seed_filter(seeds), min_tile),
        f"{ROW_KEY_TYPE}, doc_id long, hits array<struct<position: long, seed: long>>",
    )
    scanned = materialize(scanned, "seed-hits")

    tiled_pairs = map_batches(
        _candidates(scanned, items, _select_probe_seeds(seeds, min_tile), min_tile),
        partial(_tile_batches, min_tile),
        f"{ROW_KEY_TYPE}, item_id long, needed long, n_words long, covered long, n_tiles long",
    )
    coverage = F.col("covered") / F.col("n_words")
    sortable_match = F.struct(
        -coverage, "item_id", coverage.alias("coverage"), "n_tiles"
    )
    matches = (
        tiled_pairs.where("covered >= needed")
        .groupBy(ROW_KEY)
        .agg(F.count("*").alias("n_items"), F.min(sortable_match).alias("best"))
    )
    return lookup(scanned, matches, ROW_KEY).select(
        *ROW_KEY,
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        "best.coverage",
        "best.n_tiles",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the ``docs`` flagged by :func:`find_contamination`, preserving all columns."""
    return drop_rows_by_key(
        docs, find_contamination(docs, benchmark).where("contaminated")
    )


def find_greedy_tiles(
    item: np.ndarray, text: np.ndarray, min_tile: int
) -> list[tuple[int, int, int]]:
    """Return the tiles of two token arrays as (item start, text start, length), longest first.

    Ties are broken by start position in the item, then in the text. If a match overlaps an earlier
    tile, its uncovered fragments are requeued with their new lengths.
    """
    hashers = KarpRabin(item), KarpRabin(text)
    # Tiled tokens are overwritten with a different sentinel on each side so they cannot rematch.
    item_tokens = [*item.tolist(), "laid"]
    text_tokens = [*text.tolist(), "taken"]
    tiles, search_length = [], max(_INITIAL_SEARCH_SIZE, min_tile)
    while True:
        item_hashes, text_hashes = (
            hasher.windows(
                np.arange(len(tokens) - search_length + 1), search_length
            ).tolist()
            for hasher, tokens in zip(hashers, (item, text))
        )
        starts_by_hash = defaultdict(list)
        for i, window_hash in enumerate(item_hashes):
            starts_by_hash[window_hash].append(i)
        queue = []
        for j, window_hash in enumerate(text_hashes):
            for i in starts_by_hash.get(window_hash, ()):
                if item_tokens[i - 1] != text_tokens[j - 1]:
                    length = next(
                        k for k in count() if item_tokens[i + k] != text_tokens[j + k]
                    )
                    if length >= search_length:
                        queue.append((-length, i, j))

        heapq.heapify(queue)
        while queue:
            neg_length, i, j = heapq.heappop(queue)
            for is_uncovered, run in groupby(
                range(-neg_length), lambda k: item_tokens[i + k] == text_tokens[j + k]
            ):
                run_start, *rest = run
                length = 1 + len(rest)
                if is_uncovered and length == -neg_length:
                    item_tokens[i : i + length] = ["laid"] * length
                    text_tokens[j : j + length] = ["taken"] * length
                    tiles.append((i, j, length))
                elif is_uncovered and length >= search_length:
                    heapq.heappush(queue, (-length, i + run_start, j + run_start))
        if search_length == min_tile:
            return tiles
        search_length = max(search_length // 2, min_tile)


def _tokenise_items(
    benchmark: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    """Return distinct items with ``tokens``, ``seeds`` and ``needed`` (minimum covered words)."""
    texts = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    items = texts.withColumn("item", F.xxhash64("item_id", "text")).transform(
        map_batches,
        partial(_tokenise_batches, min_tile),
        "item_id long, item long, tokens array<long>, seeds array<long>",
    )
    min_covered_words = F.ceil(F.round(F.size("tokens") * min_coverage, 9))
    return materialize(
        items.where("size(seeds) > 0").withColumn("needed", min_covered_words), "items"
    )


def _select_probe_seeds(seeds: DataFrame, min_tile: int) -> DataFrame:
    """Select each item's probe seeds: a document must share one to reach the coverage threshold.

    An item's seeds that are most frequent in the benchmark are dropped, provided they cannot reach
    the threshold on their own. This keeps common phrases from causing a join explosion.
    """
    seed_counts = seeds.groupBy("seed").count()
    seeds_with_counts = salted_join(
        seeds, seed_counts.withColumnRenamed("count", "uses"), seed_counts, ["item"]
    )
    seed_struct = F.struct("position", "seed", "uses")
    items = seeds_with_counts.groupBy("item", "needed").agg(
        F.sort_array(F.collect_list(seed_struct)).alias("all")
    )

    def get_max_seed_count(word_pos: Column) -> Column:
        first_seed = F.greatest(word_pos - min_tile + 1, F.lit(1))
        return F.array_max(
            F.slice("all", first_seed, word_pos - first_seed + 1)["uses"]
        )

    max_count_per_word = F.transform(
        F.sequence(F.lit(1), F.size("all") + (min_tile - 1)), get_max_seed_count
    )
    count_threshold = F.element_at(
        F.sort_array(max_count_per_word, asc=False), F.col("needed").cast("int")
    )
    return (
        items.withColumn("limit", count_threshold)
        .select("item", "needed", "limit", F.inline("all"))
        .where(F.col("uses") <= F.col("limit"))
        .select("seed", "item", "needed")
    )


def _candidates(
    scanned: DataFrame, items: DataFrame, probes: DataFrame, min_tile: int
) -> DataFrame:
    """Return document-item pairs that may reach the coverage threshold, with their shared seeds."""
    min_covered_words = items.agg(F.min("needed")).first()[0] or 1
    seed_positions = (
        scanned.withColumn("reach", F.size("hits") * min_tile)
        .where(F.col("reach") >= min_covered_words)
        .select(*ROW_KEY, "reach", F.inline("hits"))
        .groupBy(*ROW_KEY, "reach", "seed")
        .agg(F.collect_set("position").alias("positions"))
    )
    seed_positions, probes = materialize_all(places=seed_positions, probes=probes)
    pairs = salted_join(
        seed_positions, probes, seed_positions.groupBy("seed").count(), ROW_KEY, "inner"
    )
    pairs = materialize(
        pairs.where("reach >= needed").select(*ROW_KEY, "item").distinct(), "pairs"
    )
    pairs = salted_join(pairs, items, pairs.groupBy("item").count(), ROW_KEY, "inner")
    shared_seeds = (
        pairs.select(
            *ROW_KEY, "item", F.explode(F.array_distinct("seeds")).alias("seed")
        )
        .join(seed_positions, [*ROW_KEY, "seed"])
        .groupBy(*ROW_KEY, "item")
        .agg(F.collect_list(F.struct("seed", "positions")).alias("shared"))
    )
    return pairs.join(shared_seeds, [*ROW_KEY, "item"])


def _broadcast_seed_filter(seeds: DataFrame) -> Broadcast:
    address = F.shiftrightunsigned("seed", 64 - _FILTER_ADDRESS_BITS).alias("address")
    bitmask = F.expr(
        "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63))"
    )
    bits_by_address = (
        seeds.groupBy(address).agg(F.bit_or(bitmask).alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(1 << _FILTER_ADDRESS_BITS, np.int64)
    bloom_filter[bits_by_address["address"].to_numpy()] = bits_by_address[
        "bits"
    ].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bloom_filter.view(np.uint64))


def _compute_seeds(texts: pa.Array, min_tile: int) -> tuple[np.ndarray, ...]:
    """Return each text's word offset, the token hashes, and the seed starting at each word."""
    cleaned_texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    data, offsets = arrays.to_flat_bytes(pc.utf8_lower(cleaned_texts))
    is_word_byte = (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 0x7F)
    words = Words.where(is_word_byte, offsets)
    tokens = words.hashes(data)
    seeds = KarpRabin(tokens).windows(np.arange(len(tokens) - min_tile + 1), min_tile)
    return words.first, tokens, seeds


def _filter_in_bounds_windows(
    word_offsets: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the row indices and starts of word windows that do not cross a text boundary."""
    rows = arrays.positions_to_rows(word_offsets, starts)
    in_bounds = starts + length <= word_offsets[rows + 1]
    return rows[in_bounds], starts[in_bounds]


def _tokenise_batches(min_tile: int, batches: Batches) -> Batches:
    for batch in arrays.split_by_text_size(batches):
        word_offsets, tokens, seeds = _compute_seeds(batch["text"], min_tile)
        batch = batch.drop_columns("text")
        for name, values, length in (("tokens", tokens, 1), ("seeds", seeds, min_tile)):
            rows, starts = _filter_in_bounds_windows(
                word_offsets, np.arange(len(values)), length
            )
            list_array = arrays.to_list_array(
                rows, values[starts].view(np.int64), len(batch)
            )
            batch = batch.append_column(name, list_array)
        yield batch


def _scan(seed_filter: Broadcast, min_tile: int, batches: Batches) -> Batches:
    for batch in arrays.split_by_text_size(batches):
        word_offsets, _, seeds = _compute_seeds(batch["text"], min_tile)
        bits = seed_filter.value[(seeds >> (64 - _FILTER_ADDRESS_BITS)).view(np.int64)]
        hit_positions = np.flatnonzero(
            (bits >> (seeds & 63)) & (bits >> ((seeds >> 6) & 63)) & 1
        )
        rows, starts = _filter_in_bounds_windows(word_offsets, hit_positions, min_tile)
        fields = [starts - word_offsets[rows], seeds[starts].view(np.int64)]
        hits = pa.StructArray.from_arrays(fields, ["position", "seed"])
        batch = batch.drop_columns("text")
        yield batch.append_column("hits", arrays.to_list_array(rows, hits, len(batch)))


def _tile_batches(min_tile: int, batches: Batches) -> Batches:
    for batch in batches:
        results = []
        for tokens, seeds, shared_seeds in zip(
            batch["tokens"], batch["seeds"], batch["shared"]
        ):
            item = tokens.values.to_numpy().view(np.uint64)
            text = _extract_shared_tokens(
                item, seeds.as_py(), shared_seeds.as_py(), min_tile
            )
            lengths = [
                length for _, _, length in find_greedy_tiles(item, text, min_tile)
            ]
            results.append((len(item), sum(lengths), len(lengths)))
        batch = batch.select([*ROW_KEY, "item_id", "needed"])
        columns = np.array(results, np.int64).reshape(-1, 3).T
        for name, values in zip(("n_words", "covered", "n_tiles"), columns):
            batch = batch.append_column(name, pa.array(values))
        yield batch


def _extract_shared_tokens(
    item: np.ndarray, seeds: list[int], shared_seeds: list[dict], min_tile: int
) -> np.ndarray:
    """Reconstruct the document tokens covered by shared seeds, inserting a 0 for each gap."""
    start_by_seed = {seed: start for start, seed in enumerate(seeds)}
    starts = np.array(
        [
            (pos, start_by_seed[hit["seed"]])
            for hit in shared_seeds
            for pos in hit["positions"]
        ]
    )
    text_positions, item_positions = (
        np.add.outer(side, np.arange(min_tile)).ravel() for side in starts.T
    )
    positions, unique_indices = np.unique(text_positions, return_index=True)
    return np.insert(
        item[item_positions[unique_indices]],
        np.flatnonzero(np.diff(positions) > 1) + 1,
        0,
    )
