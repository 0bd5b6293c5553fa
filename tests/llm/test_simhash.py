"""Test SimHash Hamming-ball search against a brute-force comparison of all fingerprint pairs."""

import random

import pytest
import xxhash

from riskframe.llm.simhash import (
    find_hamming_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.samples import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def reference_fingerprint(text):
    words = [
        "".join(c.lower() if c.isascii() else c for c in word)
        for word in split_words(text)
    ]
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node.update(
                dict.fromkeys(component_by_node[b], component_by_node[a])
            )
    return component_by_node


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    component_by_node = components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 4)
    )
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids = [
            i
            for (i, _), other in zip(rows, fingerprints)
            if other in component_by_node[fingerprint] and i is not None
        ]
        yield doc_id, fingerprint, min(ids, default=None)


def assert_matches_reference(spark, rows, **options):
    result = near_duplicate_groups(documents(spark, rows, **options)).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result]
    assert sort_rows(actual) == sort_rows(brute_force(rows))
    return actual


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_edges_are_within_distance_and_preserve_connected_components(spark, distance):
    rng, fingerprints = random.Random(distance), [0, 2**64 - 1]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = {value - (value >> 63 << 64) for value in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = set(map(tuple, find_hamming_edges(fingerprints_df, distance).collect()))
    reference_edges = find_pairs_within_distance(fingerprints, distance)
    assert edges <= set(reference_edges)
    assert components(fingerprints, edges) == components(fingerprints, reference_edges)


def test_groups_large_cluster_of_exact_and_near_duplicates(spark):
    rng = random.Random(0)
    words = generate_text(0, 300).split()
    rows = [(i, generate_text(i, 30)) for i in range(1, 100)]
    for i in range(100, 300):
        if i % 2:
            words[rng.randrange(300)] = f"Edit{i}"
        rows.append((i, " ".join(words)))
    result = assert_matches_reference(spark, rows)
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in result
                if component_id == 100
            }
        )
        > 5
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    assert_matches_reference(
        spark,
        [*make_edge_case_rows(), (20, "ONE"), (21, "É a"), (22, "é A")],
        clashing=True,
    )


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(1, 50)
    rows = [
        (3, text),
        (3, text),
        (4, text.title()),
        (None, text),
        (7, None),
        (8, ""),
        (None, "x"),
    ]
    docs_df = documents(spark, rows, clashing=True)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sort_rows(row[:2] for row in deduped_df.collect()) == [
        (3, text),
        (7, None),
        (None, "x"),
    ]


def test_handles_empty_input(spark):
    assert assert_matches_reference(spark, []) == []
