from __future__ import annotations

import random

import pytest
from xxhash import xxh64_intdigest

from quayledger.llm import queries, simhash
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_df,
    reference_component_ids,
    prose,
    read_table_rows,
)
from tests.support.compare import assert_same_rows, collect_sorted_tuples


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            reference_component_ids(
                ids, lambda i, j: distance(fingerprints[i], fingerprints[j]) <= 2
            ),
            strict=True,
        )
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize(
    ("max_distance", "longest_list"),
    [(0, 8), (1, 8), (2, 1), (2, 8), (2, 1_000), (3, 8)],
)
def test_edges_form_same_components_as_brute_force(spark, max_distance, longest_list):
    rng, fingerprints = random.Random(max_distance), set()
    for group_size, n_bits in [(150, 14), *[(4, 64)] * 60]:
        centre, mutable_bits = rng.getrandbits(64), rng.sample(range(64), n_bits)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(mutable_bits, rng.randrange(4)))
            for _ in range(group_size)
        }
    fingerprints = sorted(map(signed, fingerprints))
    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], fingerprint="int64"
    )
    edges = {
        frozenset(edge)
        for edge in collect_sorted_tuples(
            simhash.find_near_duplicate_edges(
                fingerprints_df, max_distance, longest_list
            )
        )
    }
    assert all(distance(*edge) <= max_distance for edge in edges)
    expected = reference_component_ids(
        fingerprints,
        lambda i, j: distance(fingerprints[i], fingerprints[j]) <= max_distance,
    )
    assert (
        reference_component_ids(
            fingerprints,
            lambda i, j: frozenset((fingerprints[i], fingerprints[j])) in edges,
        )
        == expected
    )


def test_edge_cases_and_large_duplicate_groups(spark):
    rows = [(i, prose(1, 400).upper()) for i in range(250)]
    rows += [
        (300 + i, f"{prose(2, 400)} tail{i}") for i in range(200)
    ] + EDGE_CASE_DOCUMENTS
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": signed(fingerprint),
            "component_id": component_id,
        }
        for doc_id, fingerprint, component_id in reference_groups(rows)
    ]
    assert_same_rows(
        simhash.find_near_duplicate_groups(documents(spark, rows)), expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a, text_b, text_c = (prose(seed, 50) for seed in range(3))
    rows = [
        (None, text_a),
        (5, text_a),
        (4, text_a),
        (4, text_a),
        (4, text_b),
        (7, None),
        (8, ""),
        (None, text_c),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df,
        documents(spark, [(4, text_a), (4, text_b), (7, None), (None, text_c)]),
    )


def test_empty_table(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_sample_corpus(spark, sample_dir):
    groups = reference_groups(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_tuples(queries.simhash_groups(spark, sample_dir)) == [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in sorted(groups)
    ]
