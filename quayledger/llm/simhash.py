"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Two fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte positions. An
inverted index on positional bytes counts the matches for each pair. Candidate pairs that reach this minimum are
verified, and the resulting edges are grouped into connected components.

A posting list keyed on a single byte would hold 1/256 of the corpus, so the index is sharded: ``d`` differing bits
affect at most ``d`` of the four byte pairs, so every edge falls in a shard whose members match on the other pairs.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from quayledger.llm.batches import text_chunks, utf8_texts
from quayledger.llm.spread import salted_join, filter_by_keys, row_key
from quayledger.operators.components import connected_components
from quayledger.operators.lineage import materialize_as_parquet

SEED = 42
BYTE_PAIRS = ((0, 1), (2, 3), (4, 5), (6, 7))
SHINGLES_PER_BATCH = 2**15


def compute_fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return a text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle,
    and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, start, None) for start in range(shingle_size)), strict=False
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its component).

    Null and empty texts have fingerprint 0 and form one group. ``component_id`` is null only if every id in the
    group is null.
    """
    return _cluster_documents(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the minimum id in each group, with all its columns. Duplicates of that row are dropped too."""
    clustered = _cluster_documents(docs, shingle_words, max_distance)
    key_counts = clustered.groupBy(
        "key", (col("key") == col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialize_as_parquet(key_counts.filter("NOT leads OR count > 1"))
    unique_docs = filter_by_keys(docs, duplicate_keys, "left_anti")
    repeated_canonical_keys = duplicate_keys.filter("leads")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_keys(docs, repeated_canonical_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 2, max_list_size: int = 8
) -> DataFrame:
    """Return ``(source, target)`` edges between distinct ``fingerprint`` values.

    The edges yield the same connected components as linking every pair within ``max_distance`` bits.

    Pairs are enumerated only for posting lists of up to ``max_list_size`` entries. Longer lists come from large
    near-duplicate groups and are handled by ``_find_edges_by_neighbourhood``, which preserves connectivity and
    keeps the cost linear.
    """
    if not 0 <= max_distance < len(BYTE_PAIRS):
        raise ValueError(
            f"max_distance must be from 0 to {len(BYTE_PAIRS) - 1}, not {max_distance}"
        )
    postings = fingerprints.select(
        "fingerprint",
        _explode_masks(_posting_list_masks(max_distance)).alias("positions"),
    )
    postings = postings.withColumn(
        "bytes", col("fingerprint").bitwiseAND(col("positions"))
    )
    join_keys = ["positions", "bytes"]
    list_sizes = materialize_as_parquet(
        postings.groupBy(*join_keys)
        .agg(count("*").alias("members"))
        .filter("members > 1")
    )
    shared_postings = materialize_as_parquet(
        salted_join(postings, list_sizes, join_keys, "fingerprint")
    )

    short_lists = shared_postings.filter(col("members") <= max_list_size)
    sources, targets = (
        short_lists.select(*join_keys, col("fingerprint").alias(side))
        for side in ("source", "target")
    )
    match_counts = (
        sources.join(targets, join_keys)
        .filter("source < target")
        .groupBy("source", "target")
        .agg((bit_count(bit_or("positions")) / 8).alias("shared_bytes"))
    )
    candidates = match_counts.filter(col("shared_bytes") >= 8 - max_distance)
    verified = candidates.filter(
        bit_count(col("source").bitwiseXOR(col("target"))) <= max_distance
    )
    long_list_fingerprints = (
        shared_postings.filter(col("members") > max_list_size)
        .select("fingerprint")
        .distinct()
    )
    return verified.select("source", "target").union(
        _find_edges_by_neighbourhood(long_list_fingerprints, max_distance)
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``(key, fingerprint, leader)`` for each row. Fingerprints are deduplicated before the search."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        chunks = text_chunks([pa.record_batch({"text": texts})])
        return pa.array(
            [
                compute_fingerprint(text, shingle_words)
                for chunk in chunks
                for text in utf8_texts(chunk)
            ],
            pa.int64(),
        )

    fingerprint = arrow_udf(compute_fingerprints, "long")("text")
    doc_fingerprints = materialize_as_parquet(
        docs.select(row_key(docs).alias("key"), fingerprint.alias("fingerprint"))
    )
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_fingerprints = materialize_as_parquet(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("members")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    component_members = materialize_as_parquet(
        distinct_fingerprints.join(components, "fingerprint")
    )
    canonical_keys = materialize_as_parquet(
        component_members.groupBy("component").agg(
            F.min("first").alias("leader"), count("*").alias("members")
        )
    )
    with_canonical_keys = salted_join(
        component_members.select("fingerprint", "component"),
        canonical_keys,
        ["component"],
        "fingerprint",
    )
    assignments = distinct_fingerprints.join(
        with_canonical_keys.select("fingerprint", "leader"), "fingerprint", "left"
    )
    assignments = materialize_as_parquet(
        assignments.select(
            "fingerprint", "members", coalesce("leader", "first")["key"].alias("leader")
        )
    )
    return salted_join(doc_fingerprints, assignments, ["fingerprint"], "key")


def _posting_list_masks(max_distance: int) -> list[int]:
    """Return a bitmask for every combination of a shard's bytes and one byte outside that shard."""
    shards = [
        sum(pairs, ())
        for pairs in combinations(BYTE_PAIRS, len(BYTE_PAIRS) - max_distance)
    ]
    return [
        sum(0xFF << 8 * pos for pos in (*shard, byte))
        for shard in shards
        for byte in range(8)
        if byte not in shard
    ]


def _find_edges_by_neighbourhood(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Find edges with a meet-in-the-middle search over Hamming neighbourhoods.

    Two fingerprints are near duplicates if and only if their neighbourhoods of half the distance overlap.
    Fingerprints that share a neighbour are linked to a single representative rather than pairwise.
    """

    def expand_neighbourhood(radius: int, col_name: str) -> DataFrame:
        flip_masks = [
            sum(1 << bit for bit in bits)
            for size in range(radius + 1)
            for bits in combinations(range(64), size)
        ]
        with_masks = fingerprints.select(
            col("fingerprint").alias(col_name), _explode_masks(flip_masks).alias("flip")
        )
        return with_masks.select(
            col_name, col(col_name).bitwiseXOR(col("flip")).alias("middle")
        )

    representatives = (
        expand_neighbourhood(max_distance // 2, "source")
        .groupBy("middle")
        .agg(F.min("source").alias("source"))
    )
    edges = representatives.hint("merge").join(
        expand_neighbourhood((max_distance + 1) // 2, "target"), "middle"
    )
    return edges.filter("source != target").select("source", "target")


def _explode_masks(masks: Iterable[int]) -> Column:
    signed_masks = np.array(list(masks), np.uint64).view(np.int64).tolist()
    return explode(lit(signed_masks).cast("array<bigint>"))
