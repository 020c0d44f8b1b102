from __future__ import annotations

import random
from itertools import islice

import pytest
import regex
from pyspark.sql import Window
from pyspark.sql.functions import col, lit

from quayledger.llm import queries, spotsigs
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_df,
    reference_component_ids,
    prose,
    read_table_rows,
)
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples


def reference_signatures(
    text: str | None, distance: int = 1, chain: int = 2
) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    anchors = set(spotsigs.ANCHORS)

    def build_signature(start: int, stopwords: set[str]) -> tuple:
        next_words = (
            words[i] for i in range(start + 1, len(words)) if words[i] not in stopwords
        )
        return (
            words[start],
            *islice(next_words, distance - 1, distance * chain, distance),
        )

    signatures = {
        build_signature(i, anchors) for i, word in enumerate(words) if word in anchors
    }
    return {sig for sig in signatures if len(sig) > 1} or {
        build_signature(i, set()) for i in range(len(words))
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def reference_classes(rows: list[tuple], threshold: float) -> list[dict]:
    ids = [row[0] for row in rows]
    signature_sets = [reference_signatures(row[1]) for row in rows]
    class_ids = reference_component_ids(
        ids, lambda i, j: jaccard(signature_sets[i], signature_sets[j]) >= threshold
    )
    return [
        {"doc_id": doc_id, "n_signatures": len(signatures), "class_id": class_id}
        for doc_id, signatures, class_id in zip(
            ids, signature_sets, class_ids, strict=True
        )
    ]


@pytest.mark.parametrize(("distance", "chain"), [(1, 2), (2, 3)])
def test_similarity_matches_jaccard_index_of_signatures(spark, distance, chain):
    pairs = [(text, text) for _, text in EDGE_CASE_DOCUMENTS] + [
        (text, (text or "")[:80]) for _, text in EDGE_CASE_DOCUMENTS
    ]
    pairs += [
        (prose(1, 90), prose(1, 60) + prose(2, 30)),
        ("red green blue the", "red green grey"),
        ("The of", None),
    ]
    pairs_df = make_df(spark, pairs, text="string", other="string")
    config = spotsigs.SpotSigsConfig(distance=distance, chain=chain)
    comparisons = collect_rows(
        spotsigs.compare_texts(pairs_df, {"other": col("other")}, config)
    )
    assert len(comparisons) == len(pairs)
    for row in comparisons:
        left, right = (
            reference_signatures(row["row"][name], distance, chain)
            for name in ("text", "other")
        )
        is_pruned = min(len(left), len(right)) < 0.1 * max(len(left), len(right))
        assert row["near_other"] == pytest.approx(
            0 if is_pruned else jaccard(left, right)
        )
        assert len(row["fingerprint"]) == 16 * len(left)
        assert (row["fingerprint"] == row["other_fingerprint"]) == (left == right)


def test_compares_each_version_with_previous_version(spark):
    texts = [
        prose(1, 90),
        prose(1, 60) + prose(2, 30),
        prose(1, 60) + prose(2, 30),
        None,
        "",
    ]
    versions_df = make_df(spark, list(enumerate(texts)), version="int64", text="string")
    versions_df = versions_df.withColumns(
        {
            name: lit(1)
            for name in ("page", "own", "row", "earlier_set", "a.much.longer.name")
        }
    )
    result_df = spotsigs.compare_texts(
        versions_df, {"earlier": Window.partitionBy("page").orderBy("version")}
    )
    signature_sets = [reference_signatures(text) for text in [None, *texts]]
    expected = [
        {"version": i, "near_earlier": jaccard(*signature_sets[i : i + 2])}
        for i in range(len(texts))
    ]
    assert_same_rows(result_df.select("row.version", "near_earlier"), expected)
    assert result_df.select("row.*").columns == versions_df.columns


def test_fingerprint_ignores_navigation_boilerplate_and_case(spark):
    article = "The ferry sailed at dawn with forty crates"
    pairs_df = make_df(
        spark,
        [(article, f"Home | News | Login\n{article.upper()}!")],
        text="string",
        other="string",
    )
    assert collect_sorted_tuples(
        spotsigs.compare_texts(pairs_df, {"other": col("other")}), "near_other"
    ) == [(1.0,)]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similarity_classes_match_brute_force(spark, threshold):
    rng = random.Random(3)
    rows = list(EDGE_CASE_DOCUMENTS)
    for doc_id in range(330):
        words = prose(
            doc_id % 3 and doc_id % 25, rng.randrange(70, 100), vocabulary=40
        ).split()
        for _ in range(rng.randrange(8)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(5)}"
        rows.append((doc_id, " ".join(words)))
    assert_same_rows(
        spotsigs.find_similarity_classes(documents(spark, rows), threshold),
        reference_classes(rows, threshold),
    )


def test_empty_table(spark):
    assert spotsigs.find_similarity_classes(documents(spark, [])).isEmpty()
    assert spotsigs.compare_texts(documents(spark, []), {}).isEmpty()


def test_sample_corpus(spark, tiny_dir):
    expected = reference_classes(
        read_table_rows(tiny_dir, "documents", "doc_id", "text"), 0.8
    )
    assert_same_rows(queries.spot_signature_classes(spark, tiny_dir), expected)
