from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import length

from quayledger.llm import mixing, queries
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, prose, read_table_rows
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples

SOURCES = ["big"] * 12 + ["Z", "a", "é", "\U0001f600", "\uffff", "", None]
ROWS = [(i, prose(i, 5 + i % 40) + "\n", SOURCES[i % len(SOURCES)]) for i in range(400)]


def count_tokens(text: str | None) -> int:
    return len((text or "").encode().split())


def reference_targets(rows: list[tuple]) -> dict[str | None, float]:
    token_counts = Counter()
    for _, text, source in rows:
        token_counts[source] += count_tokens(text)
    weights = {
        name: i % 3 + 1
        for i, name in enumerate(
            sorted(token_counts, key=lambda name: (name is None, name))
        )
    }
    targets = {}
    while True:
        tokens_per_weight = (token_counts.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name, weight in weights.items()
            if tokens_per_weight * weight > 3 * token_counts[name]
        ]
        if not capped_sources:
            return targets | {
                name: tokens_per_weight * weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 3 * token_counts[name]
            del weights[name]


def assert_exact_budgets(allocations: list[dict], rows: list[tuple]) -> None:
    targets = reference_targets(rows)
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    assert Counter((row["doc_id"], row["size"]) for row in allocations) == Counter(
        (doc_id, count_tokens(text)) for doc_id, text, _ in rows
    )
    for source, target in targets.items():
        source_rows = [
            row for row in allocations if source_by_id[row["doc_id"]] == source
        ]
        assert [row["target"] for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row["source_size"] for row in source_rows} == {
            sum(row["size"] for row in source_rows)
        }
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 0.5
        epochs = [row["taken"] / row["size"] for row in source_rows if row["size"]] or [
            0
        ]
        assert max(epochs) <= min(3, min(epochs) + 1)
        assert sum(count % 1 > 0 for count in epochs) <= 1


def test_token_budgets_are_exact_regardless_of_partitioning(spark, settings):
    rows = [
        *ROWS,
        (500, None, "silent"),
        *((doc_id, text, "big") for doc_id, text in EDGE_CASE_DOCUMENTS),
    ]
    allocations = collect_rows(
        mixing.allocate(documents(spark, rows), queries.TRAINING_MIX)
    )
    assert_exact_budgets(allocations, rows)
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 13,
        }
    )
    assert_same_rows(
        mixing.allocate(documents(spark, rows[::-1]), queries.TRAINING_MIX), allocations
    )


def test_mixed_documents_contain_exactly_the_allocated_tokens(spark):
    rows = [*ROWS, (500, None, "a"), (501, " ", "a")]
    docs_df = documents(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    mixed_df = mixing.mix_documents(docs_df, queries.TRAINING_MIX)
    text_by_id = {doc_id: text for doc_id, text, _ in rows}
    token_counts = Counter()
    assert mixed_df.dtypes == docs_df.dtypes
    for row in collect_rows(mixed_df):
        assert text_by_id[row["doc_id"]].startswith(row["text"])
        assert (row["n_chars"], row["key"]) == (len(row["text"]), "extra")
        token_counts[row["doc_id"]] += count_tokens(row["text"])
    allocated_df = mixing.allocate(docs_df, queries.TRAINING_MIX).filter("taken > 0")
    assert sorted(token_counts.items()) == collect_sorted_tuples(
        allocated_df, "doc_id", "taken"
    )


def test_explicit_source_weights_and_duplicate_rows(spark):
    ten_words = "w " * 10
    rows = [
        (1, ten_words, "web"),
        (1, ten_words, "web"),
        (2, ten_words, None),
        (3, ten_words, "unnamed"),
    ]
    allocated_df = mixing.allocate(
        documents(spark, rows),
        mixing.MixConfig({"web": 1, None: 9}, share=0.8, max_epochs=2),
    )
    assert collect_sorted_tuples(allocated_df, "doc_id", "target", "taken") == [
        (1, 12, 6),
        (1, 12, 6),
        (2, 20, 20),
        (3, 0, 0),
    ]


def test_empty_table(spark):
    assert mixing.allocate(documents(spark, []), queries.TRAINING_MIX).isEmpty()


def test_sample_corpus(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_exact_budgets(collect_rows(queries.source_mix(spark, sample_dir)), rows)
