from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from quayledger.llm import decontamination, queries
from quayledger.operators.lookup import BROADCAST_SETTING
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_df,
    prose,
    sha256,
    read_table_rows,
)
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_hits(rows: list[tuple], items: list[tuple]) -> list[dict]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[start : start + 10]].add(
                "" if item_id is None else str(item_id)
            )
    lengths = {len(ngram) for ngram in ngram_index}
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    positions.update(range(start, start + length))
                    item_ids |= ngram_index[words[start : start + length]]
        results.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "hit": sorted(positions),
                "item_ids": sorted(item_ids),
            }
        )
    return results


def benchmark(spark, items):
    return make_df(spark, items, item_id="int64", text="string")


@pytest.mark.parametrize(("gram_words", "large"), [(5, False), (2, True)])
def test_finds_all_ngram_matches(spark, settings, monkeypatch, gram_words, large):
    if large:
        settings({BROADCAST_SETTING: -1})
        monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    rng = random.Random(1)

    # A three-word vocabulary produces frequent hash ties and near matches.
    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "é"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(n_words)
        )

    items = [
        (item_id, generate_text(length))
        for item_id, length in enumerate([4, 5, 6, 7, 9, 10, 11, 40, 40, 60, 200])
    ]
    items += [
        (2, generate_text(12)),
        (None, "x " * 12),
        (20, None),
        (21, "?!"),
        (22, "ONE"),
        items[8],
    ]
    items.append((100, " ".join(prose(906, 40_000).split()[-10:])))
    rows = [(doc_id, generate_text(rng.randrange(300))) for doc_id in range(80)]
    rows += [
        (90, "x " * 9),
        (91, "x " * 25),
        (92, items[7][1] + items[9][1][:70]),
        *EDGE_CASE_DOCUMENTS,
    ]

    actual = collect_rows(
        decontamination.find_contamination(
            documents(spark, rows), benchmark(spark, items), 10, gram_words
        )
    )
    for row in actual:
        row["hit"] = [
            position
            for span in row.pop("spans")
            for position in range(span["start"], span["end"])
        ]
        assert row.pop("n_hit") == len(row["hit"])
    assert_same_rows(actual, reference_hits(rows, items))


def test_drops_only_contaminated_rows(spark):
    item_words = prose(1, 30).split()
    clean_rows = [(1, " ".join(item_words[:9])), (2, "other"), *EDGE_CASE_DOCUMENTS]
    docs = documents(
        spark,
        [*clean_rows, (2, " ".join(item_words[5:15])), (None, " ".join(item_words))],
    )
    result_df = decontamination.drop_contaminated(
        docs, benchmark(spark, [(1, " ".join(item_words))])
    )
    assert_same_rows(result_df, documents(spark, clean_rows))


def test_empty_tables(spark):
    assert decontamination.find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a b")])
    ).isEmpty()
    result_df = decontamination.find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert collect_sorted_tuples(result_df) == [(1, 2, 0, [], [])]


def test_benchmark_overlap_matches_reference_on_sample_corpus(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    items = read_table_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(positions),
        )
        for doc_id, n_words, positions, item_ids in (
            row.values() for row in reference_hits(docs, items)
        )
    ]
    assert any(row[-1] for row in expected)
    assert collect_sorted_tuples(
        queries.benchmark_overlap(spark, sample_dir)
    ) == sorted(expected)
