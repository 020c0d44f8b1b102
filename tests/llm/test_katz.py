from __future__ import annotations

import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayledger.llm import katz, queries, spread, word_pairs
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, read_table_rows
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKatz:
    """Reference Katz backoff model that implements the standard recursion with dictionaries."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.ngrams(text):
                for start in range(order):
                    self.followers[context[start:]][word] += 1
        self.words = self.followers[()]
        count_histograms = [Counter() for _ in range(order)]
        for context, next_word_counts in self.followers.items():
            count_histograms[len(context)].update(next_word_counts.values())
        self.discounts = [
            dict(enumerate(katz.good_turing_discounts(histogram, 5), 1))
            for histogram in count_histograms
        ]
        self.entry = cache(self.entry)

    def ngrams(self, text: str | None) -> list[tuple]:
        padded = ["start"] * (self.order - 1) + tokenize(text)
        return [
            (tuple(padded[i : i + self.order - 1]), word)
            for i, word in enumerate(tokenize(text))
        ]

    def entry(self, context: tuple) -> tuple[dict, float]:
        counts = self.followers.get(context, Counter())
        discounted = {
            word: count * self.discounts[len(context)].get(count, 1)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        return {word: count / total for word, count in discounted.items()}, (
            1 - sum(discounted.values()) / total
        ) / (1 - lower_order_mass)

    def probability(self, context: tuple, word: object) -> float:
        probabilities, backoff = self.entry(context)
        if word in probabilities:
            return probabilities[word]
        return backoff * (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.words) + 1)
        )

    def row(self, doc_id: int | None, text: str | None) -> dict:
        ngrams = self.ngrams(text)
        score = math.fsum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        n_known = sum(word in self.words for _, word in ngrams)
        return {
            "doc_id": doc_id,
            "n_tokens": len(ngrams),
            "n_known": n_known,
            "score": score,
        }


def zipf_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(60)))


def test_good_turing_discounts_match_hand_computed_values():
    # The correction for counts above 2 is 3 * 10 / 100, so d(1) = (0.6 - 0.3) / 0.7 and d(2) = (0.5 - 0.3) / 0.7.
    assert katz.good_turing_discounts({1: 100, 2: 30, 3: 10}, 2) == pytest.approx(
        [3 / 7, 2 / 7]
    )
    assert (
        katz.good_turing_discounts({1: 10, 2: 50}, 2)
        == katz.good_turing_discounts({}, 2)
        == [1, 1]
    )


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_normalised_reference_model(spark, tmp_path, monkeypatch, order):
    # Simulate a large input by making every task process many chunks.
    monkeypatch.setattr(katz, "CHUNK_BYTES", 2_000)
    train_rows = (
        [(i, zipf_text(i)) for i in range(400)]
        + EDGE_CASE_DOCUMENTS[:5]
        + [(1, "one two " * 500)]
    )
    reference = ReferenceKatz([text for _, text in train_rows], order)
    model_dir = str(tmp_path / "model")
    for context, _ in reference.ngrams("w1 w1 one two never w2 w77"):
        unknown_mass = reference.probability(context, "unknown") * (
            len(reference.words) + 1
        )
        assert unknown_mass + sum(
            reference.probability(context, word) for word in reference.words
        ) == pytest.approx(1, abs=1e-12)

    trained_model = katz.train(documents(spark, train_rows), model_dir, order)
    model = katz.KatzModel.load(spark, model_dir)
    assert model == trained_model
    # Every table has entries that are frequent enough to be salted.
    tables = [
        pq.read_table(f"{model_dir}/{kind}_{n + 1}")
        for kind in ("grams", "contexts")
        for n in range(order)
    ]
    assert all(
        max(table["count"].to_pylist()) > spread.ROWS_PER_SALT for table in tables
    )
    assert (
        model.counts(spark, order).groupBy().sum("count").first()[0]
        == model.tokens
        == reference.words.total()
    )

    rows = [(i, zipf_text(i)) for i in range(350, 450)] + EDGE_CASE_DOCUMENTS
    assert_same_rows(
        katz.score(documents(spark, rows), model), [reference.row(*row) for row in rows]
    )


def test_model_is_stored_as_standard_parquet(spark, tmp_path):
    katz.train(documents(spark, [(1, "a b a")]), str(tmp_path / "model"), order=1)
    unigrams = pq.read_table(tmp_path / "model/grams_1").to_pylist()
    stats_by_word = {
        row["word"]: (row["count"], row["probability"]) for row in unigrams
    }
    assert stats_by_word == {"a": (2, 0.4), "b": (1, 0.2), "\n": (1, 0.2)}
    contexts = pq.read_table(tmp_path / "model/contexts_1").to_pylist()
    assert contexts == [{"context": "", "count": 4, "total": 5, "backoff": 0.2}]


def test_empty_tables(spark, tmp_path):
    model = katz.train(documents(spark, []), str(tmp_path / "model"))
    assert katz.score(documents(spark, []), model).isEmpty()
    assert collect_sorted_tuples(katz.score(documents(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0)
    ]


def reference_report(docs: list[tuple]) -> list[dict]:
    rows = [
        (doc_id, text, doc_id is not None and zlib.crc32(b"%d" % doc_id) % 5 == 1)
        for doc_id, text in docs
    ]
    reference = ReferenceKatz([text for _, text, held_out in rows if not held_out], 2)
    report = []
    train_tokens = reference.words.total()
    smoothed_total = train_tokens + (len(reference.words) + 1) / 2
    for doc_id, text, held_out in rows:
        base_score = sum(
            math.log10((reference.words[word] + 0.5) / smoothed_total)
            for word in tokenize(text)
        )
        report.append(
            {
                **reference.row(doc_id, text),
                "held_out": held_out,
                "train_tokens": train_tokens,
                "base_score": base_score,
            }
        )
    return report


def test_sample_corpus_matches_reference_and_beats_baseline_on_held_out_text(
    spark, sample_dir
):
    scored_rows = collect_rows(queries.language_model_scores(spark, sample_dir))
    assert_same_rows(
        scored_rows,
        reference_report(read_table_rows(sample_dir, "documents", "doc_id", "text")),
    )
    assert (
        sum(row["score"] - row["base_score"] for row in scored_rows if row["held_out"])
        > 0
    )


def test_report_keeps_rows_with_null_or_duplicate_ids(spark, tmp_path):
    documents(spark, EDGE_CASE_DOCUMENTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        queries.language_model_scores(spark, str(tmp_path)),
        reference_report(EDGE_CASE_DOCUMENTS),
    )


def test_stores_model_on_cluster_without_output_config(cluster, tmp_path):
    rows = [(i, zipf_text(i)) for i in range(20)]
    documents(cluster, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.language_model_scores(cluster, str(tmp_path)), reference_report(rows)
    )


def test_sharded_bigram_scores_match_reference(spark, tmp_path, monkeypatch):
    # Simulate a large input: many chunks, mostly infrequent words, and salted shards.
    monkeypatch.setattr(katz, "CHUNK_BYTES", 2_000)
    monkeypatch.setattr(word_pairs, "FREQUENT_WORDS", 3)
    monkeypatch.setattr(word_pairs, "TEXT_BYTES_PER_GROUP", 4_000)
    train_rows = (
        [(i, zipf_text(i)) for i in range(400)]
        + EDGE_CASE_DOCUMENTS[:5]
        + [(1, "one two " * 500)]
    )
    reference = ReferenceKatz([text for _, text in train_rows], 2)
    katz.train(documents(spark, train_rows), str(tmp_path / "model"))
    model = katz.KatzModel.load(spark, str(tmp_path / "model"))
    bigram_rows = pq.read_table(tmp_path / "model/grams_2").to_pylist()
    shards_by_word = {
        word: {row["shard"] for row in bigram_rows if row["word"] == word}
        for word in ("w1", "w5")
    }
    assert len(shards_by_word["w1"]) > model.shards / 2
    assert len(shards_by_word["w5"]) == 1

    rows = [(i, zipf_text(i)) for i in range(350, 450)] + EDGE_CASE_DOCUMENTS
    assert_same_rows(
        katz.score(documents(spark, rows), model), [reference.row(*row) for row in rows]
    )


def test_limits_arrow_batch_size_and_preserves_session_config(
    spark, tmp_path, monkeypatch
):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    text_chunks = word_pairs.text_chunks

    def chunk_with_size_check(batches, chunk_bytes):
        for batch in batches:
            if batch.nbytes > chunk_bytes:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from text_chunks([batch], chunk_bytes)

    monkeypatch.setattr(word_pairs, "text_chunks", chunk_with_size_check)
    docs_df = spark.range(0, 100, 1, 1).selectExpr(
        "id AS doc_id", "repeat(repeat('w', 99) || id || ' ', 1000) AS text"
    )
    original_value = spark.conf.get(config_key)
    scored_df = katz.score(docs_df, katz.train(docs_df, str(tmp_path / "model")))
    assert (
        collect_sorted_tuples(scored_df, "n_tokens", "n_known") == [(1001, 1001)] * 100
    )
    assert spark.conf.get(config_key) == original_value


def test_stores_all_bigrams_in_one_row_per_word_and_shard(spark, tmp_path):
    rows = [(i, zipf_text(i)) for i in range(100)] + EDGE_CASE_DOCUMENTS[:5]
    model = katz.train(documents(spark, rows), str(tmp_path / "model"))
    stored_rows = pq.read_table(tmp_path / "model/grams_2").to_pylist()
    assert len(stored_rows) == len({(row["word"], row["shard"]) for row in stored_rows})
    expected = Counter()
    for _, text in rows:
        words = [word.decode() for word in tokenize(text)[:-1]]
        expected.update(
            zip((f"{word} " for word in ["\t", *words]), [*words, "\n"], strict=True)
        )
    assert sorted(map(tuple, model.counts(spark, 2).collect())) == sorted(
        (*bigram, n) for bigram, n in expected.items()
    )


def test_score_aggregation_allocates_under_eight_bytes_per_token():
    indices = np.arange(1_000_000)
    ones = np.ones(1_000_000, np.int64)
    contexts = pa.DictionaryArray.from_arrays(
        np.zeros(len(ones), np.int32), pa.array(["a"], pa.large_string())
    )
    tokens = pa.table(
        {
            "owner": indices % 2,
            "context": contexts,
            "count": ones,
            "word_count": ones,
            "total": 10 * ones,
        }
    )
    model = katz.KatzModel(
        "",
        tokens=10,
        vocabulary=9,
        unknown_probability=0.1,
        discounts=[[], []],
        shards=1,
    )
    tracemalloc.start()
    try:
        aggregates = katz._aggregate_pair_scores(model, 10, 1, tokens)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * len(tokens)
    expected = {
        "context": None,
        "n_tokens": 500_000,
        "n_known": 500_000,
        "score": -500_000.0,
        "unigram_score": -500_000.0,
    }
    assert_same_rows(
        aggregates.to_pylist(), [{"owner": 0, **expected}, {"owner": 1, **expected}]
    )
