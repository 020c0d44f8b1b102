from __future__ import annotations

import random
import zlib

import pytest

from quayledger.llm import queries, toxicity
from quayledger.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_df,
    prose,
    read_table_rows,
)
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples

# Made-up insults.
INSULTS = ["grobnik", "snarfle", "dunderpate", "blorp", "mudwit"]


def rude(seed: int, words: int) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(words // 40 + 2):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def labels(spark, rows):
    return make_df(spark, rows, doc_id="int64", toxic="int32")


@pytest.fixture(scope="module")
def training(spark):
    doc_rows = [
        (doc_id, (prose if doc_id % 5 else rude)(doc_id, 40 + doc_id))
        for doc_id in range(300)
    ]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (0, 0),
        (901, 0),
        (902, None),
        (None, 1),
    ]
    return documents(spark, doc_rows + EDGE_CASE_DOCUMENTS), labels(spark, label_rows)


@pytest.fixture(scope="module")
def model(training):
    return toxicity.train(*training)


def test_drops_only_toxic_documents_from_unseen_data(spark, model):
    clean = [
        (doc_id, prose(doc_id, 200)) for doc_id in range(1000, 1100)
    ] + EDGE_CASE_DOCUMENTS
    toxic = [(doc_id, rude(doc_id, 200).upper()) for doc_id in range(2000, 2050)]
    assert_same_rows(
        toxicity.drop_toxic(documents(spark, clean + toxic), model),
        documents(spark, clean),
    )


def test_detects_toxic_passage_at_end_of_long_document(model):
    assert (
        model.scores([f"{prose(1, 60_000)} {rude(2, 250)}".encode()])[0]
        >= toxicity.CUTOFF
    )


def test_batch_scores_match_individual_scores(spark, model):
    scored_df = toxicity.score(documents(spark, EDGE_CASE_DOCUMENTS), model)
    expected = [
        {"doc_id": doc_id, "score": model.scores([(text or "").encode()])[0]}
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(scored_df, expected)


def test_training_sample_is_bounded_and_deterministic(training, model, monkeypatch):
    assert toxicity.train(training[0].repartition(5), training[1]) == model
    monkeypatch.setattr(
        toxicity, "fit", lambda sample, class_counts: (sample, class_counts)
    )
    sample, class_counts = toxicity.train(*training, sample_rows=10)
    assert (len(sample), class_counts) == (20, {0: 241, 1: 60})
    assert (
        0
        < sum(
            map(
                len,
                toxicity.train(*training, sample_bytes=3_000)[0]["text"].to_pylist(),
            )
        )
        <= 6_000
    )


def test_model_trained_without_toxic_examples_drops_nothing(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    empty_docs = documents(spark, [])
    untrained_model = toxicity.train(empty_docs, labels(spark, []))
    assert collect_sorted_tuples(toxicity.score(docs, untrained_model)) == [
        (1, 0.5),
        (2, 0.5),
    ]
    assert toxicity.score(empty_docs, untrained_model).isEmpty()
    assert (
        toxicity.drop_toxic(docs, toxicity.train(docs, labels(spark, [(1, 0)]))).count()
        == 2
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    docs = read_corpus_table(spark, sample_dir, "documents")
    label_rows = read_table_rows(sample_dir, "labels", "doc_id", "toxic")
    flipped_labels = [
        (doc_id, toxic ^ (zlib.crc32(b"%d" % doc_id) % 3 == 1))
        for doc_id, toxic in label_rows
    ]
    labels(spark, flipped_labels).write.parquet(str(tmp_path / "labels.parquet"))
    assert queries.train_toxicity_model(
        docs, str(tmp_path)
    ) == queries.train_toxicity_model(docs, sample_dir)


def test_held_out_precision_and_recall_on_sample_corpus(spark, large_dir):
    true_labels = dict(read_table_rows(large_dir, "labels", "doc_id", "toxic"))
    scored_rows = collect_rows(queries.toxicity_scores(spark, large_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in scored_rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in scored_rows
    )
    outcomes = [
        (true_labels.get(row["doc_id"]), row["predicted"])
        for row in scored_rows
        if row["held_out"]
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.85
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.95
