"""Queries that run each operator on a corpus directory with production settings.

The directory contains ``documents (doc_id, text, source)``, ``labels (doc_id, toxic)``, ``benchmark (item_id, text)``
and ``conversations (conv_id, turn, role, text)``. Each query returns a report with one row per document, summarising
the operator's text and array outputs as counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from quayledger.llm import (
    chat_template,
    decontamination,
    katz,
    licenses,
    mixing,
    pii,
    reply_trees,
    simhash,
    spotsigs,
    token_files,
    toxicity,
)
from quayledger.llm.digests import digest_parts
from quayledger.llm.tables import read_corpus_table
from quayledger.operators.lineage import prompt_cleanup
from quayledger.storage import files
from quayledger.storage.workspace import output_folder

TOKENIZER_FILENAME = "byte_bpe_50k.json"
TRAINING_MIX = mixing.MixConfig(weights=(1, 2, 3), share=1.0, max_epochs=3)
TOXICITY_FOLDS, LANGUAGE_MODEL_FOLDS = 3, 5
CONVERSATION_BATCHES = 6


def held_out(folds: int) -> Column:
    """Flag about one in ``folds`` documents as held out from training, based on the CRC32 of ``doc_id``."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(1)


def token_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as packed token ids, then read back each document's offset and checksum."""
    return round_trip_tokens(
        read_corpus_table(spark, data_dir, "documents"), output_dir
    )


def round_trip_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_path: str | None = None
) -> DataFrame:
    """Write token files and read them back. By default, the tokenizer is loaded from ``$TOKENIZER_DIR``."""
    tokens_dir = files.join(output_folder(docs.sparkSession, output_dir), "tokens")
    token_files.write_token_files(
        docs,
        tokens_dir,
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME),
    )
    return token_files.read_documents(docs.sparkSession, tokens_dir, with_ids=False)


def license_findings(
    spark: SparkSession, data_dir: str, min_coverage: float = 0.8
) -> DataFrame:
    """Report each document's longest-matching licence, all detected licences and every match span."""
    scanned = licenses.scan(
        read_corpus_table(spark, data_dir, "documents"), min_coverage=min_coverage
    )
    longest_match = array_max(
        transform("matches", lambda match: struct(match.n_words, match.alias("match")))
    )["match"]
    return scanned.select(
        "doc_id",
        longest_match["license"].alias("license"),
        coalesce(longest_match["coverage"], lit(0.0)).alias("coverage"),
        size("matches").cast("bigint").alias("n_matches"),
        array_join(sort_array(array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        _format_spans(col("matches"), "license").alias("spans"),
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window_words: int = 10
) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, with a digest of the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark, window_words).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def spot_signature_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents with near-duplicate body text using spot signatures."""
    return spotsigs.find_similarity_classes(
        read_corpus_table(spark, data_dir, "documents"), threshold
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return mixing.allocate(
        read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.score(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= toxicity.CUTOFF).cast("int").alias("predicted"),
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train(docs, labels.filter(~held_out(TOXICITY_FOLDS)))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII (addresses and numbers) in each document and the terms that disclose it."""
    sanitised = pii.sanitise(read_corpus_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return sanitised.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.PATTERNS
        ),
        sha2(_format_spans(filter_spans(*pii.PATTERNS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind").alias("spans"),
        size(filter_spans("term")).cast("bigint").alias("n_terms"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 2, output_dir: str | None = None
) -> DataFrame:
    """Train a Katz back-off model and score every document with both the model and a unigram baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    model = katz.train(
        docs.filter(~is_held_out),
        files.join(output_folder(spark, output_dir), "katz_model"),
        order,
    )
    return katz.score(docs, model, pseudo_count=0.5).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def round_trip_conversations(
    turns: DataFrame,
    output_dir: str | None = None,
    turns_per_part: int = reply_trees.TURNS_PER_PART,
) -> DataFrame:
    """Write linear conversations with the chat template, then parse the output and report counts and digests.

    Conversations are written in batches so that only one batch's shuffle files are on disk at a time.
    """
    conversations_dir = files.join(
        output_folder(turns.sparkSession, output_dir), "conversations"
    )
    with prompt_cleanup(turns.sparkSession):
        formatted = reply_trees.format_chains(turns, turns_per_part=turns_per_part)
        for batch_id in range(CONVERSATION_BATCHES):
            batch = formatted.filter(
                pmod(xxhash64("conv_id"), lit(CONVERSATION_BATCHES)) == batch_id
            )
            batch.write.parquet(
                conversations_dir,
                mode="append" if batch_id else "error",
                compression="zstd",
            )
    parsed = turns.sparkSession.read.parquet(conversations_dir).withColumns(
        {
            "turns": chat_template.parse(col("formatted")),
            "loss": chat_template.extract_span_text(
                col("formatted"), col("loss_spans")
            ),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    counts = {
        "n_turns": size("turns"),
        "loss_chars": length("loss"),
        "formatted_chars": length("formatted"),
    }
    with_counts = parsed.withColumns({"lines": array_join(lines, ""), **counts})
    return digest_parts(
        with_counts, "conv_id", ["lines", "loss"], list(counts)
    ).selectExpr(
        "conv_id",
        "n_turns",
        "lines AS turns_sha256",
        "loss_chars",
        "loss AS loss_sha256",
        "formatted_chars",
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated string of ``label:start:end`` entries."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span[label_field], span.start, span.end)
        ),
        ",",
    )
