"""Pipeline that turns raw documents into packed training tokens.

Each stage processes the full output of the previous stage, and its result is written as Parquet to the shared
checkpoint directory before the next stage starts. All stages except the last preserve their input columns.
Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from quayledger.llm import decontamination, mixing, queries, simhash, toxicity
from quayledger.llm.tables import read_corpus_table
from quayledger.storage.workspace import scratch_folder

# Arrow batches default to as much as 64 MiB, and both the JVM and Python workers retain that memory in later stages.
SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def configured(stage: Stage) -> Stage:
    """Apply ``SETTINGS`` to the session before a stage runs, even standalone. They are not reset afterwards."""

    @wraps(stage)
    def with_settings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for key, value in SETTINGS.items():
            spark.conf.set(key, value)
        return stage(spark, docs, sf_dir)

    return with_settings


@configured
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labelled ``docs``. Keep all rows if none are labelled."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


@configured
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Documents with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


@configured
def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count.

    Repeated documents keep their id, and documents with no words are dropped.
    """
    return mixing.mix_documents(docs, queries.TRAINING_MIX)


@configured
def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files, including every copy of a repeated document, then read them back and return the result."""
    return queries.round_trip_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        checkpoint_dir = scratch_folder(spark)
        stage(spark, docs, sf_dir).write.parquet(checkpoint_dir)
        docs = spark.read.parquet(checkpoint_dir)
    return docs
