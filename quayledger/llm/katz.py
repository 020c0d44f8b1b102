"""An n-gram language model with Katz backoff (Katz, 1987), trained and applied using partitioned tables.

    P(w | h) = d(c(h, w)) c(h, w) / c(h)    if the n-gram was seen,
             = a(h) P(w | shorter h)         otherwise.

``d`` is the Good-Turing discount, and the backoff weight ``a(h)`` normalises each context's probabilities to sum to
exactly one. The remaining unigram probability mass is distributed uniformly over unknown words, whose number is
assumed to be the vocabulary size plus one. Rare n-grams are not pruned.

The model is never collected onto a single node. Python only tokenises and pre-aggregates batches of texts. Spark sums
the counts and scores texts by joining their n-grams to the model, backing off to the next lower order for unmatched
ones. Every join salts the most frequent n-grams and contexts. The tables are stored as plain Parquet:

    <folder>/grams_<n>      context, word, count, probability
    <folder>/contexts_<n>   context, count, total (the denominator of its probabilities), backoff
    <folder>/model.json     sizes, discounts and the unknown-word probability; written last

Bigram models produce the same scores with far less shuffling by counting and looking up bigrams in the shards of
``word_pairs``. Their ``grams_2`` table has one row per ``word`` and ``shard``, with the ``word_count``, the
space-delimited ``contexts`` and their ``counts``. A bigram's probability is its discounted count divided by the
context's total.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    element_at,
    explode,
    least,
    lit,
    log10,
    monotonically_increasing_id,
    rtrim,
    substring_index,
    try_divide,
    when,
)

from quayledger.llm import word_pairs
from quayledger.llm.batches import batches_of, text_chunks
from quayledger.llm.ngrams import END, START, TEXT_TYPE, count_ngrams, concat_strings
from quayledger.llm.spread import salted_join
from quayledger.operators.lineage import prompt_cleanup, materialize_as_parquet
from quayledger.storage import files

SCHEMAS = {
    "grams": "context string, word string, count bigint, probability double",
    "contexts": "context string, count bigint, total bigint, backoff double",
}
SCORE_COLUMNS = ("n_tokens", "n_known", "score", "unigram_score")
PAIR_SCORES_SCHEMA = "owner bigint, context string, n_tokens bigint, n_known bigint, score double, unigram_score double"
CONTEXT_SUM_TYPES = {"freed": "double", "lower": "double", "count": "bigint"}
BATCH_BYTES = 5 * 2**20
CHUNK_BYTES = 6 * 2**20
TOKENS_PER_SHARD = 1_000_000
TOKENS_PER_BATCH = 2**15


@dataclass(frozen=True)
class KatzModel:
    """A persisted model trained on ``tokens`` tokens, of which ``vocabulary`` were distinct.

    ``shards`` is the number of bigram shards, or 0 if bigrams are joined like all other n-grams.
    """

    folder: str
    tokens: int
    vocabulary: int
    unknown_probability: float
    discounts: list[list[float]]
    shards: int = 0

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        return cls(
            **{
                **files.read_json(spark, files.join(folder, "model.json")),
                "folder": folder,
            }
        )

    @property
    def order(self) -> int:
        return len(self.discounts)

    def counts(self, spark: SparkSession, order: int) -> DataFrame:
        """Return ``(context, word, count)`` for all n-grams of the given order."""
        if self.shards and order == 2:
            return word_pairs.explode_pairs(_read_pairs(spark, self.folder))
        return _read_table(spark, self.folder, "grams", order).drop("probability")


def train(
    docs: DataFrame, folder: str, order: int = 2, max_discounted_count: int = 5
) -> KatzModel:
    """Fit a model on the ``text`` column and write it to a new ``folder``.

    Null and empty texts yield only an end token. A model trained on no rows assigns probability 1 to every token.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    max_unsharded_order = 1 if order == 2 else order
    with prompt_cleanup(spark), batches_of(spark, BATCH_BYTES):
        counts = {
            max_unsharded_order: (
                _sum_gram_counts(_extract_ngrams(texts, max_unsharded_order))
                if max_unsharded_order > 1
                else _count_unigrams(texts)
            )
        }
        for n in range(max_unsharded_order, 1, -1):
            counts[n - 1] = _sum_gram_counts(
                counts[n].withColumn("gram", _gram_suffix(n))
            )
        discounts = [
            _write_order(counts[n], folder, n, max_discounted_count)
            for n in range(1, max_unsharded_order + 1)
        ]

    num_tokens, backoff = _read_table(spark, folder, "contexts", 1).select(
        "count", "backoff"
    ).first() or (0, 1.0)
    vocab_size, shards = counts[1].count(), 0
    if order == 2:
        shards = max(
            num_tokens // TOKENS_PER_SHARD,
            word_pairs.MAX_PASSES * spark.sparkContext.defaultParallelism,
        )
        with prompt_cleanup(spark), batches_of(spark, BATCH_BYTES):
            discounts.append(
                _write_pairs(texts, folder, shards, discounts[0], max_discounted_count)
            )
    model = KatzModel(
        str(folder),
        num_tokens,
        vocab_size,
        backoff / (vocab_size + 1),
        discounts,
        shards,
    )
    files.create_json(spark, files.join(folder, "model.json"), asdict(model))
    return model


def score(
    docs: DataFrame, model: KatzModel, pseudo_count: float | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and ``score`` for each row.

    ``score`` is the log10 probability of the text, including its end token. If ``pseudo_count`` is set, the result
    also has a ``unigram_score`` with additive smoothing: ``pseudo_count`` is added to the count of every word and of
    a single unknown word. The difference between the two scores measures the contribution of word order.

    Null and empty texts yield only an end token. Rows with duplicate or null ids are scored independently, at the
    cost of materialising one copy of the input with a surrogate key.
    """
    texts = docs.select("doc_id", "text")
    if texts.agg(F.count("*") == count_distinct("doc_id")).first()[0]:
        keyed_texts = texts.withColumn("owner", col("doc_id").cast("bigint"))
        return _score_by_owner(keyed_texts, model, pseudo_count).withColumnRenamed(
            "owner", "doc_id"
        )
    indexed_texts = materialize_as_parquet(
        texts.withColumn("owner", monotonically_increasing_id())
    )
    return (
        indexed_texts.drop("text")
        .join(_score_by_owner(indexed_texts, model, pseudo_count), "owner")
        .drop("owner")
    )


def good_turing_discounts(
    count_of_counts: Mapping[int, int], max_discounted_count: int
) -> list[float]:
    """Return Katz's discounts for counts 1 to ``max_discounted_count``, given the number of n-grams with each count.

    Sparse or heavily duplicated text can produce discounts outside (0, 1]; these are replaced by 1.
    """
    singletons = count_of_counts.get(1, 0)
    cutoff_ratio = (
        (max_discounted_count + 1)
        * count_of_counts.get(max_discounted_count + 1, 0)
        / singletons
        if singletons
        else 1
    )

    def compute_discount(count: int) -> float:
        if cutoff_ratio >= 1 or count not in count_of_counts:
            return 1.0
        ratio = (
            (count + 1)
            * count_of_counts.get(count + 1, 0)
            / (count * count_of_counts[count])
            - cutoff_ratio
        ) / (1 - cutoff_ratio)
        return ratio if 0 < ratio <= 1 else 1.0

    return [compute_discount(count) for count in range(1, max_discounted_count + 1)]


def _extract_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return each chunk's distinct n-grams, with ``owners`` if ``texts`` has an ``owner`` column, else ``count``."""
    has_owner = "owner" in texts.columns
    chunk_bytes = CHUNK_BYTES

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, chunk_bytes):
            yield count_ngrams(
                chunk["text"], order, chunk["owner"].to_numpy() if has_owner else None
            )

    return texts.mapInArrow(
        count_partition,
        (
            "gram string, owners array<bigint>"
            if has_owner
            else "gram string, count bigint"
        ),
    )


def _gram_context(order: int) -> Column:
    return concat(
        substring_index("gram", " ", order - 1), lit(" " if order > 1 else "")
    )


def _gram_suffix(order: int) -> Column:
    """Return ``gram``, an n-gram of the given order, without its first token."""
    return substring_index("gram", " ", 1 - order)


def _sum_gram_counts(counts: DataFrame) -> DataFrame:
    return materialize_as_parquet(
        counts.groupBy("gram").agg(F.sum("count").alias("count"))
    )


def _count_unigrams(texts: DataFrame) -> DataFrame:
    return materialize_as_parquet(
        word_pairs.count_words(texts, CHUNK_BYTES).withColumnRenamed("word", "gram")
    )


def _compute_discounts(counts: DataFrame, max_discounted_count: int) -> list[float]:
    count_of_counts = (
        counts.filter(col("count") <= max_discounted_count + 1)
        .groupBy("count")
        .agg(F.count("*"))
    )
    return good_turing_discounts(dict(count_of_counts.collect()), max_discounted_count)


def _discounted_count(count: Column, discounts: list[float]) -> Column:
    return count * element_at(
        lit([*discounts, 1.0]), least(count, lit(len(discounts) + 1)).cast("int")
    )


def _discounted_counts_array(counts: np.ndarray, discounts: list[float]) -> np.ndarray:
    return counts * np.take([0.0, *discounts, 1.0], counts, mode="clip")


def _read_word_total(spark: SparkSession, folder: str) -> int:
    """Read the denominator of the unigram probabilities."""
    return (_read_table(spark, folder, "contexts", 1).select("total").first() or (1,))[
        0
    ]


def _compute_context_sums(grams: DataFrame, discounts: list[float]) -> DataFrame:
    """Sum the count mass removed by discounting, the lower-order probabilities and the raw counts per context.

    ``grams`` holds each n-gram's ``context`` and ``count``, and the lower-order ``probability`` of its suffix.
    """
    count = col("count")
    return grams.groupBy("context").agg(
        F.sum(count - _discounted_count(count, discounts)).alias("freed"),
        F.sum("probability").alias("lower"),
        F.sum(count).alias("count"),
    )


def _write_contexts(context_sums: DataFrame, folder: str, order: int) -> None:
    """Write each ``context`` with its total and backoff weight, computed from the ``CONTEXT_SUM_TYPES`` columns."""
    count = col("count")
    # If all of a context's counts are too large to discount, reserve one extra count for unseen words.
    reserved_count = (col("freed") == 0).cast("bigint")
    backoff = (
        (col("freed") + reserved_count) / (count + reserved_count) / (1 - col("lower"))
    )
    contexts = context_sums.select(
        "context",
        count,
        (count + reserved_count).alias("total"),
        backoff.alias("backoff"),
    )
    contexts.write.parquet(files.join(folder, f"contexts_{order}"), compression="zstd")


def _write_pairs(
    texts: DataFrame,
    folder: str,
    shards: int,
    unigram_discounts: list[float],
    max_discounted_count: int,
) -> list[float]:
    """Write a bigram model's order-2 tables and return their discounts. The unigram tables must already exist."""
    spark = texts.sparkSession
    pair_counts = word_pairs.count_pairs(
        texts, _read_table(spark, folder, "grams", 1), shards, CHUNK_BYTES
    )
    pair_counts.write.parquet(files.join(folder, "grams_2"), compression="zstd")
    pairs = _read_pairs(spark, folder)
    word_total = _read_word_total(spark, folder)
    discounts = _compute_discounts(
        pairs.select(explode("counts").alias("count")), max_discounted_count
    )

    def compute_context_terms(
        count: np.ndarray, word_count: np.ndarray
    ) -> dict[str, np.ndarray]:
        unigram_prob = (
            _discounted_counts_array(word_count, unigram_discounts) / word_total
        )
        return {
            "freed": count - _discounted_counts_array(count, discounts),
            "lower": unigram_prob,
            "count": count,
        }

    _write_contexts(
        word_pairs.sum_by_context(
            pairs, shards, compute_context_terms, CONTEXT_SUM_TYPES
        ),
        folder,
        2,
    )
    return discounts


def _write_order(
    counts: DataFrame, folder: str, order: int, max_discounted_count: int
) -> list[float]:
    """Write the tables for one order and return its discounts. All lower-order tables must already exist."""
    count = col("count")
    discounts = _compute_discounts(counts, max_discounted_count)
    grams = counts.withColumn("context", _gram_context(order))

    if order > 1:
        with_suffix_prob = _join_grams(
            grams.withColumn("gram", _gram_suffix(order)), folder, order - 1, "context"
        )
    else:
        with_suffix_prob = grams.withColumn("probability", lit(0.0))
    _write_contexts(_compute_context_sums(with_suffix_prob, discounts), folder, order)

    words = grams.select(
        "context", substring_index("gram", " ", -1).alias("word"), count
    )
    probability = (_discounted_count(count, discounts) / col("total")).alias(
        "probability"
    )
    if order > 1:
        with_total = _join_contexts(words, folder, order, "word")
    else:
        with_total = words.withColumn(
            "total", lit(_read_word_total(counts.sparkSession, folder))
        )
    gram_probs = with_total.select(*words.columns, probability)
    gram_probs.write.parquet(files.join(folder, f"grams_{order}"), compression="zstd")
    return discounts


def _read_table(spark: SparkSession, folder: str, kind: str, order: int) -> DataFrame:
    return spark.read.schema(SCHEMAS[kind]).parquet(
        files.join(folder, f"{kind}_{order}")
    )


def _read_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(files.join(folder, "grams_2"))


def _join_grams(rows: DataFrame, folder: str, order: int, salt_by: str) -> DataFrame:
    """Left join on ``gram`` to add its ``probability`` and training count (``members``). Both are null if unseen."""
    grams = _read_table(rows.sparkSession, folder, "grams", order)
    gram_lookup = grams.selectExpr(
        "concat(context, word) AS gram", "count AS members", "probability"
    )
    return salted_join(rows, gram_lookup, ["gram"], salt_by, "left")


def _join_contexts(rows: DataFrame, folder: str, order: int, salt_by: str) -> DataFrame:
    """Inner join on ``context`` to add its ``total`` and ``backoff``, dropping rows with an unseen context."""
    contexts = _read_table(
        rows.sparkSession, folder, "contexts", order
    ).withColumnRenamed("count", "members")
    return salted_join(rows, contexts, ["context"], salt_by)


def _score_by_owner(
    keyed_texts: DataFrame, model: KatzModel, pseudo_count: float | None
) -> DataFrame:
    contributions = (_pair_contributions if model.shards else _joined_contributions)(
        keyed_texts.select("owner", "text"), model, pseudo_count
    )
    scores = _sum_contributions(reduce(DataFrame.union, contributions), "owner")
    return scores.drop("unigram_score") if pseudo_count is None else scores


def _sum_contributions(contributions: DataFrame, *keys: str) -> DataFrame:
    return contributions.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in SCORE_COLUMNS)
    )


def _pair_contributions(
    texts: DataFrame, model: KatzModel, pseudo_count: float | None
) -> list[DataFrame]:
    """Compute score contributions using sharded bigram lookups.

    A shard has statistics for a bigram's word but not its context, so each word contributes its own context total
    as the denominator for the next token. The end token does this on behalf of the start token, which is exactly as
    frequent. Only unseen bigrams are then joined to their contexts, to replace that division with the backoff weight.
    """
    spark, contributions = texts.sparkSession, []
    word = (
        when(col("context") == f"{START} ", END)
        .otherwise(rtrim("context"))
        .alias("word")
    )
    word_stats = _read_table(spark, model.folder, "contexts", 2).select(
        word, "count", "total"
    )
    aggregate_scores = partial(
        _aggregate_pair_scores,
        model,
        _read_word_total(spark, model.folder),
        pseudo_count,
    )
    pairs = _read_pairs(spark, model.folder)
    for df in word_pairs.look_up_pairs(
        texts,
        pairs,
        word_stats,
        model.shards,
        CHUNK_BYTES,
        aggregate_scores,
        PAIR_SCORES_SCHEMA,
    ):
        with prompt_cleanup(spark), batches_of(spark, BATCH_BYTES):
            contributions.append(
                materialize_as_parquet(_sum_contributions(df, "owner", "context"))
            )
    pair_scores = reduce(DataFrame.union, contributions)
    unseen = pair_scores.filter(col("context").isNotNull()).select(
        "owner", "context", "n_tokens"
    )
    # An unseen context has a backoff weight of 1 and no total, so it needs no correction.
    correction = col("n_tokens") * log10(col("total") * col("backoff"))
    correction_cols = dict.fromkeys(SCORE_COLUMNS, lit(0)) | {"score": correction}
    backoff_corrections = _join_contexts(unseen, model.folder, 2, "owner").withColumns(
        correction_cols
    )
    return [
        df.select("owner", *SCORE_COLUMNS) for df in (pair_scores, backoff_corrections)
    ]


def _aggregate_pair_scores(
    model: KatzModel, word_total: int, pseudo_count: float | None, tokens: pa.Table
) -> pa.Table:
    """Sum token contributions by ``owner``. Each token with an unseen bigram gets a separate row with its context."""
    unseen_indices = np.flatnonzero(tokens["count"].to_numpy() == 0)
    owners = tokens["owner"].dictionary_encode().combine_chunks()
    contexts = tokens["context"].take(unseen_indices)
    row_indices = owners.indices.to_numpy().copy()
    row_indices[unseen_indices] = len(owners.dictionary) + np.arange(
        len(unseen_indices)
    )
    sums = np.zeros((len(SCORE_COLUMNS), len(owners.dictionary) + len(unseen_indices)))
    for offset in range(0, len(tokens), TOKENS_PER_BATCH):
        contributions = _token_contributions(
            model, word_total, pseudo_count, tokens.slice(offset, TOKENS_PER_BATCH)
        )
        for column_sums, contribution in zip(sums, contributions, strict=True):
            np.add.at(
                column_sums,
                row_indices[offset : offset + TOKENS_PER_BATCH],
                contribution,
            )
    context_keys = (
        concat_strings(contexts.cast(TEXT_TYPE), pa.scalar(" ", TEXT_TYPE))
        .cast(pa.string())
        .combine_chunks()
    )
    keys = {
        "owner": np.append(
            owners.dictionary.to_numpy(),
            tokens["owner"].take(unseen_indices).to_numpy(),
        ),
        "context": pa.concat_arrays(
            [pa.nulls(len(owners.dictionary), pa.string()), context_keys]
        ),
    }
    return pa.table(
        keys
        | dict(zip(SCORE_COLUMNS, [*sums[:2].astype(np.int64), *sums[2:]], strict=True))
    )


def _token_contributions(
    model: KatzModel, word_total: int, pseudo_count: float | None, tokens: pa.Table
) -> list[np.ndarray]:
    """Compute each token's contribution to ``SCORE_COLUMNS`` from its looked-up counts."""
    count, word_count, total = (
        tokens[name].to_numpy() for name in ("count", "word_count", "total")
    )
    is_known = word_count > 0
    smoothing = 1 if pseudo_count is None else pseudo_count
    unigram_prob = np.where(
        is_known,
        _discounted_counts_array(word_count, model.discounts[0]) / word_total,
        model.unknown_probability,
    )
    weight = np.where(
        count > 0, _discounted_counts_array(count, model.discounts[1]), unigram_prob
    ) / np.maximum(total, 1)
    smoothed_prob = (word_count + smoothing) / (
        model.tokens + smoothing * (model.vocabulary + 1) or 1
    )
    return [
        np.ones(len(count)),
        is_known.astype(float),
        np.log10(weight),
        pc.log10(smoothed_prob).to_numpy(),
    ]


def _joined_contributions(
    texts: DataFrame, model: KatzModel, pseudo_count: float | None
) -> list[DataFrame]:
    is_seen = col("probability").isNotNull()
    one = lit(1)
    pending_grams = _extract_ngrams(texts, model.order)
    contributions = []
    for n in range(model.order, 1, -1):
        joined = _join_grams(pending_grams, model.folder, n, "owners")
        with prompt_cleanup(texts.sparkSession):
            gram_probs = materialize_as_parquet(
                joined.select(
                    "owners", "probability", when(~is_seen, col("gram")).alias("gram")
                )
            )
        contributions.append(
            _select_contributions(
                gram_probs.filter(is_seen),
                n_tokens=one,
                n_known=one,
                score=log10("probability"),
            )
        )
        unseen = gram_probs.filter(~is_seen)
        # An unseen context has a backoff weight of 1, so it does not affect the score.
        with_backoff = _join_contexts(
            unseen.select("owners", _gram_context(n).alias("context")),
            model.folder,
            n,
            "owners",
        )
        contributions.append(
            _select_contributions(with_backoff, score=log10("backoff"))
        )
        pending_grams = unseen.select("owners", _gram_suffix(n).alias("gram"))

    unigrams = _join_grams(pending_grams, model.folder, 1, "owners")
    probability = coalesce("probability", lit(model.unknown_probability))
    contributions.append(
        _select_contributions(
            unigrams,
            n_tokens=one,
            n_known=is_seen.cast("int"),
            score=log10(probability),
        )
    )
    if pseudo_count is not None:
        total = model.tokens + pseudo_count * (model.vocabulary + 1)
        smoothed_prob = try_divide(
            coalesce("members", lit(0)) + pseudo_count, lit(total)
        )
        # Spark returns null for log10(0), which sum() would skip, so use -inf instead.
        log_prob = coalesce(log10(smoothed_prob), lit(float("-inf")))
        contributions.append(
            _select_contributions(
                _join_grams(_extract_ngrams(texts, 1), model.folder, 1, "owners"),
                unigram_score=log_prob,
            )
        )
    return contributions


def _select_contributions(rows: DataFrame, **score_exprs: Column) -> DataFrame:
    """Return one row per token with its ``owner`` and score contributions. Unspecified score columns default to 0."""
    contributions = rows.select(
        "owners", *(score_exprs.get(name, lit(0)).alias(name) for name in SCORE_COLUMNS)
    )
    return contributions.select(explode("owners").alias("owner"), *SCORE_COLUMNS)
