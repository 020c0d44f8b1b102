"""Mix sources to target weights with word-level precision, using only DataFrame expressions.

Each source gets a word budget. Its documents are sampled in a deterministic pseudo-random hash order until the
budget is reached. Small sources are repeated for multiple epochs, and the last document is truncated if needed.
Distributed prefix sums locate the cutoff. Only one row per source is joined back to the documents, so the texts
are never sorted, and are only shuffled if there are millions of sources.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_repeat,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    floor,
    get,
    least,
    length,
    lit,
    regexp_count,
    split,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from quayledger.llm.spread import with_exclusive_prefix_sums
from quayledger.operators.lineage import materialize_as_parquet
from quayledger.operators.lookup import join_lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings: the budget is ``share`` times the corpus word count, split across sources by ``weights``.

    ``weights`` is either a mapping by source, where unlisted sources get 0, or a sequence cycled over the sources
    in code point order. Null is treated as a regular source and sorts last. Each source is capped at ``max_epochs``
    epochs; any shortfall is redistributed to the other sources by weight, up to their own caps.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def allocate(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` in words, ``source_size``, source ``target`` and words ``taken``.

    Per source, ``taken`` sums to the rounded target. Null and empty texts have size 0. Rows of a source with
    duplicate or null ids tie in the sampling order; if the cutoff falls among them, each contributes the same
    fraction of its words, rounded down.
    """
    doc_sizes = _compute_document_sizes(docs, config)
    with_cutoffs = join_lookup(
        doc_sizes, _compute_cutoffs(doc_sizes, config), ["source"]
    )
    sampled_words = col("epochs") * col("size") + _last_epoch_word_count(col("size"))
    return with_cutoffs.select(
        "doc_id", "size", "source_size", "target", sampled_words.alias("taken")
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row, with all its columns, once per epoch in which ``allocate`` samples it.

    The text at the cutoff is truncated after its last sampled word, and ``n_chars`` is updated if the column
    exists. Rows with no sampled words, including texts without any words, are dropped.
    """
    keyed = docs.filter(col("text").rlike(WORD_PATTERN)).select(
        struct("*").alias("doc"), *_sampling_order_columns(config)
    )
    with_cutoffs = join_lookup(
        keyed,
        _compute_cutoffs(_compute_document_sizes(docs, config), config),
        ["source"],
    )
    text = col("doc.text")
    full_copies = col("epochs") + when(col("key") < col("cut_key"), 1).otherwise(0)
    partial_words = when(
        col("key") == col("cut_key"), _last_epoch_word_count(_word_count(text))
    ).otherwise(0)
    word_limits = array_append(
        array_repeat(lit(None).cast("bigint"), full_copies.cast("int")), partial_words
    )
    exploded = with_cutoffs.select("doc", explode(word_limits).alias("words")).filter(
        "words IS NULL OR words > 0"
    )

    truncated_text = array_join(
        F.slice(split(text, WORD_END_PATTERN), 1, col("words").cast("int")), ""
    )
    truncated_doc = col("doc").withField("text", truncated_text)
    if "n_chars" in docs.columns:
        truncated_doc = truncated_doc.withField(
            "n_chars", length(truncated_text).cast(docs.schema["n_chars"].dataType)
        )
    return exploded.select(
        when(col("words").isNull(), col("doc")).otherwise(truncated_doc).alias("doc")
    ).select("doc.*")


def _compute_document_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    return materialize_as_parquet(
        docs.select(
            "doc_id",
            *_sampling_order_columns(config),
            _word_count(col("text")).alias("size"),
        )
    )


def _word_count(text: Column) -> Column:
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("bigint")


def _sampling_order_columns(config: MixConfig) -> list[Column]:
    source = struct(
        col("source").isNull().alias("missing"), col("source").alias("name")
    )
    return [source.alias("source"), xxhash64(lit(config.seed), "doc_id").alias("key")]


def _last_epoch_word_count(size: Column) -> Column:
    prorated = floor(
        size.cast("decimal(19)") * col("cut_words") / col("cut_size")
    ).cast("bigint")
    return (
        when(col("key") < col("cut_key"), size)
        .when(col("key") == col("cut_key"), prorated)
        .otherwise(0)
    )


def _compute_cutoffs(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's number of full ``epochs`` and the cutoff of its final partial epoch.

    The partial epoch ends at ``cut_key``, where ``cut_words`` of that key's ``cut_size`` words are sampled.
    """
    budgets = _compute_targets(doc_sizes, config).withColumn(
        "budget", F.round("target").cast("bigint")
    )
    budgets = budgets.withColumn("epochs", expr("budget div greatest(source_size, 1)"))
    budgets = materialize_as_parquet(
        budgets.withColumn("rest", col("budget") - col("epochs") * col("source_size"))
    )
    key_sizes = (
        doc_sizes.filter("size > 0")
        .groupBy("source", "key")
        .agg(F.sum("size").alias("size"))
    )
    prefix_sums = join_lookup(
        with_exclusive_prefix_sums(key_sizes, ["source"], ["key"], ["size"]),
        budgets,
        ["source"],
    )
    remaining = col("rest") - col("size_before")
    cutoffs = prefix_sums.filter(remaining.between(1, col("size"))).select(
        "source",
        col("key").alias("cut_key"),
        remaining.alias("cut_words"),
        col("size").alias("cut_size"),
    )
    return budgets.join(cutoffs, "source", "left")


def _compute_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``(source, source_size, target)`` with the water-filling algorithm.

    Sources saturate in order of capacity per unit weight. Each possible prefix of saturated sources gives a candidate
    level (words per unit weight) for the rest. The true level is the largest candidate, so no iteration is needed.
    """
    sources = materialize_as_parquet(
        _with_weights(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            config.weights,
        )
    )
    total_words, total_weight = (
        total or 0
        for total in sources.agg(F.sum("source_size"), F.sum("weight")).first()
    )
    capacities = sources.withColumn("supply", col("source_size") * config.max_epochs)
    active_sources = capacities.filter("weight > 0").withColumn(
        "depth", col("supply") / col("weight")
    )
    prefix_sums = with_exclusive_prefix_sums(
        active_sources, [], ["depth", "source"], ["supply", "weight"]
    )
    levels = try_divide(
        config.share * total_words - col("supply_before"),
        total_weight - col("weight_before"),
    )
    level = prefix_sums.agg(F.max(levels)).first()[0] or 0.0
    return capacities.select(
        "source", "source_size", least("supply", col("weight") * level).alias("target")
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_map = create_map(
            *(
                lit(item)
                for pair in weights.items()
                if pair[0] is not None
                for item in pair
            )
        )
        source_weight = try_element_at(
            weight_map.cast("map<string, double>"), "source.name"
        )
        weight = when(col("source.missing"), weights.get(None)).otherwise(source_weight)
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    indexed = with_exclusive_prefix_sums(
        sources.withColumn("sources", lit(1)), [], ["source"], ["sources"]
    )
    weight_array = lit([float(weight) for weight in weights])
    weight = get(weight_array, (col("sources_before") % len(weights)).cast("int"))
    return indexed.select(*sources.columns, weight.alias("weight"))
