"""Document fingerprinting with spot signatures (Theobald et al., 2008), using only DataFrame expressions.

Stop words are frequent in body text and rare in menus and banners, so they serve as anchors. A *signature* is an
anchor plus the chain of content words that follows it, so a document's signature set captures its prose and
ignores most boilerplate. Similar sets must have similar sizes, which is used to prune comparisons and partition
the index.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    lower,
    lpad,
    md5,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from quayledger.llm.expressions import let
from quayledger.llm.spread import salted_join
from quayledger.operators.components import connected_components
from quayledger.operators.lineage import materialize_as_parquet

# Articles, prepositions, conjunctions and auxiliaries of English, German, French and Spanish.
ANCHORS = """
    a an the and or of to in on at by for from with as is are was were be been it this that have has had will can
    der die das den dem des ein eine und oder von zu im mit auf für ist sind war nicht sich
    le la les un une et ou de du au en dans par pour sur avec est que qui pas
    el los las una y o del al con por para es se no
""".split()
# Tolerance so that rounding errors do not prune a pair that is exactly at the threshold.
EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSigsConfig:
    """Signature settings: after each of the ``anchors``, take every ``distance``-th content word, up to ``chain``."""

    anchors: Sequence[str] = tuple(ANCHORS)
    distance: int = 1
    chain: int = 2

    def signatures(self, text: Column) -> Column:
        """Return a text's distinct signatures as sorted 64-bit hashes, ignoring case and punctuation.

        Chains are truncated at the end of the text. If a text has no chains, every word is used as an anchor.
        A null text, or one with no letters or digits, yields an empty set.
        """
        words = array_remove(
            split(lower(coalesce(text, lit(""))), r"[^\p{L}\p{M}\p{N}]+"), ""
        )
        return sort_array(array_distinct(let(words, self._chains)))

    def _chains(self, words: Column) -> Column:
        def hash_chain(anchor: Column, content_words: Column, offset: Column) -> Column:
            steps = range(self.distance - 1, self.distance * self.chain, self.distance)
            return xxhash64(
                anchor, *(get(content_words, offset + step) for step in steps)
            )

        def hash_anchored_chains(content_words: Column) -> Column:
            # The n-th anchor, at position p, has p - n content words before it.
            anchor_positions = F.filter(
                sequence(lit(0), size(words)),
                lambda pos: get(words, pos).isin(*self.anchors),
            )
            valid_positions = F.filter(
                anchor_positions,
                lambda pos, i: pos - i + self.distance <= size(content_words),
            )
            return transform(
                valid_positions,
                lambda pos, i: hash_chain(words[pos], content_words, pos - i),
            )

        fallback_hashes = transform(
            words, lambda word, pos: hash_chain(word, words, pos + 1)
        )
        anchored_hashes = let(
            F.filter(words, lambda word: ~word.isin(*self.anchors)),
            hash_anchored_chains,
        )
        return let(
            anchored_hashes,
            lambda hashes: when(size(hashes) > 0, hashes).otherwise(fallback_hashes),
        )


def fingerprint(signatures: Column) -> Column:
    """Encode a signature set as a string with 16 hexadecimal digits per signature."""
    return lower(
        array_join(transform(signatures, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def length_partition(length: Column, threshold: float) -> Column:
    """Partition by size so that sets with Jaccard similarity >= ``threshold`` are at most one partition apart."""
    return when(
        length > 0, floor(log(length) / (EPSILON - math.log(threshold)))
    ).otherwise(-2)


def pruned_jaccard(left: Column, right: Column, min_similarity: float) -> Column:
    """Return the Jaccard similarity, short-circuiting to 0 if the set sizes rule out reaching ``min_similarity``.

    Two empty sets are equal and have similarity 1.
    """
    min_size = least(size(left), size(right))
    max_size = greatest(size(left), size(right))
    partition_gap = length_partition(max_size, min_similarity) - length_partition(
        min_size, min_similarity
    )
    can_prune = (partition_gap > 1) | (min_size + EPSILON < min_similarity * max_size)
    jaccard = let(
        size(array_intersect(left, right)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    return when(max_size == 0, 1.0).when(can_prune, 0.0).otherwise(jaccard)


def compare_texts(
    df: DataFrame,
    references: Mapping[str, Column | WindowSpec],
    config: SpotSigsConfig = SpotSigsConfig(),
    min_similarity: float = 0.1,
) -> DataFrame:
    """Fingerprint each row's ``text`` and compare it with ``references``, such as earlier versions.

    Each reference is either a text column in the same row or an ordered window that selects the previous row's
    text. Windows reuse the previous row's signatures, defaulting to an empty set for the first row. Returns the
    input as the struct ``row``, the text's ``fingerprint``, and the columns ``<name>_fingerprint`` and
    ``near_<name>`` for each reference.
    """
    temp_col = "_" + max(df.columns, key=len)
    with_signatures = df.withColumn(temp_col, config.signatures(col("text")))

    def get_signatures(reference: Column | WindowSpec) -> Column:
        if isinstance(reference, WindowSpec):
            return coalesce(
                lag(with_signatures[_quote_identifier(temp_col)]).over(reference),
                array(),
            )
        return config.signatures(reference)

    signature_sets = with_signatures.select(
        struct(*map(_quote_identifier, df.columns)).alias("row"),
        with_signatures[_quote_identifier(temp_col)].alias("own"),
        *(
            get_signatures(reference).alias(f"{name}_set")
            for name, reference in references.items()
        ),
    )
    return signature_sets.select(
        "row",
        fingerprint(col("own")).alias("fingerprint"),
        *(
            fingerprint(col(f"{name}_set")).alias(f"{name}_fingerprint")
            for name in references
        ),
        *(
            pruned_jaccard(col("own"), col(f"{name}_set"), min_similarity).alias(
                f"near_{name}"
            )
            for name in references
        ),
    )


def find_similarity_classes(
    docs: DataFrame, threshold: float = 0.8, config: SpotSigsConfig = SpotSigsConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_signatures`` and ``class_id`` (the minimum id in its similarity class).

    Classes are the exact connected components of the similarity graph. Identical signature sets, including empty
    ones, are deduplicated before the search.
    """
    with_signatures = docs.select(
        "doc_id", config.signatures(col("text")).alias("signatures")
    )
    with_digests = materialize_as_parquet(
        with_signatures.withColumn(
            "digest", unhex(md5(col("signatures").cast("string")))
        )
    )
    distinct_sets = with_digests.groupBy("digest").agg(
        any_value("signatures").alias("signatures"),
        F.min("doc_id").alias("first"),
        count("*").alias("members"),
    )
    signature_sets = materialize_as_parquet(
        distinct_sets.withColumns(
            {"node": monotonically_increasing_id(), "length": size("signatures")}
        )
    )
    components = connected_components(
        _find_similarity_edges(
            signature_sets, _build_prefix_index(signature_sets, threshold), threshold
        )
    )
    labelled = materialize_as_parquet(
        _with_components(signature_sets.drop("signatures"), components)
    )
    class_ids = materialize_as_parquet(
        labelled.groupBy("component").agg(
            F.min("first").alias("class_id"), count("*").alias("members")
        )
    )
    assignments = salted_join(
        labelled.withColumnRenamed("members", "copies"),
        class_ids,
        ["component"],
        "node",
    )
    assignments = materialize_as_parquet(
        assignments.selectExpr(
            "digest", "length AS n_signatures", "class_id", "copies AS members"
        )
    )
    doc_classes = salted_join(
        with_digests.select("doc_id", "digest"), assignments, ["digest"], "doc_id"
    )
    return doc_classes.select("doc_id", "n_signatures", "class_id")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _build_prefix_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build a ``(list, node)`` inverted index for prefix filtering.

    Each set is indexed by its rarest signatures, in its own length partition and the next. Similar sets must share
    at least one of these signatures, because the rest are too few to reach the threshold.
    """
    postings = signature_sets.select(
        "node", "length", explode("signatures").alias("signature")
    )
    frequencies = materialize_as_parquet(
        postings.groupBy("signature")
        .agg(count("*").alias("members"))
        .filter("members > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("members"), "signature")
    ranked = salted_join(postings, frequencies, ["signature"], "node").withColumn(
        "rank", row_number().over(frequency_window)
    )
    partition = length_partition(col("length"), threshold)
    list_keys = array(
        xxhash64("signature", partition), xxhash64("signature", partition + 1)
    )
    prefix_postings = ranked.filter(col("rank") + EPSILON >= threshold * col("length"))
    return materialize_as_parquet(
        prefix_postings.select(explode(list_keys).alias("list"), "node")
    )


def _find_similarity_edges(
    signature_sets: DataFrame, index: DataFrame, threshold: float
) -> DataFrame:
    """Return edges that connect all similar sets, avoiding pairwise comparisons within a component.

    Each posting is first compared with the pivot of its posting list, which connects groups of near duplicates.
    The second pass compares only postings that are still in different components.
    """
    pivot = min_by("node", xxhash64("list", "node")).alias("target")
    list_pivots = materialize_as_parquet(
        index.groupBy("list")
        .agg(pivot, count("*").alias("members"))
        .filter("members > 1")
    )
    postings = materialize_as_parquet(
        salted_join(index, list_pivots, ["list"], "node").select(
            "list", "node", "target"
        )
    )
    pivot_edges = materialize_as_parquet(
        _verify_pairs(
            postings.selectExpr("node AS source", "target"), signature_sets, threshold
        )
    )
    labelled = materialize_as_parquet(
        _with_components(
            postings.filter("node != target"), connected_components(pivot_edges)
        )
    )
    targets = labelled.selectExpr("list", "component AS rival", "node AS target")
    node_component_pairs = labelled.selectExpr(
        "list", "component", "node AS source"
    ).join(targets.drop("target").distinct(), "list")
    cross_component_pairs = node_component_pairs.filter("component < rival").join(
        targets, ["list", "rival"]
    )
    return pivot_edges.union(
        _verify_pairs(
            cross_component_pairs.select("source", "target"), signature_sets, threshold
        )
    )


def _verify_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    pairs = pairs.filter("source != target").distinct()
    for side in ("source", "target"):
        pairs = pairs.join(
            signature_sets.selectExpr(f"node AS {side}", f"signatures AS {side}_set"),
            side,
        )
    similarity = pruned_jaccard(col("source_set"), col("target_set"), threshold)
    return pairs.filter(similarity >= threshold).select("source", "target")


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
