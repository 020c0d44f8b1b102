"""Detect benchmark contamination in training documents using winnowing (Schleimer et al., 2003).

A *window* is ``window_words`` consecutive words of a benchmark item, or the entire item if it is shorter. The
minimum n-gram hash of each sliding window is selected as a fingerprint in both documents and items, so every
occurrence of a window shares a fingerprint with its item. Documents and items are joined on these fingerprints, and
each match is extended in both directions. Extension compares the actual words, so hash collisions do not affect
the result.

A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    lit,
    reverse,
    shiftright,
    sort_array,
    split,
    struct,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from quayledger.llm.batches import text_chunks, utf8_texts
from quayledger.llm.spread import filter_by_keys, row_key
from quayledger.llm.words import Words, gram_hashes
from quayledger.operators.lineage import materialize_as_parquet
from quayledger.operators.lookup import join_lookup

# A seed is a fingerprint at a word ``position``, for a window size of ``window`` words. ``context`` holds every word
# such a window could cover, and ``lead`` is the number of those words that precede the position.
SEED_TYPE = pa.struct(
    {
        "window": pa.int32(),
        "fingerprint": pa.int64(),
        "position": pa.int64(),
        "lead": pa.int32(),
        "context": pa.string(),
    }
)
FILTER_BITS_PER_FINGERPRINT = 256
MAX_FILTER_BITS = 2**27


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the sorted matching ``item_ids`` and the matched ``spans`` per row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``n_hit`` counts the words covered by any occurrence of
    a window. Spans are end-exclusive word offsets, merged when they overlap or are adjacent. Texts without words
    have no windows and no matches. Items with the same id count as one, and a null id is treated as an empty string.
    """
    word_counts, hits = _find_hits(docs, benchmark, window_words, gram_words)
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_hits = hits.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True)).cast("int")
    )
    merged_spans = (
        flagged_hits.withColumn("passage", F.sum("opens").over(window_spec))
        .groupBy("key", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    hits_by_doc = merged_spans.groupBy("key").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
    )
    return word_counts.join(hits_by_doc, "key", "left").select(
        "key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Return the rows that contain no benchmark window, preserving all columns."""
    _, hits = _find_hits(docs, benchmark, window_words, gram_words)
    return filter_by_keys(
        docs, materialize_as_parquet(hits.select("key").distinct()), "left_anti"
    )


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(key, n_words)`` per row and ``(key, item_id, start, end)`` per extended match, in one text scan."""
    seeds_ddl = f"seeds array<{from_arrow_type(SEED_TYPE).simpleString()}>"
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"), "text"
    )
    winnowed_items = items.mapInArrow(
        partial(_winnow_items, window_words, gram_words), f"item_id string, {seeds_ddl}"
    )
    item_seeds = materialize_as_parquet(
        winnowed_items.select("item_id", inline("seeds")).drop("position").distinct()
    )

    counts_by_window = dict(item_seeds.groupBy("window").count().collect())
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, sum(counts_by_window.values()))
    )
    keyed_docs = docs.select(row_key(docs).alias("key"), "text")
    winnow = partial(_winnow_documents, sorted(counts_by_window), gram_words, bloom)
    winnowed_docs = materialize_as_parquet(
        keyed_docs.mapInArrow(
            winnow, f"key {keyed_docs.dtypes[0][1]}, n_words bigint, {seeds_ddl}"
        )
    )

    doc_seeds = winnowed_docs.select("key", inline("seeds")).select(
        "key", "position", *_seed_join_columns("doc")
    )
    candidates = join_lookup(
        doc_seeds,
        item_seeds.select("item_id", *_seed_join_columns("item")),
        ["window", "fingerprint"],
    )
    extended = candidates.withColumns(
        {
            "start": col("position")
            - _common_prefix_length("doc_before", "item_before"),
            "end": col("position") + _common_prefix_length("doc_after", "item_after"),
        }
    )
    hits = extended.where(col("end") - col("start") >= col("window"))
    return winnowed_docs.select("key", "n_words"), hits.select(
        "key", "item_id", "start", "end"
    )


def _seed_join_columns(side: str) -> list[Column | str]:
    """Return a seed's join keys, its preceding context words in reverse order, and the words from its position on."""
    words = split("context", " +")
    before = F.slice(words, 1, col("lead"))
    after = F.slice(words, col("lead") + 1, col("window"))
    return [
        "window",
        "fingerprint",
        reverse(before).alias(f"{side}_before"),
        after.alias(f"{side}_after"),
    ]


def _common_prefix_length(left: str, right: str) -> Column:
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(is_equal, False), False) - 1


def _build_bloom_filter(item_seeds: DataFrame, num_fingerprints: int) -> np.ndarray:
    """Build a Bloom filter of at most 16 MiB that prunes nearly all document fingerprints before the join.

    Overfilling the filter only increases its false positive rate.
    """
    num_bits = min(
        64 << (num_fingerprints * FILTER_BITS_PER_FINGERPRINT // 64).bit_length(),
        MAX_FILTER_BITS,
    )
    bit_indices = array(
        *(
            shiftright("fingerprint", shift).bitwiseAND(num_bits - 1)
            for shift in (0, 32)
        )
    )
    grouped_bits = item_seeds.select(explode(bit_indices).alias("bit")).groupBy(
        shiftright("bit", 6).alias("word")
    )
    bitmasks = grouped_bits.agg(
        expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")
    ).toArrow()
    bloom = np.zeros(num_bits // 64, np.int64)
    bloom[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bloom


def _winnow_items(
    window_words: int, gram_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words = Words(utf8_texts(chunk))
        window_sizes = np.minimum(words.counts, window_words)
        selected = []
        for window, positions, fingerprints in _select_fingerprints(
            words, np.unique(window_sizes[window_sizes > 0]), gram_words
        ):
            matches_window = window_sizes[words.text_of(positions)] == window
            selected.append(
                (window, positions[matches_window], fingerprints[matches_window])
            )
        yield pa.record_batch(
            {
                "item_id": chunk["item_id"],
                "seeds": _build_seeds(words, selected, gram_words),
            }
        )


def _winnow_documents(
    windows: Sequence[int],
    gram_words: int,
    bloom: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words = Words(utf8_texts(chunk))
        selected = []
        for window, positions, fingerprints in _select_fingerprints(
            words, windows, gram_words
        ):
            bit_indices = np.stack([fingerprints, fingerprints >> 32]) & (
                len(bloom.value) * 64 - 1
            )
            in_bloom = ((bloom.value[bit_indices >> 6] >> (bit_indices & 63)) & 1).all(
                axis=0
            )
            selected.append((window, positions[in_bloom], fingerprints[in_bloom]))
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "n_words": words.counts,
                "seeds": _build_seeds(words, selected, gram_words),
            }
        )


def _select_fingerprints(
    words: Words, windows: Sequence[int], gram_words: int
) -> Iterator[tuple]:
    """Yield each window size with the positions selected by winnowing and their hashes."""
    word_hashes = words.hashes()
    for window in map(int, windows):
        ngram_hashes = gram_hashes(word_hashes, min(gram_words, window))
        positions = words.winnow(ngram_hashes, min(gram_words, window), window)
        yield window, positions, ngram_hashes[positions].view(np.int64)


def _build_seeds(words: Words, selected: Sequence[tuple], gram_words: int) -> pa.Array:
    seeds = [[] for _ in words.counts]
    for window, positions, fingerprints in selected:
        text_indices = words.text_of(positions)
        first_words = np.maximum(
            positions - max(window - gram_words, 0), words.bounds[text_indices]
        )
        last_words = np.minimum(positions + window, words.bounds[text_indices + 1]) - 1
        columns = [
            text_indices,
            fingerprints,
            positions - words.bounds[text_indices],
            positions - first_words,
        ]
        for text_index, *seed, start, end in np.stack(
            [*columns, words.starts[first_words], words.ends[last_words]], 1
        ).tolist():
            seeds[text_index].append(
                (window, *seed, words.data[start:end].decode(errors="replace"))
            )
    return pa.array(seeds, pa.list_(SEED_TYPE))
