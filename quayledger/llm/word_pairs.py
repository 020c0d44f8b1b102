"""Adjacent token pairs (bigrams), sharded by their second token (Brants et al., 2007).

A corpus has nearly as many distinct pairs as tokens, so one Spark row per pair is several times larger than the text.
Instead, each row packs all pairs from one chunk of texts for one shard: ``contexts`` and ``word`` are space-delimited
tokens, and numeric values are arrays. Words are run-length encoded, with the lengths in ``run``. Grouping the rows
by shard co-locates each pair with its word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    ceil,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    split,
    xxhash64,
)

from quayledger.llm.batches import lengths_to_offsets, strings_to_buffers, text_chunks
from quayledger.llm.ngrams import TEXT_TYPE, tokenize
from quayledger.llm.spread import shuffle_partitions
from quayledger.llm.words import hash_spans
from quayledger.operators.lineage import materialize_as_parquet

PAIR_COUNTS_SCHEMA = (
    "shard int, word string, word_count bigint, contexts string, counts array<bigint>"
)
PACKED_PAIRS_SCHEMA = "shard int, word string, run array<int>, contexts string"
FREQUENT_WORDS = 1_000
TEXT_BYTES_PER_GROUP = 16 * 2**20
MIN_PASSES = 2
MAX_PASSES = 4
SHARDS_PER_PASS = 256


@dataclass(frozen=True)
class Sharding:
    """Assigns pairs to shards by word. Pairs of ``frequent`` words are also sharded by context to avoid skew."""

    shards: int
    frequent: pa.Table

    @classmethod
    def of(cls, words: DataFrame, shards: int) -> Sharding:
        return cls(
            shards, words.orderBy(desc("count"), "word").limit(FREQUENT_WORDS).toArrow()
        )

    def of_pairs(
        self, vocabulary: pa.Array, contexts: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        shard_ids = _assign_shards(vocabulary, self.shards)
        is_frequent = pc.is_in(
            vocabulary, self.frequent["word"].cast(TEXT_TYPE)
        ).to_numpy(zero_copy_only=False)
        return (
            shard_ids[words] + is_frequent[words] * shard_ids[contexts]
        ) % self.shards


def count_words(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return one ``(word, count)`` row per distinct token."""
    shards = max(math.ceil(_estimate_group_count(texts)), shuffle_partitions(texts))
    return _sum_by_word(
        texts, partial(_count_chunk_words, chunk_bytes), shards, {"count": "bigint"}
    )


def count_pairs(
    texts: DataFrame, words: DataFrame, shards: int, chunk_bytes: int
) -> DataFrame:
    """Return the preceding ``contexts`` and their ``counts`` per word and ``shard``.

    ``words`` must hold the word counts of the same texts.
    """
    sharding = Sharding.of(words, shards)
    packed = texts.mapInArrow(
        partial(_count_chunk_pairs, sharding, chunk_bytes),
        f"{PACKED_PAIRS_SCHEMA}, counts array<int>",
    )
    return packed.groupBy("shard").applyInArrow(
        lambda rows: _merge_shard_counts(sharding, rows), PAIR_COUNTS_SCHEMA
    )


def explode_pairs(pairs: DataFrame) -> DataFrame:
    """Explode packed ``pairs`` into one ``(context, word, count)`` row each. Contexts have a trailing space."""
    zipped = pairs.select(
        "word",
        inline(arrays_zip(split("contexts", " "), "counts")).alias("context", "count"),
    )
    return zipped.select(concat("context", lit(" ")).alias("context"), "word", "count")


def sum_by_context(
    pairs: DataFrame,
    shards: int,
    amounts: Callable[[np.ndarray, np.ndarray], Mapping[str, np.ndarray]],
    types: Mapping[str, str],
) -> DataFrame:
    """Apply ``amounts`` to the pair counts and word counts, and sum the results per ``context``."""
    pair_counts = pairs.select("contexts", "counts", "word_count")
    sums = _sum_by_word(
        pair_counts, partial(_sum_batch_contexts, amounts), shards, types
    )
    return sums.select(concat("word", lit(" ")).alias("context"), *types)


def look_up_pairs(
    texts: DataFrame,
    pairs: DataFrame,
    words: DataFrame,
    shards: int,
    chunk_bytes: int,
    aggregate: Callable[[pa.Table], pa.Table],
    schema: str,
) -> Iterator[DataFrame]:
    """Look up the counts for every token of ``texts (owner, text)`` and apply ``aggregate`` to each group of tokens.

    ``aggregate`` receives one row per token: ``owner``, ``context``, the pair's ``count`` from ``pairs``, and
    ``word_count`` and ``total`` from ``words (word, count, total)``. Unseen pairs and words get zeros. Each yielded
    DataFrame covers a range of shards, so materializing them sequentially needs space for only that part of the
    shuffle.
    """
    sharding = Sharding.of(words, shards)
    salt_factors = broadcast(_compute_salt_factors(texts, pairs, shards))
    # With more shards, fewer of a text's tokens are pre-aggregated together, so the downstream shuffle grows.
    step = math.ceil(
        shards / min(max(math.ceil(shards / SHARDS_PER_PASS), MIN_PASSES), MAX_PASSES)
    )
    for start in range(0, shards, step):
        shard_filter = col("shard").between(start, start + step - 1)
        shard_tokens = partial(
            _shard_chunk_tokens, sharding, range(start, start + step), chunk_bytes
        )
        tokens = texts.mapInArrow(
            shard_tokens, f"{PACKED_PAIRS_SCHEMA}, owner array<bigint>"
        ).join(salt_factors, "shard")
        tokens = tokens.withColumn(
            "copy", pmod(xxhash64(col("owner")[0]), col("copies"))
        )
        packed_words = words.mapInArrow(
            partial(_pack_words_by_shard, shards),
            "shard int, word string, count array<bigint>, total array<bigint>",
        )
        # Use empty arrays, because Spark takes quadratic time to transfer consecutive null arrays to Python.
        lookup = (
            pairs.filter(shard_filter)
            .select("shard", "word", "contexts", "counts")
            .withColumns(
                dict.fromkeys(("count", "total"), array().cast("array<bigint>"))
            )
            .unionByName(packed_words.filter(shard_filter), allowMissingColumns=True)
            .join(salt_factors, "shard")
            .withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
        )
        groups = (
            tokens.drop("copies")
            .groupBy("shard", "copy")
            .cogroup(lookup.drop("copies").groupBy("shard", "copy"))
        )
        yield groups.applyInArrow(
            lambda queries, lookup_rows: aggregate(
                _look_up_shard(sharding, queries, lookup_rows)
            ),
            schema,
        )


def _estimate_group_count(texts: DataFrame) -> float:
    """Estimate the number of groups of ``TEXT_BYTES_PER_GROUP`` needed to hold the texts."""
    text_bytes, row_count = texts.agg(F.sum(octet_length("text")), count("*")).first()
    return ((text_bytes or 1) + row_count) / TEXT_BYTES_PER_GROUP


def _compute_salt_factors(texts: DataFrame, pairs: DataFrame, shards: int) -> DataFrame:
    """Return the number of salt buckets per shard, which is higher for large inputs and shards with hot pairs."""
    group_count = _estimate_group_count(texts)
    counts = pairs.select("shard", explode("counts").alias("count"))
    shard_sizes = materialize_as_parquet(
        counts.groupBy("shard").agg(F.sum("count").alias("tokens"))
    )
    shares = shard_sizes.withColumn(
        "share", col("tokens") / (shard_sizes.agg(F.sum("tokens")).first()[0] or 1)
    )
    all_shards = texts.sparkSession.range(shards).select(
        col("id").cast("int").alias("shard")
    )
    salt_factor = ceil(greatest("share", lit(1 / shards)) * group_count).alias("copies")
    return materialize_as_parquet(
        all_shards.join(shares, "shard", "left").select("shard", salt_factor)
    )


def _sum_by_word(
    rows: DataFrame, pre_aggregate: Callable, shards: int, types: Mapping[str, str]
) -> DataFrame:
    """Apply ``pre_aggregate`` to the batches of ``rows`` and sum the partial results per word.

    ``pre_aggregate`` must yield batches with a ``word`` column followed by the columns in ``types``.
    """
    array_fields, sum_fields = (
        ", ".join(template.format(*column) for column in types.items())
        for template in ("{} array<{}>", "{} {}")
    )
    packed = rows.mapInArrow(
        lambda batches: _pack_words_by_shard(shards, pre_aggregate(batches)),
        f"shard int, word string, {array_fields}",
    )
    return packed.groupBy("shard").applyInArrow(
        lambda group: pa.table(
            _sum_amounts(
                _flatten_tokens(group["word"]),
                {name: _flatten_numbers(group[name]) for name in types},
            )
        ),
        f"word string, {sum_fields}",
    )


def _extract_pairs(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, each token's context and word as vocabulary indices, and the token count per text."""
    vocabulary, words, lengths = tokenize(texts)
    contexts = np.roll(words, 1)
    contexts[lengths_to_offsets(lengths + 1)[:-1]] = len(vocabulary) - 2
    return vocabulary, contexts, words, lengths + 1


def _count_chunk_words(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, chunk_bytes):
        vocabulary, words, _ = tokenize(chunk["text"])
        counts = np.bincount(words)
        yield pa.record_batch({"word": vocabulary, "count": counts}).filter(counts > 0)


def _count_chunk_pairs(
    sharding: Sharding, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, chunk_bytes):
        vocabulary, contexts, words, _ = _extract_pairs(chunk["text"])
        unique_keys, counts = np.unique(_pack_keys(words, contexts), return_counts=True)
        words, contexts = _unpack_keys(unique_keys)
        shards = sharding.of_pairs(vocabulary, contexts, words)
        yield _pack_pairs_by_shard(
            vocabulary,
            _stable_argsort(shards),
            shards,
            contexts,
            words,
            counts=counts.astype(np.int32),
        )


def _shard_chunk_tokens(
    sharding: Sharding,
    wanted: range,
    chunk_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, chunk_bytes):
        vocabulary, contexts, words, lengths = _extract_pairs(chunk["text"])
        shards = sharding.of_pairs(vocabulary, contexts, words)
        order = np.flatnonzero((shards >= wanted.start) & (shards < wanted.stop))
        for key in (words, shards):
            order = order[_stable_argsort(key[order])]
        owners = np.repeat(chunk["owner"].to_numpy(), lengths)
        yield _pack_pairs_by_shard(
            vocabulary, order, shards, contexts, words, owner=owners
        )


def _sum_batch_contexts(
    amounts: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pa.table(batch)
        word_counts = np.repeat(
            rows["word_count"].to_numpy(), _list_lengths(rows["counts"])
        )
        yield pa.record_batch(
            _sum_amounts(
                _flatten_tokens(rows["contexts"]),
                amounts(_flatten_numbers(rows["counts"]), word_counts),
            )
        )


def _pack_words_by_shard(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shard_ids = _assign_shards(batch["word"], shards)
        order = _stable_argsort(shard_ids)
        yield pa.record_batch(
            _pack_by_shard(
                shard_ids[order],
                **{name: batch[name].take(order) for name in batch.schema.names},
            )
        )


def _merge_shard_counts(sharding: Sharding, rows: pa.Table) -> pa.Table:
    contexts = _flatten_tokens(rows["contexts"])
    words = _flatten_tokens(rows["word"])
    keys = _pack_keys(
        np.repeat(words.indices.to_numpy(), _flatten_numbers(rows["run"])),
        contexts.indices,
    )
    # Most pairs occur once per chunk, so only those with a higher count need a lookup after sorting.
    (unique_keys, counts), partial_counts = np.unique(
        keys, return_counts=True
    ), _flatten_numbers(rows["counts"])
    repeated = np.flatnonzero(partial_counts > 1)
    np.add.at(
        counts,
        np.searchsorted(unique_keys, keys[repeated]),
        partial_counts[repeated].astype(np.int64) - 1,
    )
    word_ids, context_ids = _unpack_keys(unique_keys)
    offsets = _run_offsets(word_ids)
    # Only frequent words have pairs in other shards.
    frequent_indices = pc.index_in(
        words.dictionary, sharding.frequent["word"].cast(pa.string())
    )
    word_counts = pc.coalesce(
        sharding.frequent["count"].take(frequent_indices),
        pa.array(np.add.reduceat(counts, offsets[:-1])),
    )
    return pa.table(
        {
            "shard": pa.repeat(rows["shard"][0], len(word_counts)),
            "word": words.dictionary,
            "word_count": word_counts,
            "contexts": _pack_lists(offsets, contexts.dictionary.take(context_ids)),
            "counts": _pack_lists(offsets, pa.array(counts)),
        }
    )


def _look_up_shard(
    sharding: Sharding, queries: pa.Table, lookup_rows: pa.Table
) -> pa.Table:
    pairs = lookup_rows.filter(pc.is_valid(lookup_rows["contexts"]))
    unigrams = lookup_rows.filter(pc.is_null(lookup_rows["contexts"]))
    contexts = _flatten_tokens(queries["contexts"], pairs["contexts"])
    words = _flatten_tokens(
        queries["word"], pairs["word"], unigrams["word"], sharding.frequent["word"]
    )
    owners = _flatten_numbers(queries["owner"])
    run_lengths = _flatten_numbers(queries["run"])
    query_word_ids, pair_word_ids, unigram_word_ids = np.split(
        words.indices.to_numpy(), np.cumsum([len(run_lengths), len(pairs)])
    )
    match_indices = pc.index_in(
        _pack_keys(
            np.repeat(query_word_ids, run_lengths), contexts.indices[: len(owners)]
        ),
        pa.array(
            _pack_keys(
                np.repeat(pair_word_ids, _list_lengths(pairs["counts"])),
                contexts.indices[len(owners) :],
            )
        ),
    )
    counts = (
        pa.array(_flatten_numbers(pairs["counts"])).take(match_indices).fill_null(0)
    )
    columns = {"owner": owners, "context": contexts[: len(owners)], "count": counts}
    for name, source in (("word_count", "count"), ("total", "total")):
        values_by_word = np.zeros(len(words.dictionary), np.int64)
        values_by_word[unigram_word_ids] = np.append(
            _flatten_numbers(unigrams[source]), sharding.frequent[source].to_numpy()
        )
        columns[name] = np.repeat(values_by_word[query_word_ids], run_lengths)
    return pa.table(columns)


def _sum_amounts(words: pa.DictionaryArray, amounts: Mapping[str, np.ndarray]) -> dict:
    word_ids = words.indices.to_numpy()
    sums = {
        name: np.bincount(word_ids, values).astype(values.dtype)
        for name, values in amounts.items()
    }
    return {"word": words.dictionary, **sums}


def _assign_shards(words: pa.Array, shards: int) -> np.ndarray:
    data, offsets = strings_to_buffers(words)
    return (
        hash_spans(np.pad(data, (0, 8)), offsets[:-1], np.diff(offsets)) % shards
    ).astype(np.int32)


def _pack_keys(
    major: np.ndarray | pa.Array, minor: np.ndarray | pa.Array
) -> np.ndarray:
    return np.asarray(major).astype(np.int64) << 32 | np.asarray(minor)


def _unpack_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split keys built by ``_pack_keys`` into their major and minor parts."""
    return (keys >> 32).astype(np.int32), keys.astype(np.int32)


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the same indices as a stable ``argsort``, several times faster."""
    return np.sort(_pack_keys(values, np.arange(len(values)))) & (2**32 - 1)


def _run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs of equal values, e.g. [7, 7, 9] -> [0, 2, 3]."""
    return np.append(np.flatnonzero(np.diff(values, prepend=-1)), len(values)).astype(
        np.int32
    )


def _pack_pairs_by_shard(
    vocabulary: pa.Array,
    order: np.ndarray,
    shards: np.ndarray,
    contexts: np.ndarray,
    words: np.ndarray,
    **numeric_columns: np.ndarray,
) -> pa.RecordBatch:
    """Pack the pairs selected by ``order`` into one row per shard. ``order`` must sort them by shard and word."""
    vocabulary = vocabulary.cast(pa.string())
    shards = shards[order]
    words = words[order]
    offsets = _run_offsets(_pack_keys(shards, words))
    packed_words = _pack_by_shard(
        shards[offsets[:-1]],
        word=vocabulary.take(words[offsets[:-1]]),
        run=pa.array(np.diff(offsets)),
    )
    sorted_columns = {
        name: pa.array(values[order]) for name, values in numeric_columns.items()
    }
    return pa.record_batch(
        packed_words
        | _pack_by_shard(
            shards, contexts=vocabulary.take(contexts[order]), **sorted_columns
        )
    )


def _pack_by_shard(shards: np.ndarray, **columns: pa.Array) -> dict:
    """Pack ``columns`` into one row per run of equal ``shards``."""
    offsets = _run_offsets(shards)
    return {
        "shard": shards[offsets[:-1]],
        **{name: _pack_lists(offsets, values) for name, values in columns.items()},
    }


def _pack_lists(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    if pa.types.is_primitive(values.type):
        return pa.ListArray.from_arrays(offsets, values)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, values.cast(pa.string())), " "
    )


def _flatten_tokens(*columns: pa.ChunkedArray) -> pa.DictionaryArray:
    """Concatenate the tokens of all ``columns`` into one dictionary-encoded array."""
    packed = pa.chunked_array(
        [chunk for column in columns for chunk in column.cast(pa.string()).chunks],
        pa.string(),
    )
    return pc.split_pattern(packed.combine_chunks(), " ").flatten().dictionary_encode()


def _flatten_numbers(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()
