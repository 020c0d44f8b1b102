"""Count the n-grams in a batch of texts using Arrow.

Texts are split on ASCII whitespace, with A-Z lower-cased and an end marker appended to each text. An n-gram is a
context followed by a word. The context consists of the preceding tokens, each followed by a space, left-padded
with start markers. Both markers are whitespace characters, so they cannot collide with a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayledger.llm.batches import (
    lengths_to_offsets,
    positions_in_runs,
    strings_to_buffers,
    strings_from_buffers,
)

START, END = "\t", "\n"
TEXT_TYPE = pa.large_string()


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary (ending with ``START`` and ``END``), the token ids, and the word count of each text."""
    # Avoid Arrow's ascii_lower, which returns corrupt results for sliced large_string arrays.
    data, offsets = strings_to_buffers(texts.fill_null(""))
    split = pc.ascii_split_whitespace(
        strings_from_buffers(data.tobytes().lower(), offsets)
    )
    non_empty = pc.greater(pc.binary_length(split.flatten()), 0)
    encoded = split.flatten().filter(non_empty).dictionary_encode()
    bounds = split.offsets.to_numpy()
    empty_indices = np.flatnonzero(~non_empty.to_numpy(zero_copy_only=False))
    lengths = np.diff(bounds - np.searchsorted(empty_indices, bounds))
    vocabulary = pa.concat_arrays(
        [encoded.dictionary, pa.array([START, END], TEXT_TYPE)]
    )
    return (
        vocabulary,
        np.insert(encoded.indices.to_numpy(), np.cumsum(lengths), len(vocabulary) - 1),
        lengths,
    )


def count_ngrams(
    texts: pa.Array, order: int, text_ids: np.ndarray | None = None
) -> pa.RecordBatch:
    """Return each distinct ``gram`` with its ``count``.

    If ``text_ids`` is given, ``count`` is replaced by ``owners``, which lists the text id of each occurrence.
    """
    vocabulary, tokens, lengths = tokenize(texts)
    context_ids = np.zeros(len(tokens), np.int64)
    contexts = pa.array([""], TEXT_TYPE)
    for lag in range(order - 1, 0, -1):
        lagged_tokens = np.where(
            positions_in_runs(lengths + 1) >= lag,
            np.roll(tokens, lag),
            len(vocabulary) - 2,
        )
        extended_contexts = pa.array(
            context_ids * len(vocabulary) + lagged_tokens
        ).dictionary_encode()
        prefix_ids, appended_tokens = np.divmod(
            extended_contexts.dictionary.to_numpy(), len(vocabulary)
        )
        context_ids = extended_contexts.indices.to_numpy().astype(np.int64)
        contexts = concat_strings(
            contexts.take(prefix_ids),
            vocabulary.take(appended_tokens),
            pa.scalar(" ", TEXT_TYPE),
        )

    keys = context_ids * len(vocabulary) + tokens
    distinct_keys, counts = np.unique(keys, return_counts=True)
    gram_context_ids, gram_word_ids = np.divmod(distinct_keys, len(vocabulary))
    grams = concat_strings(
        contexts.take(gram_context_ids), vocabulary.take(gram_word_ids)
    ).cast(pa.string())
    if text_ids is None:
        return pa.record_batch({"gram": grams, "count": counts})
    text_ids_by_gram = np.repeat(text_ids, lengths + 1)[np.argsort(keys, kind="stable")]
    postings = pa.ListArray.from_arrays(
        lengths_to_offsets(counts).astype(np.int32), text_ids_by_gram
    )
    return pa.record_batch({"gram": grams, "owners": postings})


def concat_strings(
    *strings: pa.Array | pa.ChunkedArray | pa.Scalar,
) -> pa.Array | pa.ChunkedArray:
    return pc.binary_join_element_wise(*strings, pa.scalar("", TEXT_TYPE))
