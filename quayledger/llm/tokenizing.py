"""Batch tokenization with a ``tokenizers`` definition, several times faster than encoding each text separately."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quayledger.llm.batches import strings_to_buffers, strings_from_buffers

ENCODED_SCHEMA = pa.schema({"piece": pa.large_string(), "ids": pa.large_binary()})
REMEMBERED_PIECES = 1_000_000
REMEMBERED_CHUNKS = 200
MAX_CACHED_PIECE_LENGTH = 40
PIECES_PER_CALL = 2_000
PUNCTUATION = ".,;:!?"


class Encoder:
    """Caching encoder that returns exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across word boundaries, so texts are split at unambiguous boundaries and
    each distinct piece is encoded once. For other tokenizer types, texts are encoded without splitting.
    """

    def __init__(self, definition: str, specials_as_text: bool = False) -> None:
        self.definition = definition
        self.specials_as_text = specials_as_text
        self.splits_words = _splits_at_word_boundaries(json.loads(definition))
        self.tokenizer: Tokenizer | None = None
        self.remembered = ENCODED_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        data, text_offsets = strings_to_buffers(texts.fill_null(""))
        split_mask = np.zeros(len(data) + 1, bool)
        if self.splits_words:
            split_mask[2:-1] = _find_safe_split_points(data)
        split_mask[text_offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        pieces = strings_from_buffers(data, split_offsets).dictionary_encode()
        ids, piece_offsets = strings_to_buffers(
            self._encode_pieces(pieces.dictionary).take(pieces.indices)
        )
        return (
            ids.view(np.uint32),
            np.diff(piece_offsets[np.searchsorted(split_offsets, text_offsets)]) // 4,
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct ``pieces`` as bytes, tokenizing only cache misses."""
        cache_hits = self.remembered.filter(pc.is_in(self.remembered["piece"], pieces))
        cache_misses = pieces.filter(
            pc.invert(pc.is_in(pieces, cache_hits["piece"].combine_chunks()))
        )
        new_entries = pa.table(
            [cache_misses, list(self._tokenized(cache_misses))], ENCODED_SCHEMA
        )
        self._remember(
            new_entries.filter(
                pc.less_equal(pc.binary_length(cache_misses), MAX_CACHED_PIECE_LENGTH)
            )
        )
        encoded = pa.concat_tables([cache_hits, new_entries])
        return (
            encoded["ids"]
            .combine_chunks()
            .take(pc.index_in(pieces, encoded["piece"].combine_chunks()))
        )

    def _tokenized(self, pieces: pa.Array) -> Iterator[bytes]:
        for start in range(0, len(pieces), PIECES_PER_CALL):
            texts = pieces.slice(start, PIECES_PER_CALL).to_pylist()
            for encoding in self._loaded().encode_batch_fast(
                texts, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()

    def _remember(self, new_entries: pa.Table) -> None:
        self.remembered = pa.concat_tables([self.remembered, new_entries])
        if len(self.remembered) > REMEMBERED_PIECES:
            # Frequent pieces are cached early, so keep the older half and evict the rest.
            self.remembered = self.remembered.slice(0, REMEMBERED_PIECES // 2)
        if self.remembered["piece"].num_chunks > REMEMBERED_CHUNKS:
            self.remembered = self.remembered.combine_chunks()

    def _loaded(self) -> Tokenizer:
        if self.tokenizer is None:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self.tokenizer = Tokenizer.from_str(self.definition)
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()
            self.tokenizer.encode_special_tokens = self.specials_as_text
        return self.tokenizer


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[2:]`` marking the bytes where a piece can start.

    A split is safe at a space or newline following a visible character, after such a newline if no more whitespace
    follows, and at punctuation following a letter or digit. Outside ASCII, only the most common Latin and Cyrillic
    letters are recognised.
    """
    prev2 = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    two_byte_letter = ((prev2 == 0xC3) & (prev != 0x97) & (prev != 0xB7)) | (
        prev2 >> 1 == 0xD0 >> 1
    )
    after_alnum = (
        ((prev | 32) - ord("a") < 26) | (prev - ord("0") < 10) | two_byte_letter
    )
    after_visible = ((prev > 32) & (prev < 127)) | two_byte_letter
    line_end = after_visible & (current == ord("\n"))
    split_mask = line_end | (after_visible & (current == ord(" ")))
    for mark in PUNCTUATION.encode():
        split_mask |= after_alnum & (current == mark)
    split_mask[1:] |= (
        line_end[:-1] & (((current > 32) & (current < 127)) | (current == 0xC3))[1:]
    )
    return split_mask


def _splits_at_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & set(f" \n{PUNCTUATION}")
            for token in definition.get("added_tokens", [])
        )
    )
