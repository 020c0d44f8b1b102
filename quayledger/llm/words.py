"""Vectorized word splitting, hashing and winnowing fingerprints for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from quayledger.llm.batches import lengths_to_offsets, positions_in_runs

# Lower-cases A-Z, keeps digits, a-z and everything outside ASCII, and turns the rest into spaces.
NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """A flat index of the words in a batch of UTF-8 texts. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(NORMALIZATION_TABLE)
        is_word_byte = np.frombuffer(self.data, np.uint8) != 32
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``max_bytes`` bytes if given."""
        return hash_spans(
            self.data, self.starts, (self.ends - self.starts).clip(0, max_bytes)
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def winnow(
        self, ngram_hashes: np.ndarray, ngram_size: int, window_size: int
    ) -> np.ndarray:
        """Return the start positions of the minimum-hash n-grams over all windows of ``window_size`` words in a text.

        The selection depends only on the window's contents (ties go to the rightmost n-gram), so two texts that
        share a window select the same n-gram from it.
        """
        window_count = len(self.starts) - window_size + 1
        if window_count <= 0:
            return np.empty(0, np.int64)
        min_hashes = ngram_hashes[:window_count]
        min_offsets = np.zeros(window_count, np.int16)
        for offset in range(1, window_size - ngram_size + 1):
            candidates = ngram_hashes[offset : offset + window_count]
            min_offsets = np.maximum(
                min_offsets, (candidates <= min_hashes) * np.int16(offset)
            )
            min_hashes = np.minimum(min_hashes, candidates)
        window_starts = np.arange(window_count)
        within_text = (
            window_starts + window_size
            <= np.repeat(self.bounds[1:], self.counts)[:window_count]
        )
        positions = (window_starts + min_offsets)[within_text]
        return positions[np.diff(positions, prepend=-1) > 0]


def gram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram of ``ngram_size`` words starting at each position."""
    count = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(ngram_size):
        hashes *= HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + count]
    return hashes


def hash_spans(
    data: bytes | np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return 64-bit hashes of spans of ``data``, read in 8-byte blocks. The last span needs 8 bytes of padding."""
    blocks = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    hashes = (
        mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_blocks = (lengths[long_spans] - 1) // 8
        spans = np.repeat(long_spans, extra_blocks)
        offsets = positions_in_runs(extra_blocks) * 8 + 8
        values = (
            blocks[starts[spans] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[spans] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(values + offsets.astype(np.uint64) * HASH_MULTIPLIER),
            lengths_to_offsets(extra_blocks)[:-1],
        )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
