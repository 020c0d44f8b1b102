"""Detect licence texts and notices in documents, including reflowed or lightly edited copies.

The templates' winnowed fingerprints form an inverted index. When enough of a template's fingerprints occur in a
document at a similar offset, a banded word-level alignment is run around that offset (Smith and Waterman, 1981).
Edits can break every fingerprint while leaving enough words to match, so each template also has *anchors*: a set
of words, at least one of which occurs in every match. For anchors not yet covered by a match, all nearby bands
with enough template words are aligned. Matching ignores case and punctuation. The index is broadcast, so no
shuffle is needed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from quayledger.llm.batches import (
    broadcast_with_code,
    lengths_to_offsets,
    text_chunks,
    utf8_texts,
)
from quayledger.llm.license_templates import standard_templates
from quayledger.llm.words import Words, gram_hashes

GRAM_WORDS, SPAN_WORDS = 3, 4
# Fraction of a template's fingerprints needed to make it a candidate. Twice as many survive editing every fifth word.
MIN_VOTE_FRACTION = 0.2
MATCH, MISMATCH, GAP = 2, -1, -1
PREFILTER_SLOTS = 2**20
ALIGNMENT_CACHE_SIZE = 10_000
# No-break spaces, the copyright sign, typographic quotes and dashes, in UTF-8.
PUNCTUATION_PATTERNS = (
    re.compile(rb"\xc2[\x80-\xbf]"),
    re.compile(rb"\xe2\x80[\x80-\xbf]"),
)
FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "n_words": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
SCAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "matches": pa.list_(FINDING_TYPE)})


def scan(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return ``doc_id`` and the licence ``matches`` of each row, ordered by position in the text.

    ``templates`` are (licence name, template text) pairs and default to the standard templates. Each match has the
    ``license``, the count and fraction of template words matched (``n_words``, ``coverage``), and its ``start`` and
    exclusive ``end`` in code points. Overlaps are resolved by highest alignment score, then highest coverage, then
    template order. Null and empty texts have no matches.
    """
    index = TemplateIndex(
        standard_templates() if templates is None else templates, min_coverage
    )
    scan_partition = partial(
        _scan_batches, broadcast_with_code(docs.sparkSession, index)
    )
    return docs.select("doc_id", "text").mapInArrow(
        scan_partition, from_arrow_schema(SCAN_SCHEMA)
    )


@dataclass(frozen=True)
class Alignment:
    """A local alignment: its score, the matched template positions, and its span in the text as word offsets."""

    score: int
    matched: frozenset[int]
    start: int
    end: int


def align(template: np.ndarray, text: np.ndarray) -> Alignment:
    """Return the best banded local alignment, where template word ``i`` can match text words ``i`` to ``i + band``.

    ``band`` is the text length minus the template length. Each row of the score matrix stores only its band.
    """
    width = len(text) - len(template) + 1
    pair_scores = np.where(
        sliding_window_view(text, width) == template[:, None], MATCH, MISMATCH
    )
    scores = np.zeros((len(template) + 1, width + 1), np.int64)
    gap_penalties = np.arange(width) * GAP
    for row, row_pair_scores in enumerate(pair_scores):
        best = np.maximum(
            np.maximum(scores[row, :-1] + row_pair_scores, scores[row, 1:] + GAP), 0
        )
        scores[row + 1, :-1] = (
            np.maximum.accumulate(best - gap_penalties) + gap_penalties
        )

    row, column = divmod(int(scores.argmax()), width + 1)
    score = int(scores[row, column])
    end = row + column
    matched = set()
    while scores[row, column] > 0:
        if (
            scores[row, column]
            == scores[row - 1, column] + pair_scores[row - 1, column]
        ):
            row -= 1
            if pair_scores[row, column] == MATCH:
                matched.add(row)
        elif scores[row, column] == scores[row - 1, column + 1] + GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return Alignment(score, frozenset(matched), row + column, end)


class Template:
    """A tokenized licence template with its word hashes, required word and anchor positions, and fingerprints."""

    def __init__(self, name: str, text: str, min_coverage: float) -> None:
        words = _tokenize([segment.encode() for segment in re.split("[{}]", text)])
        self.name, self.hashes = name, words.hashes()
        if len(self.hashes) < GRAM_WORDS:
            raise ValueError(f"The template {text!r} has fewer than {GRAM_WORDS} words")
        self.required = frozenset(
            np.flatnonzero(words.text_of(np.arange(len(self.hashes))) % 2).tolist()
        )
        self.band = max(len(self.hashes) // 5, 2)
        grams = gram_hashes(self.hashes, GRAM_WORDS)
        positions = _tokenize([text.encode()]).winnow(
            grams, GRAM_WORDS, min(SPAN_WORDS, len(self.hashes))
        )
        self.fingerprints = list(
            zip(grams[positions].tolist(), positions.tolist(), strict=True)
        )
        self.min_words = sum(
            count / len(self.hashes) < min_coverage for count in range(len(self.hashes))
        )
        # A match contains every required word and, if it may omit k words, at least one of any k + 1 words.
        # Prefer long words as anchors because they tend to be rare.
        longest_first = np.argsort(words.starts - words.ends, kind="stable").tolist()
        required = [position for position in longest_first if position in self.required]
        self.anchors = (
            required[:1] or longest_first[: len(longest_first) - self.min_words + 1]
        )


class TemplateIndex:
    """Inverted index from fingerprints and anchors to their templates and positions."""

    def __init__(
        self, templates: Iterable[tuple[str, str]], min_coverage: float
    ) -> None:
        self.templates = [
            Template(name, text, min_coverage) for name, text in templates
        ]
        self.min_coverage = min_coverage
        self.postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template_id, template in enumerate(self.templates):
            for fingerprint, position in template.fingerprints:
                self.postings[fingerprint].append((template_id, position))
        self.sieve = np.zeros(PREFILTER_SLOTS, bool)
        self.sieve[[fingerprint % PREFILTER_SLOTS for fingerprint in self.postings]] = (
            True
        )
        self.vocabulary = np.unique(
            np.concatenate(
                [np.zeros(1, np.uint64), *(t.hashes for t in self.templates)]
            )
        )
        self.word_sieve = np.zeros(PREFILTER_SLOTS, bool)
        self.word_sieve[self.vocabulary % PREFILTER_SLOTS] = True
        self.anchored: dict[int, set[int]] = defaultdict(set)
        for template_id, template in enumerate(self.templates):
            for word in template.hashes[template.anchors].tolist():
                self.anchored[word].add(template_id)
        self.remembered: dict[tuple[int, bytes], Alignment] = {}

    def search(self, texts: Sequence[bytes]) -> list[list[tuple]]:
        """Return the licence matches for each text."""
        words = _tokenize(texts)
        hashes = words.hashes()
        grams = gram_hashes(hashes, GRAM_WORDS)
        candidates = np.flatnonzero(
            self.sieve[grams.view(np.int64) & (PREFILTER_SLOTS - 1)]
        )
        offsets = defaultdict(lambda: defaultdict(list))
        for position, text_id, gram in zip(
            candidates,
            words.text_of(candidates),
            grams[candidates].tolist(),
            strict=True,
        ):
            for template_id, template_pos in self.postings.get(gram, ()):
                offsets[text_id][template_id].append(
                    position - words.bounds[text_id] - template_pos
                )

        findings = [[] for _ in texts]
        anchors = self._anchors(words, hashes)
        for text_id in offsets.keys() | anchors.keys():
            word_slice = slice(*words.bounds[text_id : text_id + 2])
            matches = self._best_matches(
                hashes[word_slice], offsets[text_id], anchors[text_id]
            )
            starts, ends = words.starts[word_slice], words.ends[word_slice]
            byte_offsets = [
                pos
                for *_, start, end in matches
                for pos in (starts[start], ends[end - 1])
            ]
            char_offsets = _to_code_point_offsets(
                texts[text_id],
                [pos - words.text_starts[text_id] for pos in byte_offsets],
            )
            findings[text_id] = [
                (*match[:3], *char_offsets[2 * i : 2 * i + 2])
                for i, match in enumerate(matches)
            ]
        return findings

    def _anchors(
        self, words: Words, hashes: np.ndarray
    ) -> dict[int, dict[int, list[tuple]]]:
        """Return ``(position, offset)`` for anchors with enough template words nearby, keyed by text and template."""
        candidates = np.flatnonzero(
            self.word_sieve[hashes.view(np.int64) & (PREFILTER_SLOTS - 1)]
        )
        unique_hashes, inverse = np.unique(hashes[candidates], return_inverse=True)
        anchors = defaultdict(lambda: defaultdict(list))
        for template_id in {
            template_id
            for word in unique_hashes.tolist()
            for template_id in self.anchored.get(word, ())
        }:
            template = self.templates[template_id]
            hits = candidates[np.isin(unique_hashes, template.hashes)[inverse]]
            hit_hashes = hashes[hits]
            margin = 2 * template.band
            for anchor_pos in template.anchors:
                starts = hits[hit_hashes == template.hashes[anchor_pos]] - anchor_pos
                hit_counts = hits.searchsorted(
                    starts + len(template.hashes) + margin
                ) - hits.searchsorted(starts - margin)
                positions = starts[hit_counts >= template.min_words] + anchor_pos
                text_ids = words.text_of(positions)
                for text_id, position in zip(
                    text_ids.tolist(),
                    (positions - words.bounds[text_ids]).tolist(),
                    strict=True,
                ):
                    anchors[text_id][template_id].append(
                        (position, position - anchor_pos)
                    )
        return anchors

    def _best_matches(
        self,
        text: np.ndarray,
        offsets: dict[int, list[int]],
        anchors: dict[int, list[tuple]],
    ) -> list[tuple]:
        """Return the best non-overlapping matches as ``(license, coverage, n_words, start, end)`` in word offsets."""
        # Out-of-vocabulary words all align the same way, so zeroing them lets repeated notices reuse a cached result.
        in_vocabulary = (
            self.vocabulary[
                np.searchsorted(self.vocabulary, text) % len(self.vocabulary)
            ]
            == text
        )
        text, accepted = text * in_vocabulary, []
        for template_id in offsets.keys() | anchors.keys():
            template = self.templates[template_id]
            fingerprint_matches = self._accepted(
                template_id, text, _candidate_bands(template, offsets[template_id])
            )
            covered = {
                position
                for *_, match in fingerprint_matches
                for position in range(*match[3:])
            }
            remaining = {
                offset
                for position, offset in anchors[template_id]
                if position not in covered
            }
            accepted += fingerprint_matches + self._accepted(
                template_id, text, _anchored_bands(template, text, remaining)
            )

        occupied, selected = np.zeros(len(text), bool), []
        for *_, match in sorted(accepted):
            if not occupied[match[3] : match[4]].any():
                occupied[match[3] : match[4]] = True
                selected.append(match)
        return sorted(selected, key=lambda match: match[3])

    def _accepted(
        self, template_id: int, text: np.ndarray, band_starts: Iterable[int]
    ) -> list[tuple]:
        """Return a template's matches in the given bands, each prefixed with sort keys that rank the best first."""
        template = self.templates[template_id]
        accepted = []
        for start in band_starts:
            alignment = self._align(
                template_id,
                _padded_slice(text, start, len(template.hashes) + 2 * template.band),
            )
            coverage = len(alignment.matched) / len(template.hashes)
            if coverage >= self.min_coverage and template.required <= alignment.matched:
                match = (
                    template.name,
                    coverage,
                    len(alignment.matched),
                    start + alignment.start,
                    start + alignment.end,
                )
                accepted.append((-alignment.score, -coverage, template_id, match))
        return accepted

    def _align(self, template_id: int, text: np.ndarray) -> Alignment:
        if len(self.remembered) > ALIGNMENT_CACHE_SIZE:
            self.remembered.clear()
        cache_key = (template_id, text.tobytes())
        if cache_key not in self.remembered:
            self.remembered[cache_key] = align(self.templates[template_id].hashes, text)
        return self.remembered[cache_key]


def _scan_batches(
    index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "matches": index.value.search(utf8_texts(chunk)),
            },
            SCAN_SCHEMA,
        )


def _tokenize(texts: Sequence[bytes]) -> Words:
    for pattern in PUNCTUATION_PATTERNS:
        texts = [
            pattern.sub(lambda match: b" " * len(match[0]), text) for text in texts
        ]
    return Words(texts)


def _candidate_bands(template: Template, offsets: list[int]) -> list[int]:
    """Return the start position of the band around each offset with enough fingerprint votes."""
    min_votes = MIN_VOTE_FRACTION * len(template.fingerprints)
    if len(offsets) < min_votes:
        return []
    offsets = np.sort(offsets)
    votes = offsets.searchsorted(
        offsets + template.band, "right"
    ) - offsets.searchsorted(offsets - template.band)
    return sorted(set((offsets[votes >= min_votes] - template.band).tolist()))


def _anchored_bands(
    template: Template, text: np.ndarray, offsets: Iterable[int]
) -> set[int]:
    """Return the start position of every band that contains one of the offsets and could match enough words."""
    band_starts, margin = set(), 2 * template.band
    for offset in offsets:
        window = _padded_slice(text, offset - margin, len(template.hashes) + 2 * margin)
        is_match = (
            sliding_window_view(window, 2 * margin + 1) == template.hashes[:, None]
        )
        in_band = sliding_window_view(is_match, margin + 1, axis=1).any(axis=2)
        is_candidate = (in_band.sum(axis=0) >= template.min_words) & in_band[
            list(template.required)
        ].all(axis=0)
        band_starts.update((np.flatnonzero(is_candidate) + offset - margin).tolist())
    return band_starts


def _padded_slice(text: np.ndarray, start: int, length: int) -> np.ndarray:
    padded = np.zeros(length, np.uint64)
    in_bounds = text[max(start, 0) : start + length]
    padded[max(-start, 0) :][: len(in_bounds)] = in_bounds
    return padded


def _to_code_point_offsets(text: bytes, offsets: list[int]) -> list[int]:
    """Convert ascending byte offsets to code point offsets."""
    lengths = [
        len(text[start:end].decode(errors="replace"))
        for start, end in pairwise([0, *offsets])
    ]
    return lengths_to_offsets(lengths)[1:].tolist()
