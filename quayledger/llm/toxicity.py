"""Toxicity scoring by compression distance: toxic text compresses better with a dictionary built from toxic text.

Two zstandard dictionaries are trained, one on toxic and one on non-toxic documents. Every window of a text is
compressed with both, and the window's gain is the number of bytes saved by the toxic dictionary. Gains that reach
a calibrated threshold are aggregated into features, which a logistic regression maps to a probability.

A few insults affect a window's compressed size less than chance matches of common syllables do. Two measures remove
that noise. First, words are encoded as fixed-width hash codes, one for the word and one for its stem, which prevents
partial matches. Second, both dictionaries share the same frequent words, and each adds only the words that are
significantly more common in its own class.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from quayledger.llm.batches import (
    lengths_to_offsets,
    positions_in_runs,
    text_chunks,
    utf8_texts,
)
from quayledger.llm.words import Words, gram_hashes, mix64

CUTOFF = 0.7
WINDOW_WORDS = 32
PASSAGE_WINDOWS = 8
STEM_BYTES = 6
COMMON_CODES = 128
TYPICAL_CODES = 4_096
# A code is typical of a class if it meets both the minimum frequency ratio and the minimum G statistic.
MIN_RATIO, MIN_SIGNIFICANCE = 15.0, 12.0
FOLDS = 4
GAIN_THRESHOLDS = (2, 4, 6, 8, 10)


@dataclass(frozen=True)
class ToxicityModel:
    """The two compression dictionaries, the window gain threshold and the logistic regression weights."""

    toxic: bytes
    ordinary: bytes
    min_gain: int
    weights: tuple[float, ...]

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        gains, window_counts = compute_window_gains(texts, self.toxic, self.ordinary)
        return _logistic(
            _extract_features(gains, window_counts, self.min_gain) @ self.weights
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 5_000,
    sample_bytes: int = 12 * 2**20,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels (doc_id, toxic)``.

    At most ``sample_rows`` documents and ``sample_bytes`` of text are sampled per class, by hash so that reruns are
    deterministic. Null labels are ignored, and a document with both labels is toxic. Without examples of both classes
    the model returns a constant score: roughly the share of toxic labels, or 0.5 if there are no labels at all.
    """
    labelled = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    labelled = (
        labelled.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    class_sizes = dict(labelled.groupBy("toxic").count().collect())
    hash_order = [xxhash64("doc_id"), "doc_id"]
    non_toxic, toxic = (
        labelled.filter(col("toxic") == label).orderBy(*hash_order).limit(sample_rows)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    candidates = texts.filter(octet_length("text") <= sample_bytes).join(
        broadcast(non_toxic.union(toxic)), "doc_id"
    )
    running_window = (
        Window.partitionBy("toxic")
        .orderBy(*hash_order, "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sample = candidates.withColumn(
        "bytes", F.sum(octet_length("text") + 1).over(running_window)
    )
    return fit(
        sample.filter(col("bytes") <= sample_bytes).select("toxic", "text").toArrow(),
        class_sizes,
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the toxicity probability ``score`` for every row. A text without words has zero gain."""
    return docs.select("doc_id", _score_text(docs["text"], model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, cutoff: float = CUTOFF
) -> DataFrame:
    """Keep the rows that score below ``cutoff``, preserving all columns."""
    return docs.filter(_score_text(docs["text"], model) < cutoff)


def fit(sample: pa.Table, class_sizes: dict[int, int]) -> ToxicityModel:
    """Fit a model on a ``(toxic, text)`` sample drawn from a population with the given ``class_sizes``.

    Calibration needs out-of-fold gains, so each fold of the sample is compressed with dictionaries built from
    the other folds.
    """
    examples = list(
        _deduplicate_examples(
            sample.sort_by([("toxic", "descending"), ("text", "ascending")])
        )
    )
    labels, gains, window_counts = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for fold in range(FOLDS):
        dictionaries = _build_dictionaries(
            [example for index, example in enumerate(examples) if index % FOLDS != fold]
        )
        held_out = examples[fold::FOLDS]
        labels += [example.toxic for example in held_out]
        for start in range(0, len(held_out), 200):
            batch_result = compute_window_gains(
                [example.text for example in held_out[start : start + 200]],
                *dictionaries,
            )
            gains.append(batch_result[0])
            window_counts.append(batch_result[1])

    labels, gains, window_counts = (
        np.array(labels, np.int64),
        np.concatenate(gains),
        np.concatenate(window_counts),
    )
    class_priors = np.array([class_sizes.get(label, 0) for label in (0, 1)]) / max(
        sum(class_sizes.values()), 1
    )
    sample_weights = (
        class_priors * len(labels) / np.bincount(labels, minlength=2).clip(1)
    )[labels]
    fits = {
        gain: _fit_logistic_regression(
            _extract_features(gains, window_counts, gain), labels, sample_weights
        )
        for gain in GAIN_THRESHOLDS
    }
    min_gain = min(fits, key=fits.get)
    return ToxicityModel(*_build_dictionaries(examples), min_gain, fits[min_gain][1])


def compute_window_gains(
    texts: Sequence[bytes], toxic: bytes, non_toxic: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the compression gain per window and the window count per text. The windows cover all words."""
    words = Words(texts)
    window_counts = -(-words.counts // WINDOW_WORDS)
    if not window_counts.any():
        return np.empty(0, np.int64), window_counts
    # Pad each window with zeros: zstandard stores incompressible input raw, which would hide small gains.
    window_codes = np.zeros((window_counts.sum(), WINDOW_WORDS + 2, 2), np.uint64)
    row, column = np.divmod(positions_in_runs(words.counts), WINDOW_WORDS)
    window_codes[
        np.repeat(lengths_to_offsets(window_counts)[:-1], words.counts) + row, column
    ] = _encode_words(words)
    spans = (
        np.stack(
            [np.arange(len(window_codes)), np.ones(len(window_codes), np.int64)], axis=1
        )
        * window_codes[0].nbytes
    )
    segments = zstandard.BufferWithSegments(window_codes.tobytes(), spans.tobytes())
    return (
        _compressed_lengths(segments, non_toxic) - _compressed_lengths(segments, toxic),
        window_counts,
    )


@dataclass(frozen=True)
class _Example:
    toxic: int
    text: bytes
    codes: np.ndarray
    uses: np.ndarray


def _score_text(text: Column, model: ToxicityModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        chunks = text_chunks([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([[], *(model.scores(utf8_texts(chunk)) for chunk in chunks)])
        )

    return arrow_udf(score_batch, "double")(text)


def _encode_words(words: Words) -> np.ndarray:
    return np.stack([words.hashes(), mix64(words.hashes(STEM_BYTES))], axis=1)


def _compressed_lengths(
    segments: zstandard.BufferWithSegments, dictionary: bytes
) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        min_match=5,
        window_log=17,
        hash_log=16,
        target_length=1,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    )
    return np.fromiter(
        map(len, compressor.multi_compress_to_buffer(segments)), np.int64, len(segments)
    )


def _deduplicate_examples(sample: pa.Table) -> Iterator[_Example]:
    """Yield one example per group of near-duplicates, whose rare words would otherwise look typical of their class."""
    seen: set[tuple[int, int]] = set()
    for chunk in text_chunks(sample.to_batches()):
        texts = utf8_texts(chunk)
        words = Words(texts)
        codes_per_text = np.split(_encode_words(words), words.bounds[1:-1])
        for label, text, codes in zip(
            chunk["toxic"].to_pylist(), texts, codes_per_text, strict=True
        ):
            sketch = {
                (label, ngram)
                for ngram in np.sort(gram_hashes(codes[:, 0], 4))[:8].tolist()
            }
            if 2 * len(sketch & seen) <= len(sketch):
                yield _Example(label, text, *np.unique_counts(codes))
            seen |= sketch


def _build_dictionaries(examples: Sequence[_Example]) -> tuple[bytes, bytes]:
    """Build the toxic and non-toxic compression dictionaries, in that order."""
    all_codes = pa.chunked_array([example.codes for example in examples], pa.uint64())
    encoded = all_codes.combine_chunks().dictionary_encode()
    codes = encoded.dictionary.to_numpy()
    code_indices = encoded.indices.to_numpy()
    doc_freqs, term_freqs = np.zeros((2, 2, len(codes)))
    for example, start in zip(
        examples,
        lengths_to_offsets([len(example.codes) for example in examples]),
        strict=False,
    ):
        indices = code_indices[start : start + len(example.codes)]
        doc_freqs[example.toxic, indices] += 1
        term_freqs[example.toxic, indices] += example.uses

    toxic = _select_typical_codes(doc_freqs[::-1], term_freqs[::-1])
    non_toxic = _select_typical_codes(doc_freqs, term_freqs)
    shared_freqs = doc_freqs.sum(axis=0)
    shared_freqs[np.concatenate([toxic, non_toxic])] = 0
    common = np.argsort(-shared_freqs, kind="stable")[
        : min(COMMON_CODES, np.count_nonzero(shared_freqs))
    ]
    # Matches near the end of a dictionary are cheapest to encode, so both must end with the same codes.
    # The padding is needed because the last bytes are not indexed.
    return tuple(
        codes[np.concatenate([common, indices])[::-1]].tobytes() + bytes(16)
        for indices in (toxic, non_toxic)
    )


def _select_typical_codes(doc_freqs: np.ndarray, term_freqs: np.ndarray) -> np.ndarray:
    """Return the indices of codes far more frequent in the first class than the second, most significant first.

    Significance is based on document frequency, so that one repetitive text cannot make a word typical.
    """
    target, other = doc_freqs
    if not target.any() or not other.any():
        return np.empty(0, np.int64)
    share = target.sum() / doc_freqs.sum()
    total = target + other
    rates = term_freqs / term_freqs.sum(axis=1, keepdims=True)
    g_statistic = 2 * (
        target * np.log(target.clip(1) / total / share)
        + other * np.log(other.clip(1) / total / (1 - share))
    )
    overrepresented = (target > share * total) & (rates[0] >= MIN_RATIO * rates[1])
    candidates = np.flatnonzero(overrepresented & (g_statistic >= MIN_SIGNIFICANCE))
    return candidates[
        np.argsort(-g_statistic[candidates], kind="stable")[:TYPICAL_CODES]
    ]


def _extract_features(
    gains: np.ndarray, window_counts: np.ndarray, min_gain: int
) -> np.ndarray:
    """Return features per text: an intercept, mean window gain and maximum passage gain (not diluted by length)."""
    offsets = lengths_to_offsets(window_counts)
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    cumulative_gains = lengths_to_offsets(np.where(gains >= min_gain, gains, 0))
    passage_ends = np.minimum(
        np.arange(len(gains)) + PASSAGE_WINDOWS, offsets[text_indices + 1]
    )
    max_passage_gain = np.zeros(len(window_counts))
    np.maximum.at(
        max_passage_gain,
        text_indices,
        cumulative_gains[passage_ends] - cumulative_gains[:-1],
    )
    mean_gain = np.diff(cumulative_gains[offsets]) / (window_counts + 1)
    return np.stack(
        [
            np.ones(len(window_counts)),
            np.log1p(mean_gain),
            np.log1p(max_passage_gain / PASSAGE_WINDOWS),
        ],
        axis=1,
    )


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    ridge: float = 0.02,
) -> tuple[float, tuple[float, ...]]:
    """Fit a logistic regression with damped Newton steps and return the loss and the weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(60):
        predicted = _logistic(features @ weights)
        gradient = (
            features.T @ (sample_weights * (predicted - labels)) + ridge * weights
        )
        hessian = features.T * (
            sample_weights * predicted * (1 - predicted)
        ) @ features + ridge * np.eye(len(weights))
        weights -= 0.5 * np.linalg.solve(hessian, gradient)
    return float(
        sample_weights @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
    ), tuple(weights.tolist())


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
