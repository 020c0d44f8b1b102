"""Arrow batch helpers for tasks. Spark sizes batches by row count, but text processing time and memory scale with bytes."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

# Small enough for the working arrays to fit in the CPU cache.
CHUNK_BYTES = 2**19
ROW_BYTES = 64
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition. Each worker deserializes it once and reuses it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


@contextmanager
def batches_of(spark: SparkSession, batch_bytes: int) -> Iterator[None]:
    """Cap the Arrow batch size for actions in the block. By default the JVM and Python each use and retain 64 MiB."""
    previous_limit = spark.conf.get(BATCH_BYTES_CONFIG_KEY)
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, batch_bytes)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, previous_limit)


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of ``text``, preserving order."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        chunk_starts = np.flatnonzero(
            np.diff((np.cumsum(row_sizes) - row_sizes) // chunk_bytes, prepend=-1)
        )
        for start, length in zip(
            chunk_starts, np.diff(chunk_starts, append=len(row_sizes)), strict=True
        ):
            yield batch.slice(start, length)


def utf8_texts(chunk: pa.RecordBatch | pa.Table) -> list[bytes]:
    return chunk["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated string bytes and their offsets: the start of each string, then the end of the last."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets; the inverse of ``strings_to_buffers``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert lengths to cumulative offsets, e.g. [2, 3] -> [0, 2, 5]."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, e.g. run lengths [2, 3] -> [0, 1, 0, 1, 2]."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
