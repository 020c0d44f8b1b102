"""Store a corpus as a single stream of token ids in patched frame-of-reference (PFOR) blocks.

    <tokens_dir>/segments   one file per shard, in ascending ``doc_id`` order. Each row holds consecutive whole
                            documents: their ids and lengths, the packed blocks (see ``pfor``) and block offsets.
    <tokens_dir>/index      one row per shard: its first and last document ids and its offset in the stream.

Parquet is only a container format that lets Spark commit files on any file system and retry failed tasks. The
index is written last, so its presence marks the output as complete.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, broadcast, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from quayledger.llm import pfor
from quayledger.llm.batches import broadcast_with_code, lengths_to_offsets, text_chunks
from quayledger.llm.spread import (
    compute_id_boundaries,
    range_number,
    shuffle_partitions,
)
from quayledger.llm.tables import PACKED_WRITE_OPTIONS
from quayledger.llm.tokenizing import Encoder
from quayledger.storage import files

SEGMENT_TEXT_BYTES = 2 * 2**20
SEGMENT_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "block_starts": pa.binary(),
        "blocks": pa.binary(),
    }
)
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def write_token_files(
    docs: DataFrame,
    tokens_dir: str,
    tokenizer_path: str,
    end_id: int = 0,
    shards: int | None = None,
    percentile: float = 0.9,
    specials_as_text: bool = False,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to the new directory ``tokens_dir``.

    Writes up to ``shards`` files, by default one per shuffle partition. A null or empty text yields only ``end_id``.
    Each row is a separate document: rows with the same id are adjacent and ordered by text, and null ids sort
    first. If ``specials_as_text`` is set, special token strings in the input are encoded as ordinary text.
    """
    spark = docs.sparkSession
    encoder = broadcast_with_code(
        spark, Encoder(Path(tokenizer_path).read_text("utf-8"), specials_as_text)
    )
    boundaries = compute_id_boundaries(docs, shards or shuffle_partitions(docs))
    sorted_docs = (
        docs.select(
            "doc_id", "text", range_number(col("doc_id"), boundaries).alias("shard")
        )
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("doc_id", "text")
    )
    segments = sorted_docs.mapInArrow(
        partial(_pack_shard, encoder, end_id, percentile),
        from_arrow_schema(SEGMENT_SCHEMA),
    )
    segments.write.options(**PACKED_WRITE_OPTIONS).parquet(
        files.join(tokens_dir, "segments")
    )

    shard_stats = (
        _read_segments(spark, tokens_dir)
        .groupBy("shard")
        .agg(
            F.min(array_min("doc_ids")).alias("first_doc_id"),
            F.max(array_max("doc_ids")).alias("last_doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    index = shard_stats.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    )
    index.write.parquet(files.join(tokens_dir, "index"))


def read_documents(
    spark: SparkSession, tokens_dir: str, with_ids: bool = True
) -> DataFrame:
    """Decode each document into ``doc_id``, its ``start`` offset, ``n_tokens``, ``ids_crc32`` and optionally ``ids``.

    The checksum is computed over the decoded ids as little-endian unsigned 32-bit integers.
    """
    schema = f"{DOCUMENT_SCHEMA}, ids array<bigint>" if with_ids else DOCUMENT_SCHEMA
    return _placed(spark, tokens_dir, _read_index(spark, tokens_dir)).mapInArrow(
        partial(_unpack_documents, with_ids), schema
    )


def read_range(
    spark: SparkSession, tokens_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as ``(start, ids)`` chunks, decoding only the overlapping blocks."""
    overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
    index = _read_index(spark, tokens_dir).where(overlaps)
    first_shard, last_shard = index.agg(F.min("shard"), F.max("shard")).first()
    segments = _placed(spark, tokens_dir, index).where(
        col("shard").between(lit(first_shard), lit(last_shard)) & overlaps
    )
    return segments.mapInArrow(
        partial(_unpack_range, start, stop), "start bigint, ids array<bigint>"
    )


def _read_segments(spark: SparkSession, tokens_dir: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(SEGMENT_SCHEMA)).parquet(
        files.join(tokens_dir, "segments")
    )


def _read_index(spark: SparkSession, tokens_dir: str) -> DataFrame:
    return spark.read.parquet(files.join(tokens_dir, "index"))


def _placed(spark: SparkSession, tokens_dir: str, index: DataFrame) -> DataFrame:
    """Read segments with their global ``start`` offsets. The index has only one row per file, so it is broadcast."""
    segments = _read_segments(spark, tokens_dir).join(
        broadcast(index.select("shard", "start")), "shard"
    )
    return segments.withColumn("start", col("start") + col("offset"))


def _pack_shard(
    encoder: Broadcast,
    end_id: int,
    percentile: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for chunk in text_chunks(batches, SEGMENT_TEXT_BYTES):
        ids, lengths = encoder.value.encode(chunk["text"])
        ids = np.insert(ids, np.cumsum(lengths), end_id)
        blocks, block_starts = pfor.encode(ids, percentile)
        segment = {
            "shard": chunk["shard"][0].as_py(),
            "offset": offset,
            "n_tokens": len(ids),
            "doc_ids": chunk["doc_id"].to_pylist(),
            "doc_lengths": lengths + 1,
            "block_starts": block_starts.astype("<u4").tobytes(),
            "blocks": blocks,
        }
        yield pa.RecordBatch.from_pylist([segment], SEGMENT_SCHEMA)
        offset += len(ids)


def _unpack_documents(
    with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment in _iter_rows(batches):
        ids, offsets = _decode(segment, 0, segment["n_tokens"]), lengths_to_offsets(
            segment["doc_lengths"]
        )
        columns = {
            "doc_id": pa.array(segment["doc_ids"], pa.int64()),
            "start": segment["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                zlib.crc32(doc_tokens) for doc_tokens in np.split(ids, offsets[1:-1])
            ],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(offsets, ids.astype(np.int64))
        yield pa.record_batch(columns)


def _unpack_range(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment in _iter_rows(batches):
        local_start = max(start - segment["start"], 0)
        ids = _decode(
            segment, local_start, min(stop - segment["start"], segment["n_tokens"])
        )
        yield pa.record_batch(
            {"start": [segment["start"] + local_start], "ids": [ids.astype(np.int64)]}
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _decode(segment: dict, start: int, stop: int) -> np.ndarray:
    return pfor.decode(
        segment["blocks"], np.frombuffer(segment["block_starts"], "<u4"), start, stop
    )
