from __future__ import annotations

import os
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayledger.llm import pfor, queries, token_files
from quayledger.llm.tokenizing import Encoder
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, prose, read_table_rows
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples


def get_tokenizer_path(name: str = queries.TOKENIZER_FILENAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoders(name: str = queries.TOKENIZER_FILENAME) -> tuple[Encoder, Tokenizer]:
    return Encoder(
        Path(get_tokenizer_path(name)).read_text("utf-8")
    ), Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_stream(rows: list[tuple]) -> list[dict]:
    stream, start = [], 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    ):
        ids = [*encoders()[1].encode(text or "", add_special_tokens=False).ids, 0]
        checksum = zlib.crc32(np.array(ids, "<u4"))
        stream.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": checksum,
                "ids": ids,
            }
        )
        start += len(ids)
    return stream


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**32 - 1), max_size=60),
    st.integers(1, 12),
    st.sampled_from([0.0, 0.5, 0.9, 1.0]),
    st.data(),
)
def test_pfor_round_trips_any_range(pattern, repeats, percentile, data):
    values = np.array(pattern * repeats, np.uint32)
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    packed, block_offsets = pfor.encode(values, percentile)
    assert (
        pfor.decode(packed, block_offsets, 0, len(values)).tolist() == values.tolist()
    )
    assert (
        pfor.decode(packed, block_offsets, start, stop).tolist()
        == values[start:stop].tolist()
    )


def test_pfor_patches_outlier_without_increasing_bit_width():
    values = np.array([1000, 1001] * 64 + [7] * 128, np.uint32)
    values[5] = 1000 + 0x0203
    packed, block_offsets = pfor.encode(values)
    header = (1000).to_bytes(4, "little") + bytes([1, 1, 2])
    bit_plane = b"\xaa" * 16
    patch = bytes([5, 0x01, 0x01])
    assert packed == header + bit_plane + patch + bytes([7, 0, 0, 0, 0, 0, 0])
    assert block_offsets.tolist() == [0, 26]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILENAME, "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=600)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [
                    *"   \n\n\ta1.,×яé\u00a0\u0085\u2003\x1c中",
                    "'s",
                    "the",
                    "<|endoftext|>",
                ]
            )
        )
    )
)
def test_chunked_encoding_matches_full_text_encoding(name, fragment_lists):
    (encoder, tokenizer), texts = encoders(name), [
        "".join(fragments) for fragments in fragment_lists
    ]
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        [len(token_ids) for token_ids in expected],
    )


def test_token_files_round_trip_edge_cases_in_id_order_and_support_range_reads(
    spark, tmp_path
):
    rows = EDGE_CASE_DOCUMENTS + [(i**3 + 1000, prose(i, 50)) for i in range(60)]
    output_dir = str(tmp_path / "tokens")
    expected = reference_token_stream(rows)
    token_files.write_token_files(
        documents(spark, rows), output_dir, get_tokenizer_path(), shards=5
    )
    assert_same_rows(token_files.read_documents(spark, output_dir), expected)
    assert len(list(tmp_path.glob("tokens/segments/*.parquet"))) == 5

    stream = [token for row in expected for token in row["ids"]]
    for start, stop in (
        (3, 4),
        (len(stream) - 5_000, len(stream) + 9),
        (len(stream), len(stream) + 1),
    ):
        chunks = collect_sorted_tuples(
            token_files.read_range(spark, output_dir, start, stop)
        )
        assert [token for _, ids in chunks for token in ids] == stream[start:stop]


def test_empty_table_round_trips_to_empty_result(spark):
    assert collect_rows(queries.round_trip_tokens(documents(spark, []))) == []


def test_sample_corpus_in_single_shard_with_multiple_segments(
    spark, sample_dir, settings
):
    settings({"spark.sql.shuffle.partitions": 1})
    expected = reference_token_stream(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    for row in expected:
        del row["ids"]
    assert_same_rows(queries.token_stream(spark, sample_dir), expected)


def test_token_stream_is_written_on_cluster_without_output_config(cluster, tmp_path):
    rows = [(2, "the second text"), (1, "the first"), (3, None)]
    documents(cluster, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.token_stream(cluster, str(tmp_path))
    assert collect_sorted_tuples(result_df, "start", "ids_crc32") == [
        (row["start"], row["ids_crc32"]) for row in reference_token_stream(rows)
    ]
