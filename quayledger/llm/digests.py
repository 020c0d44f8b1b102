"""Compute SHA-256 digests of texts that are stored in numbered parts because they may be too long for one row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2
from pyspark.sql.pandas.types import to_arrow_schema


def digest_parts(
    df: DataFrame, key_col: str, text_cols: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return the hex digest of each text column and the sum of each count column, grouped by ``key_col``.

    The ``parts`` column holds the number of parts, which are hashed in ``part`` order. Per-part digests cannot be
    combined, so a multipart text is streamed through a single task, one batch at a time. Single-part texts are not
    shuffled. Only the key column may be null.
    """
    single_part_digests = df.where("parts = 1").select(
        key_col,
        *(sha2(name, 256).alias(name) for name in text_cols),
        *(col(name).cast("bigint") for name in count_cols),
    )
    schema = single_part_digests.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, parts in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter(key_col)
        ):
            hashers, totals = {
                name: hashlib.sha256() for name in text_cols
            }, dict.fromkeys(count_cols, 0)
            for part in parts:
                for name in text_cols:
                    hashers[name].update(part[name].encode())
                for name in count_cols:
                    totals[name] += part[name]
            digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist(
                [{key_col: key, **digests, **totals}], arrow_schema
            )

    multipart_df = df.where("parts > 1").select(
        key_col, "part", *text_cols, *count_cols
    )
    return single_part_digests.union(
        multipart_df.repartition(key_col)
        .sortWithinPartitions(key_col, "part")
        .mapInArrow(hash_partition, schema)
    )
