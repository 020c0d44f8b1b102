"""Small test corpora. All text in this package is synthetic, including names, addresses and numbers."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
COLLIDING_COLUMNS = """
    key score size count fingerprint signatures digest members doc words epochs target shard owner spans row
    start end kind position path node _salt _range
""".split()


def prose(seed: int, words: int, vocabulary: int = 3_000) -> str:
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(("the", "of", "and"))
            if rng.random() < 0.3
            else f"w{rng.randrange(vocabulary)}"
        )
        for _ in range(words)
    )


EDGE_CASE_DOCUMENTS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, "One"),
    (
        905,
        "ÉTÉ Été\u00a0été \U0001f600x\x00y\x1cz  中文 it's   <|endoftext|>  \n\n end ",
    ),
    (906, prose(906, 40_000)),
    (907, "x" * 70_000),
    (908, prose(908, 30)),
    (908, prose(908, 30)),
    (909, prose(909, 30)),
    (909, prose(910, 30)),
    (None, prose(911, 30)),
    (-(2**62), prose(912, 30)),
    (2**62 + 1, prose(913, 30)),
]


def make_df(spark: SparkSession, rows: Iterable[tuple], **types: str) -> DataFrame:
    """Create a DataFrame with the given column names and Arrow types, plus extra columns to expose name collisions."""
    schema = pa.schema(
        {name: pa.type_for_alias(type_alias) for name, type_alias in types.items()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(types, row, strict=False)) for row in rows], schema
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit("extra") for name in COLLIDING_COLUMNS if name not in types}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, doc_id="int64", text="string", source="string")


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_component_ids(ids: list[int | None], has_edge) -> list[int | None]:
    """Return the minimum ID in each row's connected component. ``has_edge`` is a predicate on two row indices."""
    labels = list(range(len(ids)))
    for left in range(len(ids)):
        for right in range(left):
            if labels[left] != labels[right] and has_edge(left, right):
                labels = [
                    labels[right] if label == labels[left] else label
                    for label in labels
                ]
    min_ids = {}
    for label, doc_id in zip(labels, ids, strict=True):
        if doc_id is not None:
            min_ids[label] = min(doc_id, min_ids.get(label, doc_id))
    return [min_ids.get(label) for label in labels]
