"""Corpus table reader and Parquet write options for tables with large packed binary values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayledger.sources.tables import table_path

# Small row groups keep read batches small, and packed bytes do not benefit from further encoding or compression.
PACKED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "10",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``conversations``, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table_name))
