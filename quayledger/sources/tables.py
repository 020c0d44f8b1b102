"""Readers for landed tables at ``<data_dir>/<name>.parquet``, either a single file or a directory of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayledger.sources.schemas import SCHEMAS
from quayledger.storage import files

# Process a backlog in micro-batches of this many files, so that an interruption loses little work.
FILES_PER_BATCH = 1_000


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the table as a stream, processing each file that arrives in its directory once."""
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The streaming file source requires a directory or a glob, so match a single file with a glob.
        path = files.join(data_dir, f"{{{name}.parquet}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
