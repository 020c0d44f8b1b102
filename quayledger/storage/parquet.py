"""Parquet file layout and write helpers for full and dynamic partition overwrites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring

from quayledger.storage import files


def repartition_for_write(
    rows: DataFrame, partition_by: Sequence[str] = (), cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance rows before writing to avoid small files and skew from hot keys.

    Adaptive query execution coalesces small partitions and splits large ones. With ``cluster_by`` (string columns),
    rows are colocated by the leading columns and a prefix of the last one, then sorted, so that Parquet statistics
    enable data skipping. Range partitioning would do the same, but reads the input twice to find the bounds.
    """
    if cluster_by:
        *leading_keys, last_key = keys = [*partition_by, *cluster_by]
        rebalanced_df = rows.withColumn("_start", substring(last_key, 1, 2)).hint(
            "rebalance", *leading_keys, "_start"
        )
        return rebalanced_df.drop("_start").sortWithinPartitions(*keys)
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def write_dataset(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the whole dataset at ``path`` and return a DataFrame that reads the new files."""
    _overwrite(rows, path, partition_by, "static")
    return read_back(rows, path)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows``."""
    _overwrite(rows, path, partition_by, "dynamic")


def read_back(written_df: DataFrame, path: str) -> DataFrame:
    """Read the dataset at ``path`` with the schema of ``written_df``, so that codes keep their leading zeros."""
    return (
        written_df.sparkSession.read.schema(written_df.schema)
        .parquet(path)
        .selectExpr(*written_df.columns)
    )


def _overwrite(
    rows: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> None:
    files.claim_output_dir(rows.sparkSession, path)
    writer = (
        repartition_for_write(rows, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode)
    )
    writer.partitionBy(*partition_by).parquet(path)
