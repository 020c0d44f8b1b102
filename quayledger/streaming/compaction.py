"""Compact the small files from the streaming ingest into a few large files per flow, level and year."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    floor,
    greatest,
    lit,
    md5,
    pmod,
    struct,
    when,
    xxhash64,
)

from quayledger.functions.parsing import number
from quayledger.operators.lineage import materialize
from quayledger.operators.lookup import join_by_size
from quayledger.sources.monthly_json import with_common_columns
from quayledger.storage import files
from quayledger.storage.versioned import VersionedTable
from quayledger.streaming.responses import read_streamed_monthly
from quayledger.streaming.runner import last_finished_batch
from quayledger.warehouse.raw import MONTHLY, LandedTables

GROUP_KEYS = ["flow", "geo_level", "year"]
ROWS_PER_FILE = 8_000_000


def open_compacted_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(
        spark,
        files.join(output_dir, "compact_monthly_trade"),
        ["folder"],
        keep_order=True,
    )


@dataclass(frozen=True, kw_only=True)
class CompactedTables(LandedTables):
    """Warehouse load source that reads monthly rows from ``compact_dir`` and the rest from the landed tables."""

    compact_dir: str

    def raw(self, name: str) -> DataFrame:
        if name not in MONTHLY:
            return super().raw(name)
        table = MONTHLY[name]
        df = open_compacted_table(self.spark, self.compact_dir).read()
        return df.filter(
            col("folder").startswith(f"{table.flow}-{table.level}-")
        ).select(*table.columns)


def compact(
    spark: SparkSession,
    streamed_dir: str,
    output_dir: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Compact the micro-batches committed since the last run. Partitions without new rows are not rewritten.

    The row count of the new files is validated before they are committed together with the last batch ID. A run that
    fails earlier leaves the table unchanged, so no rows are lost or duplicated. Safe to run while the stream is active.
    """
    table = open_compacted_table(spark, output_dir)
    last_committed_id = last_finished_batch(spark, streamed_dir)
    last_compacted_id = max(map(int, table.version().labels), default=-1)
    if table.exists() and last_committed_id <= last_compacted_id:
        return
    new_df = read_streamed_monthly(spark, streamed_dir).filter(
        col("batch_id").between(last_compacted_id + 1, last_committed_id)
    )
    df = new_df.drop("batch_id").withColumn(
        "folder", concat_ws("-", *map(_path_safe_value, GROUP_KEYS))
    )
    affected_partitions = {
        f"folder={row.folder}" for row in df.select("folder").distinct().collect()
    }
    if table.exists():
        df = df.unionByName(table.read(folders=affected_partitions))

    counts_df = materialize(df.groupBy("folder").agg(count("*").alias("_rows")))
    salt = pmod(
        xxhash64("pull_id", "row_no"),
        greatest(floor(col("_rows") / rows_per_file), lit(1)),
    )
    repartitioned_df = (
        join_by_size(df, counts_df, ["folder"])
        .repartition("folder", salt)
        .select(*df.columns)
    )
    table.replace_folders(
        repartitioned_df,
        affected_partitions,
        str(last_committed_id),
        expected_rows=counts_df.agg(F.sum("_rows")).first()[0] or 0,
    )


def compaction_report(
    spark: SparkSession, streamed_dir: str, output_dir: str
) -> DataFrame:
    """Report rows, pulls, total value and file counts before and after compaction per flow, level and year."""
    file_path = col("_metadata.file_path").alias("file")
    file_size = col("_metadata.file_size").alias("bytes")
    streamed_df = read_streamed_monthly(spark, streamed_dir)
    compacted_df = open_compacted_table(spark, output_dir).read()
    if not compacted_df.inputFiles():
        file_path = lit("").alias("file")
        file_size = lit(0).alias("bytes")
    group_key = struct(*GROUP_KEYS).alias("group")
    files_before_df = streamed_df.groupBy(group_key).agg(
        count_distinct(file_path).alias("files_before")
    )
    grouped_files_after = (
        compacted_df.select(group_key, file_path, file_size).distinct().groupBy("group")
    )
    totals_df = (
        with_common_columns(compacted_df)
        .groupBy(group_key)
        .agg(
            count("*").alias("row_count"),
            count_distinct("pull_id").alias("pulls"),
            F.sum(number("value_mo")).alias("value_sum"),
        )
    )
    report_df = totals_df.join(files_before_df, "group").join(
        grouped_files_after.agg(
            count("*").alias("files_after"), F.sum("bytes").alias("bytes_after")
        ),
        "group",
    )
    return report_df.select("group.*", *report_df.columns[1:])


def _path_safe_value(column: str) -> Column:
    """Keep short lowercase alphanumeric values. Hash others, such as a malformed year, with a prefix to avoid collisions."""
    digest = concat(lit("_"), coalesce(md5(column), lit("none")))
    return when(col(column).rlike(r"\A[a-z0-9]{1,20}\z"), col(column)).otherwise(digest)
