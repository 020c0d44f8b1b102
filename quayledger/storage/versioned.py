"""Versioned Parquet tables that stay readable during overwrites and merges.

Spark's overwrite mode deletes the old files first and cannot write to a folder that it is reading. Here every
write goes to a new folder and is committed by a small manifest that maps each partition to its folder. A job
that fails before the manifest is created leaves the table unchanged.

    <root>/data/write_id=<id>/year=2024/part-*.parquet
    <root>/versions/0000000007.json
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quayledger.operators.lineage import cached
from quayledger.storage import files
from quayledger.storage.parquet import repartition_for_write, read_back


@dataclass(frozen=True)
class Version:
    """Manifest of the table snapshot created by one ``write``.

    ``folders`` maps each partition to the write that contains it. ``labels`` lists the labels of the writes
    since the table was last replaced.
    """

    number: int = 0
    write: str = ""
    schema: dict = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)
    labels: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class VersionedTable:
    """A table that supports concurrent readers and a single writer. It never deletes files.

    With ``keep_order``, rows are written without being repartitioned or sorted first.
    """

    spark: SparkSession
    root: str
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    keep_order: bool = False

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default. Version 0 represents a table with no commits."""
        number = self._latest_number() if number is None else number
        return (
            Version(**files.read_json(self.spark, self._version_path(number)))
            if number
            else Version()
        )

    def exists(self) -> bool:
        return self._has_version(1)

    def read(
        self, version: int | None = None, folders: Collection[str] | None = None
    ) -> DataFrame:
        """Read the latest or given version, optionally limited to ``folders``. Later writes do not affect the result."""
        snapshot = self.version(version)
        if not snapshot.number:
            raise FileNotFoundError(f"No table has been written to {self.root}")
        schema = StructType.fromJson(snapshot.schema)
        partitions = (
            snapshot.folders.keys()
            if folders is None
            else snapshot.folders.keys() & folders
        )
        if not partitions:
            return self.spark.createDataFrame([], schema).limit(0)
        data_dir = files.join(self.root, "data")
        paths = [
            files.join(data_dir, snapshot.folders[partition], partition)
            for partition in partitions
        ]
        snapshot_df = (
            self.spark.read.schema(schema).option("basePath", data_dir).parquet(*paths)
        )
        return snapshot_df.selectExpr(*schema.names)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the whole table with ``df``."""
        self._commit(df, Version(self._latest_number()), label)

    def replace_folders(
        self,
        df: DataFrame,
        folders: Collection[str],
        label: str | None = None,
        expected_rows: int | None = None,
    ) -> None:
        """Replace ``folders`` with ``df``. Fail without committing if the row count differs from ``expected_rows``."""
        current = self.version()
        retained_folders = {
            partition: write_id
            for partition, write_id in current.folders.items()
            if partition not in folders
        }
        self._commit(
            df, replace(current, folders=retained_folders), label, expected_rows
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str | None = None,
    ) -> list:
        """Rewrite the affected partitions as ``merge_fn(existing_df, updates_df)`` and return their partition values.

        ``updates_df`` must have the table's columns and one row per key, as it is written directly if the table is
        empty. A merge whose ``label`` is already committed is skipped, which makes additive merges idempotent.
        """
        current = self.version()
        if label in current.labels:
            return []
        partition_col = self.partition_by[0]
        with cached(updates_df):
            partition_values = [
                row[0] for row in updates_df.select(partition_col).distinct().collect()
            ]
            if not current.folders:
                self._commit(updates_df, current, label)
            elif partition_values:
                is_affected = col(partition_col).isin(partition_values) | (
                    col(partition_col).isNull() & lit(None in partition_values)
                )
                existing_df = self.read(current.number).filter(is_affected)
                self._commit(merge_fn(existing_df, updates_df), current, label)
        return partition_values

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates_df`` into the table, matching on ``keys`` with null-safe equality."""

        def apply_updates(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return existing_df.join(
                new_df,
                [existing_df[key].eqNullSafe(new_df[key]) for key in keys],
                "left_anti",
            ).unionByName(new_df)

        self.merge(updates_df, apply_updates)

    def superseded_folders(self, keep_versions: int = 2) -> list[str]:
        """List folders that none of the latest versions references, for a retention job that runs between writes."""
        latest = self._latest_number()
        retained_versions = [
            self.version(number)
            for number in range(latest, max(latest - keep_versions, 0), -1)
        ]
        referenced = {
            (write_id, partition)
            for version in retained_versions
            for partition, write_id in version.folders.items()
        }
        data_dir = files.join(self.root, "data")
        return [
            files.join(data_dir, write_id, partition)
            for write_id in files.list_names(self.spark, data_dir)
            for partition in self._partitions(files.join(data_dir, write_id))
            if (write_id, partition) not in referenced
        ]

    def _commit(
        self,
        df: DataFrame,
        base: Version,
        label: str | None,
        expected_rows: int | None = None,
    ) -> None:
        write_id = f"write_id={uuid.uuid4()}"
        folder = files.join(self.root, "data", write_id)
        output_df = (
            df
            if self.keep_order
            else repartition_for_write(df, self.partition_by, self.cluster_by)
        )
        output_df.write.partitionBy(*self.partition_by).parquet(folder)
        if (
            expected_rows is not None
            and (actual_rows := read_back(df, folder).count()) != expected_rows
        ):
            raise RuntimeError(
                f"{folder} has {actual_rows} rows instead of {expected_rows} and was not published"
            )
        version = Version(
            number=base.number + 1,
            write=write_id,
            schema=base.schema or df.schema.toNullable().jsonValue(),
            folders=base.folders | dict.fromkeys(self._partitions(folder), write_id),
            labels=[*base.labels, label] if label else base.labels,
        )
        files.create_json(
            self.spark, self._version_path(version.number), asdict(version)
        )

    def _partitions(self, folder: str) -> list[str]:
        return files.list_names(self.spark, folder) if self.partition_by else [""]

    def _latest_number(self) -> int:
        """Binary search the contiguous version numbers, to avoid listing every manifest of a long-running stream."""
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not self._has_version(number),
        )

    def _has_version(self, number: int) -> bool:
        return files.exists(self.spark, self._version_path(number))

    def _version_path(self, number: int) -> str:
        return files.join(self.root, "versions", f"{number:010d}.json")
