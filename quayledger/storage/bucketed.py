"""Hash-bucketed tables in which a small upsert rewrites only a small part of a large period."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    pmod,
    str_to_map,
    substring_index,
    xxhash64,
)

from quayledger.operators.lineage import cached
from quayledger.storage.versioned import VersionedTable

BUCKET_SPLIT_THRESHOLD = 4_096


@dataclass(frozen=True)
class BucketedTable:
    """A versioned table partitioned as ``bucket=<period>_<num_buckets>_<bucket_id>`` by a hash of ``keys``.

    A period is a date or a number. Its bucket count doubles whenever its row count quadruples, so both the
    number and the size of its buckets scale with the square root of its row count.
    """

    spark: SparkSession
    root: str
    period: str
    keys: Sequence[str]

    @property
    def versions(self) -> VersionedTable:
        return VersionedTable(self.spark, self.root, ["bucket"])

    def exists(self) -> bool:
        return self.versions.exists()

    def read(
        self, version: int | None = None, periods: Collection | None = None
    ) -> DataFrame:
        return self.versions.read(
            version, None if periods is None else self._folders(periods)
        ).drop("bucket")

    def replace(self, df: DataFrame) -> None:
        with cached(df):
            self.versions.replace(self._placed(df, self._sizes(df)))

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> list[str]:
        """Upsert by rewriting the affected buckets as ``merge_fn(existing_df, updates_df)``; return their periods.

        ``updates_df`` must have one row per key, and ``merge_fn`` must preserve every key.
        """
        with cached(updates_df):
            row_counts = self._sizes(updates_df)
            if partitions := self._folders(row_counts):
                row_counts += self._sizes(self._periods_by_folder(partitions))
                affected_buckets = (
                    self._placed(updates_df, row_counts)
                    .select("bucket")
                    .distinct()
                    .collect()
                )
                target_prefixes = {
                    f"bucket={period}_{_num_buckets(count)}"
                    for period, count in row_counts.items()
                }
                partitions_to_rebucket = {
                    path
                    for path in partitions
                    if path.rpartition("_")[0] not in target_prefixes
                }
                partitions_to_replace = partitions_to_rebucket | (
                    partitions & {f"bucket={row.bucket}" for row in affected_buckets}
                )
                merged_df = merge_fn(
                    self.versions.read(folders=partitions_to_replace).drop("bucket"),
                    updates_df,
                )
                self.versions.replace_folders(
                    self._placed(merged_df, row_counts), partitions_to_replace
                )
            elif row_counts or not self.exists():
                self.versions.replace_folders(self._placed(updates_df, row_counts), ())
        return list(row_counts)

    def _folders(self, periods: Collection) -> set[str]:
        period_prefixes = {f"bucket={period}" for period in periods}
        return {
            path
            for path in self.versions.version().folders
            if path.partition("_")[0] in period_prefixes
        }

    def _periods_by_folder(self, partitions: Collection[str]) -> DataFrame:
        """Derive each row's period from its partition path, so that counting rows reads only file footers."""
        return self.versions.read(folders=partitions).select(
            substring_index("bucket", "_", 1).alias(self.period)
        )

    def _sizes(self, df: DataFrame) -> Counter[str]:
        return Counter(
            dict(df.groupBy(col(self.period).cast("string")).count().collect())
        )

    def _placed(self, df: DataFrame, row_counts: Mapping[str, int]) -> DataFrame:
        period = col(self.period).cast("string")
        bucket_counts = str_to_map(
            lit(
                ",".join(
                    f"{name}:{_num_buckets(count)}"
                    for name, count in row_counts.items()
                )
            )
        )
        num_buckets = bucket_counts[period].cast("int")
        return df.withColumn(
            "bucket",
            concat_ws(
                "_", period, num_buckets, pmod(xxhash64(*self.keys), num_buckets)
            ),
        )


def _num_buckets(row_count: int) -> int:
    return 2 ** (((row_count // BUCKET_SPLIT_THRESHOLD).bit_length() + 1) // 2)
