"""Skew-resistant joins, range partitioning and prefix sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)

from quayledger.operators.lineage import materialize_as_parquet
from quayledger.operators.lookup import fits_broadcast

MAX_HOT_GROUPS = 1_000
ROWS_PER_SALT = 100
IDS_PER_RANGE = 64


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_key(docs: DataFrame) -> Column:
    """Build a key that distinguishes documents with null or duplicate ids. Only exact duplicates share a key."""
    return struct(docs["doc_id"], xxhash64(docs["text"]).alias("text_hash"))


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) documents whose ``row_key`` is in the materialized ``key`` column.

    The keys are broadcast if they are small enough, to avoid shuffling the texts.
    """
    keys = keys.select("key")
    return docs.join(
        keys.hint("broadcast" if fits_broadcast(keys) else "merge"),
        row_key(docs) == keys["key"],
        how,
    )


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``groups``, a materialized table with one row per key and a ``members`` count.

    Hot keys are salted with a hash of ``salt_by``, and the number of salts scales with group size. Only hot keys
    are replicated, so ``groups`` may be as large as ``df``. Any other group holds under 0.1% of the rows and is
    left to adaptive query execution.
    """
    required_salts = least(
        ceil(col("members") / ROWS_PER_SALT), lit(4 * shuffle_partitions(df))
    )
    largest_groups = (
        groups.filter(col("members") > ROWS_PER_SALT)
        .orderBy(desc("members"), *join_keys)
        .limit(MAX_HOT_GROUPS)
    )
    hot_keys = broadcast(
        largest_groups.select(*join_keys, required_salts.alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1))
    salted = df.join(hot_keys, list(join_keys), "left").withColumn(
        "_salt", pmod(xxhash64(salt_by), num_salts)
    )
    replicated = groups.join(hot_keys, list(join_keys), "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt", "_salts"
    )


def compute_id_boundaries(docs: DataFrame, num_ranges: int) -> list[int]:
    """Sample ids that split the documents into up to ``num_ranges`` similarly sized ranges. Reads only ``doc_id``."""
    ids = docs.select("doc_id").dropna()
    sample_interval = max(ids.count() // (num_ranges * IDS_PER_RANGE), 1)
    sampled_ids = ids.filter(
        pmod(xxhash64("doc_id"), lit(sample_interval)) == 0
    ).distinct()
    sorted_ids = sorted(sampled_ids.toArrow()["doc_id"].to_pylist())
    return sorted(
        {
            sorted_ids[len(sorted_ids) * i // num_ranges]
            for i in range(1, num_ranges)
            if sorted_ids
        }
    )


def range_number(doc_id: Column, boundaries: Sequence[int]) -> Column:
    """Count the sorted ``boundaries`` below ``doc_id`` using binary search. Returns 0 for a null id."""
    if not boundaries:
        return lit(0)
    boundary_array = split(lit(",".join(map(str, boundaries))), ",").cast(
        "array<bigint>"
    )
    steps = lit([2**power for power in reversed(range(len(boundaries).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(boundary_array, acc + step - 1) < doc_id, acc + step
        ).otherwise(acc),
    )


def with_exclusive_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<name>_before`` for each value column: its sum over the group's preceding rows. Keys must not be null.

    Rows are range-partitioned, so a large group spans many ranges. Each range computes local prefix sums and adds
    the totals of the preceding ranges, so a window only covers a single range or one row per range. The ranges are
    materialized first because their boundaries are sampled and would change on recomputation.
    """
    partitioned = materialize_as_parquet(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )

    def sum_preceding(
        value_col: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value_col).over(window), lit(0))

    range_keys = [*group_cols, "_range"]
    range_totals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    range_offsets = range_totals.select(
        *range_keys,
        *(
            sum_preceding(name, group_cols, ["_range"]).alias(f"{name}_before")
            for name in value_cols
        ),
    )
    prefix_sums = {
        f"{name}_before": col(f"{name}_before")
        + sum_preceding(name, range_keys, order_cols)
        for name in value_cols
    }
    return (
        partitioned.join(range_offsets, range_keys)
        .withColumns(prefix_sums)
        .drop("_range")
    )
