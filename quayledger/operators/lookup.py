"""Join large DataFrames to lookup tables when the join keys may be skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from quayledger.operators.lineage import materialize

BROADCAST_SETTING = "spark.quayledger.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
NUM_SALTS = 16


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, using a broadcast join if the lookup is small and a salted join otherwise.

    The lookup is materialized and measured first. Adaptive query execution (AQE) would find the same size, but
    only after starting to shuffle ``rows``, which is the main cost when ``rows`` is a fact table.
    """
    return join_by_size(rows, materialize(lookup), on, how, salts)


def join_by_size(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Join like ``join_lookup`` without materializing, for a lookup that is cheaper to recompute than to store."""
    if fits_broadcast(lookup):
        return broadcast_join(rows, lookup, on, how)
    return salted_join(rows, lookup, on, how, salts)


def broadcast_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a broadcast ``lookup``, which should already have passed ``fits_broadcast``."""
    return rows.join(broadcast(lookup), list(on), how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Perform an inner or left join that distributes each join key of ``rows`` across ``salts`` tasks.

    Salting also forces a new shuffle on both sides, which AQE needs in order to split a partition that is
    still skewed; it cannot do that when one side comes directly from an aggregation.
    Spark's size estimate ignores the lookup's replication, so a merge hint prevents it from being broadcast.
    The salt depends on all columns of ``rows``, so drop unneeded columns first.
    """
    salted = _add_salt(rows, salts) if salts > 1 else rows.withColumn("_salt", lit(0))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    return salted.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within ``spark.quayledger.maxBroadcastBytes``."""
    max_bytes = int(
        rows.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = sum((_estimate_field_bytes(field) for field in rows.schema), lit(16))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def _add_salt(rows: DataFrame, salts: int) -> DataFrame:
    """Assign ``_salt`` round-robin, which distributes even identical rows from a single input split.

    Each partition is first sorted by row hash, so a retried task assigns the same salts regardless of input
    order. Streaming DataFrames cannot be sorted and are salted by row hash alone.
    """
    hash_inputs = (
        to_json(field.name) if "map<" in field.dataType.simpleString() else field.name
        for field in rows.schema
    )
    hashed = rows.withColumn("_salt", xxhash64(*hash_inputs))
    if not rows.isStreaming:
        round_robin_index = monotonically_increasing_id() + spark_partition_id()
        hashed = hashed.sortWithinPartitions("_salt").withColumn(
            "_salt", round_robin_index
        )
    return hashed.withColumn("_salt", pmod("_salt", lit(salts)).cast("int"))


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return coalesce(octet_length(field.name), lit(0)) + 16
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return coalesce(octet_length(to_json(field.name)), lit(0)) * 4 + 16
    return lit(8)
