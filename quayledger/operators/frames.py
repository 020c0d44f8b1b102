"""Common DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_literals(values: Iterable[object]) -> Column:
    """Return a generator expression that emits one row per value in a short list of literals."""
    return explode(lit(list(values)))


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    missing = sorted(set(required) - set(available))
    if missing:
        raise ValueError(f"{source_name} lacks the column(s) {', '.join(missing)}")


def apply_optional_filters(rows: DataFrame, **filters: object) -> DataFrame:
    """Apply equality filters, skipping falsy values such as None, the empty string and zero.

    Values are passed as literals and are never interpolated into SQL strings.
    """
    for column, value in filters.items():
        if value:
            rows = rows.filter(col(column) == lit(value))
    return rows


def deduplicate_by_rank(
    rows: DataFrame, keys: Sequence[str], rank_columns: Sequence[str]
) -> DataFrame:
    """Keep the highest-ranked row per key, comparing ``rank_columns`` in order with nulls lowest.

    This uses an aggregation rather than a window, so each task reduces its share of a hot key to one row before
    the shuffle. It is also associative and idempotent, which lets merges be replayed in any order.
    """
    top_ranked = rows.groupBy(*keys).agg(F.max(struct(*rank_columns)).alias("winner"))
    return top_ranked.select(*keys, "winner.*")


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer splits than the cluster has cores, ahead of expensive per-row work.

    Response bodies compress so well that a single split can take minutes to parse. Large inputs have
    enough splits already and are not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() >= parallelism:
        return rows
    return rows.repartition(parallelism)
