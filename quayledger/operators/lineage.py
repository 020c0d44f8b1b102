"""Checkpointing and caching helpers that avoid recomputation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from quayledger.storage.parquet import repartition_for_write, read_back
from quayledger.storage.workspace import scratch_folder, shared_folder

CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so that the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``rows`` as a Parquet table, which gives the optimizer accurate size statistics.

    Iterative algorithms need this. A checkpoint inherits its plan's size estimate and joins multiply estimates,
    so after a dozen iterations the planner spends minutes on arithmetic with numbers of millions of digits.
    """
    path = scratch_folder(rows.sparkSession)
    repartition_for_write(rows, partition_by).write.partitionBy(*partition_by).parquet(
        path
    )
    return read_back(rows, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def prompt_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as a write finishes, instead of at a later garbage collection."""
    previous_value = spark.conf.get(CLEANUP_SETTING)
    spark.conf.set(CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP_SETTING, previous_value)


def prevent_pushdown(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every filter that references it.

    Predicate pushdown moves filters below projections by substitution, but not below a generator they reference.
    """
    return explode(array(expr))
