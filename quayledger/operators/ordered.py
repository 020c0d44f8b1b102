"""Operators on ordered rows: run numbering (gaps and islands), step functions and forward fill."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lit, max_by, substring, when

from quayledger.operators.lineage import materialize


def run_number(continues_run: Column, window: WindowSpec) -> Column:
    """Number the consecutive runs in ``window``. A new run starts wherever ``continues_run`` is false or null."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(when(continues_run, 0).otherwise(1)).over(cumulative_window)


def step_function(position: Column, steps: Iterable[tuple[object, float]]) -> Column:
    """Return the level in effect at ``position`` for ascending ``(start, level)`` steps, or 0 before the first."""
    candidate_levels = [
        when(position >= lit(start), float(level)) for start, level in steps
    ]
    return coalesce(*reversed(candidate_levels), lit(0.0))


def with_preceding_value(
    df: DataFrame, key_col: str, value_col: str, output_col: str, prefix_len: int = 3
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value_col`` among rows with a smaller string ``key_col``.

    An unpartitioned window would run in a single task, so keys are partitioned into blocks by their first
    ``prefix_len`` characters. Only one summary row per block (1,000 for three digits) is sorted globally.
    """
    with_blocks = materialize(
        df.withColumn("_block", substring(key_col, 1, prefix_len))
    )
    preceding_blocks = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = (
        with_blocks.groupBy("_block")
        .agg(
            max_by(value_col, when(col(value_col).isNotNull(), col(key_col))).alias(
                "_last"
            )
        )
        .select(
            "_block",
            last("_last", ignorenulls=True).over(preceding_blocks).alias("_inherited"),
        )
    )
    preceding_keys = (
        Window.partitionBy("_block")
        .orderBy(key_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding = coalesce(
        last(value_col, ignorenulls=True).over(preceding_keys), "_inherited"
    )
    return (
        with_blocks.join(carryover, "_block", "left")
        .withColumn(output_col, preceding)
        .drop("_block", "_inherited")
    )
