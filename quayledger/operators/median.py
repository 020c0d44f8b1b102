"""Exact medians for groups of any size.

Spark's ``median`` collects all distinct values of a group in one task. This module instead builds a histogram per
group to find the bins that contain the middle ranks. Values outside those bins are clamped to their edges, which
preserves the median and reduces the group to the values inside. This repeats with finer bins until every group
is small enough to sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, least, lit, log2

from quayledger.operators.lineage import materialize
from quayledger.operators.lookup import join_lookup

BINS_PER_DOUBLING = (2**6, 2**20, 2**34, 2**48)
SORTABLE_VALUES = 1_000_000


def grouped_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_sort_values: int = SORTABLE_VALUES,
) -> DataFrame:
    """Return the ``median`` of ``value_col`` and the row count (``rows``) per non-null key. Values must be positive."""
    weighted = df.select(*keys, col(value_col).alias("value"), lit(1).alias("weight"))
    for resolution in BINS_PER_DOUBLING:
        median_bins = materialize(
            _find_median_bins(weighted, keys, floor(log2("value") * resolution))
        )
        clamped = greatest("low", least("high", "value")).alias("value")
        weighted = (
            join_lookup(weighted, median_bins, keys)
            .groupBy(*keys, clamped)
            .agg(F.sum("weight").alias("weight"))
        )
        if median_bins.filter(
            (col("values") > max_sort_values) & (col("low") < col("high"))
        ).isEmpty():
            break
    exact_bounds = _find_median_bins(weighted, keys, col("value"))
    return exact_bounds.select(
        *keys, ((col("low") + col("high")) / 2).alias("median"), "rows"
    )


def _find_median_bins(
    weighted: DataFrame, keys: Sequence[str], bin_expr: Column
) -> DataFrame:
    """Return the minimum, maximum and count of the values in each group's one or two median bins."""
    histogram = weighted.groupBy(*keys, bin_expr.alias("bin")).agg(
        F.sum("weight").alias("weight"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("values"),
    )
    group_window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "through": F.sum("weight").over(group_window.orderBy("bin")),
            "rows": F.sum("weight").over(group_window),
        }
    )
    median_bins = cumulative.filter(
        "2 * through >= rows AND 2 * (through - weight) <= rows"
    )
    return median_bins.groupBy(*keys, "rows").agg(
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("values").alias("values"),
    )
