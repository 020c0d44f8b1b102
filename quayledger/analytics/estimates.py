"""Single-pass approximate aggregations with bounded state per group, for queries that don't need exact results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    shiftleft,
)

ALL = "ALL"
# 2**13 registers give a standard error of about 1.1%.
SKETCH_PRECISION = 13
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def estimate_distinct_routes(port_detail: DataFrame) -> DataFrame:
    """Estimate distinct (port, commodity) pairs per flow and country with HyperLogLog, by year and for all years.

    The yearly sketches are merged for 'ALL', so the rows are scanned and hashed only once.
    """
    route_key = shiftleft(col("port").cast("long"), 32) + col("commodity")
    yearly = port_detail.groupBy("flow", "cty_code", "year").agg(
        count("*").alias("rows"),
        hll_sketch_agg(route_key, SKETCH_PRECISION).alias("sketch"),
    )
    periods = yearly.withColumn(
        "period", explode(array(format_string("%04d", "year"), lit(ALL)))
    )
    return periods.groupBy("flow", "cty_code", "period").agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("routes"),
    )


def estimate_value_quantiles(trade: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and approximate quantiles of row values per flow, chapter and year."""
    summaries = trade.groupBy("flow", "chapter", "year").agg(
        count("*").alias("row_count"),
        F.min("value_mo").alias("min_value"),
        F.max("value_mo").alias("max_value"),
        percentile_approx(
            "value_mo", list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_cols = {
        name: col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return summaries.withColumns(quantile_cols).drop("quantiles")


def find_frequent_lanes(port_detail: DataFrame, min_share: float) -> DataFrame:
    """Return the (country, port) pairs that account for at least ``min_share`` of all rows.

    Countries and ports have low cardinality, so each task's partial aggregate is as small as a
    frequent-items sketch would be, and the counts are exact.
    """
    lane_counts = port_detail.groupBy("cty_code", "port").agg(
        count("*").alias("estimated_rows")
    )
    with_total = lane_counts.withColumn(
        "total_rows", lane_counts.agg(F.sum("estimated_rows")).scalar()
    )
    return with_total.filter(col("estimated_rows") / col("total_rows") >= min_share)
