"""Datasets for the dashboard's charts of annual trade with the world, in thousands of dollars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    count,
    explode_outer,
    format_string,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from quayledger.functions import codes
from quayledger.functions.aggregates import sum_where
from quayledger.operators.frames import apply_optional_filters
from quayledger.serving.slices import Code, annual_slice
from quayledger.sources.schemas import (
    ALL_PRODUCTS,
    FLOWS,
    VALUE_INDICATORS,
    WORLD,
    require_one_of,
)
from quayledger.warehouse.raw import RawSource

SHARE_THRESHOLD = 1.3
PRODUCT_CLASSES = ("HS", "SoP", "Broad")
OTHERS = "Others"
TRADE_TYPES = {"import": "Import Value", "export": "Export Value"}
THOUSANDS_PER_TRILLION = 1e9


def world_trade(
    source: RawSource,
    year: Code = None,
    flow: str | None = None,
    product_class: str | None = None,
) -> DataFrame:
    """Return import and export values per product group, excluding 'Total' to avoid double counting."""
    flows = [require_one_of(flow, FLOWS, "flow")] if flow else FLOWS
    trade_df = annual_slice(source, "trade", WORLD, year).filter(
        col("indicator").isin([VALUE_INDICATORS[flow_name] for flow_name in flows])
    )
    labelled_df = trade_df.select(
        "reporter",
        col("time_period").alias("year"),
        codes.flow_of_indicator("indicator").alias("flow"),
        codes.product_class("productcode").alias("product_class"),
        codes.product_label("productcode").alias("product"),
        "obs_value",
    ).filter(col("product") != ALL_PRODUCTS)
    return apply_optional_filters(
        labelled_df,
        product_class=product_class
        and require_one_of(product_class, PRODUCT_CLASSES, "class"),
    )


def shares_with_others(
    trade_df: DataFrame, threshold: float = SHARE_THRESHOLD
) -> DataFrame:
    """Compute each ``world_trade`` row's percentage of its class, summing rows below ``threshold`` into 'Others'."""
    group_cols = ["reporter", "year", "flow", "product_class"]
    window = Window.partitionBy(group_cols)
    value = col("obs_value")
    share = try_divide(value, "total_value") * 100
    valid_df = (
        trade_df.filter(value.isNotNull())
        .withColumn("total_value", F.sum(value).over(window))
        .filter("total_value != 0")
    )
    # Rows below the threshold share a null key and are summed. The rest keep their value, with duplicates preserved.
    bar_key = when(share >= threshold, struct("product", value)).alias("shown")
    grouped_df = valid_df.groupBy(*group_cols, "total_value", bar_key).agg(
        F.sum(value).alias("sum"), count("*").alias("rows")
    )
    others = struct(lit(OTHERS).alias("product"), col("sum").alias("obs_value"))
    bars = when(isnull("shown"), array(others)).otherwise(
        array_repeat("shown", col("rows").cast("int"))
    )
    return grouped_df.select("*", inline(bars)).select(
        *group_cols, "product", value, share.alias("share_pct"), "total_value"
    )


def compare_flows(shares: DataFrame) -> DataFrame:
    """Pair the import and export rows of each product in long format, filling a missing flow with 0.

    The threshold bounds the number of shares, so the collected arrays per product stay small and no join is needed.
    """
    key_cols = ["reporter", "year", "product"]
    value_cols = list(TRADE_TYPES.values())
    agg_exprs = [
        collect_list(when(col("flow") == flow, col("obs_value")))
        for flow in TRADE_TYPES
    ]
    pairs = shares.groupBy(key_cols).agg(*agg_exprs).toDF(*key_cols, *value_cols)
    for column in value_cols:
        pairs = pairs.withColumn(column, explode_outer(column))
    return pairs.fillna(0.0, value_cols).unpivot(
        key_cols, value_cols, "trade_type", "trade_value"
    )


def headline_totals(trade_df: DataFrame) -> DataFrame:
    """Return import and export totals per reporter and year, as numbers and as labels like '$2.41T'."""
    totals = trade_df.groupBy("reporter", "year").agg(
        *(
            sum_where(col("flow") == flow, "obs_value").alias(f"{flow}_total")
            for flow in FLOWS
        )
    )
    return totals.withColumns(
        {f"{flow}_label": _format_trillions(f"{flow}_total") for flow in FLOWS}
    )


def _format_trillions(column: str) -> Column:
    return format_string("$%.2fT", F.round(col(column) / THOUSANDS_PER_TRILLION, 2))
