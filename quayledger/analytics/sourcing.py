"""Commodity sourcing analyses. Window partitions hold one aggregated row per supplier country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    desc,
    least,
    min_by,
    row_number,
    sort_array,
    struct,
    try_divide,
)

from quayledger.functions.aggregates import sum_where
from quayledger.operators.frames import explode_literals
from quayledger.operators.lineage import materialize


def compute_supplier_concentration(imports: DataFrame) -> DataFrame:
    """Compute supplier count, Herfindahl index (1 for a sole supplier) and top shares per commodity and year."""
    supplier_totals = imports.groupBy("commodity", "year", "cty_code").agg(
        F.sum("value_mo").alias("value")
    )
    rank_window = Window.partitionBy("commodity", "year").orderBy(
        desc("value"), "cty_code"
    )
    rank, total = col("place"), F.sum("value")
    return (
        supplier_totals.withColumn("place", row_number().over(rank_window))
        .groupBy("commodity", "year")
        .agg(
            total.alias("total_value"),
            count("*").alias("suppliers"),
            try_divide(F.sum(col("value") ** 2), total**2).alias("hhi"),
            min_by("cty_code", rank).alias("top_cty_code"),
            (F.max("value") / total).alias("top_share"),
            (sum_where(rank <= 3, "value") / total).alias("top3_share"),
        )
    )


def compute_trade_diversion(
    imports: DataFrame, country: str, year: int, first_month: int
) -> DataFrame:
    """Compare market shares from ``first_month`` to December of ``year`` with the same period of the prior year.

    Includes only commodities that ``country`` supplied in the first period and that were still imported in the second.
    ``expected_after`` is what a supplier would have sold at its prior-year share.
    """
    is_prior_year = col("year") == year - 1
    supplier_totals = (
        imports.filter(col("year").isin(year - 1, year) & (col("month") >= first_month))
        .groupBy("commodity", "cty_code")
        .agg(
            sum_where(is_prior_year, "value_mo").alias("value_before"),
            sum_where(~is_prior_year, "value_mo").alias("value_after"),
            bool_or(is_prior_year & (col("cty_name") == country)).alias("was_target"),
        )
    )
    commodity_window = Window.partitionBy("commodity")
    affected = supplier_totals.withColumns(
        {
            "market_before": F.sum("value_before").over(commodity_window),
            "market_after": F.sum("value_after").over(commodity_window),
            "affected": bool_or("was_target").over(commodity_window),
        }
    ).filter("affected AND market_after > 0")
    share_before = col("value_before") / col("market_before")
    return affected.select(
        "commodity",
        "cty_code",
        "value_before",
        "value_after",
        share_before.alias("share_before"),
        (col("value_after") / col("market_after")).alias("share_after"),
        (share_before * col("market_after")).alias("expected_after"),
    )


def compute_growth_margins(imports: DataFrame) -> DataFrame:
    """Decompose the yearly change in imports from each country into new, discontinued and continuing commodities.

    Each yearly total is also emitted as the following year's prior value, so a single aggregation pairs the two.
    A year is included only if the dataset has imports for both that year and the prior year.
    """
    yearly = materialize(
        imports.groupBy("cty_code", "commodity", "year").agg(
            F.sum("value_mo").alias("value")
        )
    )
    years = {year for (year,) in yearly.select("year").distinct().collect()}
    yoy_pairs = (
        yearly.withColumn("age", explode_literals([0, 1]))
        .withColumn("year", col("year") + col("age"))
        .filter(
            col("year").isin([year for year in years - {None} if year - 1 in years])
        )
        .groupBy("cty_code", "commodity", "year")
        .agg(
            sum_where(col("age") == 1, "value").alias("before"),
            sum_where(col("age") == 0, "value").alias("now"),
        )
    )
    previous, current = col("before"), col("now")
    return yoy_pairs.groupBy("cty_code", "year").agg(
        F.sum(previous).alias("previous_value"),
        F.sum(current).alias("total_value"),
        sum_where(previous == 0, current).alias("from_new"),
        sum_where(current == 0, -previous).alias("from_discontinued"),
        sum_where((previous > 0) & (current > 0), current - previous).alias(
            "from_continuing"
        ),
    )


def compute_supplier_overlap(imports: DataFrame) -> DataFrame:
    """Compute shared commodity count, Finger-Kreinin similarity and overlapping value per year and country pair.

    Pairs are generated from an array of distinct countries for each commodity and year. Map-side partial
    aggregation means each task shuffles only one row per year and country pair.
    """
    amounts = imports.groupBy("year", "commodity", "cty_code").agg(
        F.sum("value_mo").alias("amount")
    )
    share = col("amount") / F.sum("amount").over(Window.partitionBy("year", "cty_code"))
    suppliers = sort_array(collect_list(struct("cty_code", "amount", "share")))
    markets = (
        amounts.withColumn("share", share)
        .groupBy("year", "commodity")
        .agg(suppliers.alias("suppliers"))
    )
    pairs = markets.selectExpr(
        "year", "suppliers", "posexplode(suppliers) AS (place, own)"
    ).selectExpr(
        "year", "own", "explode(slice(suppliers, place + 2, size(suppliers))) AS rival"
    )
    return pairs.groupBy(
        "year", "own.cty_code", col("rival.cty_code").alias("rival_code")
    ).agg(
        count("*").alias("shared_commodities"),
        F.sum(least("own.share", "rival.share")).alias("similarity"),
        F.sum(least("own.amount", "rival.amount")).alias("contested_value"),
    )
