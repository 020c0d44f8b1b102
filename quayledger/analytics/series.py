"""Monthly time series. Facts are aggregated first, so a window partition holds at most one row per month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    row_number,
    sequence,
    try_divide,
    when,
    year,
)

from quayledger.functions.aggregates import sum_where
from quayledger.functions.dates import month_number, month_start
from quayledger.operators.lineage import materialize
from quayledger.sources.schemas import FLOWS


def compute_monthly_totals(trade: DataFrame, *keys: str) -> DataFrame:
    """Compute ``total_value`` by ``keys`` and ``month_start``. Months with no rows are omitted."""
    return trade.groupBy(*keys, "month_start").agg(
        F.sum("value_mo").alias("total_value")
    )


def compute_trade_balances(trade: DataFrame) -> DataFrame:
    """Compute exports minus imports per country, chapter and month, with the year-to-date balance."""
    monthly = trade.groupBy("cty_code", "chapter", "month_start").agg(
        *(
            sum_where(col("flow") == flow, "value_mo").alias(f"{flow}_value")
            for flow in FLOWS
        )
    )
    balance = col("export_value") - col("import_value")
    ytd_window = Window.partitionBy("cty_code", "chapter", year("month_start")).orderBy(
        "month_start"
    )
    return monthly.withColumns(
        {"balance": balance, "balance_ytd": F.sum(balance).over(ytd_window)}
    )


def compute_trends(trade: DataFrame) -> DataFrame:
    """Build a zero-filled monthly series per commodity, with a rolling 12-month sum and year-over-year growth.

    Every series extends to the latest month in the dataset. Each row is exploded to fill the gap before the
    next month with trade, which avoids joining a calendar table.
    """
    monthly = materialize(
        compute_monthly_totals(trade, "commodity").withColumn(
            "traded", month_number("month_start")
        )
    )
    next_trade_month = lead("traded").over(
        Window.partitionBy("commodity").orderBy("traded")
    )
    zero_filled = (
        monthly.withColumn(
            "until", coalesce(next_trade_month - 1, _overall_max(monthly, "traded"))
        )
        .withColumn("month_no", explode(sequence("traded", "until")))
        .withColumn("total_value", expr("if(month_no = traded, total_value, 0)"))
    )
    value = col("total_value")
    series_window = Window.partitionBy("commodity").orderBy("month_no")
    prior_year_value = lag(value, 12).over(series_window)
    return zero_filled.select(
        "commodity",
        month_start(col("month_no")).alias("month_start"),
        value,
        when(
            row_number().over(series_window) >= 12,
            F.sum(value).over(series_window.rowsBetween(-11, 0)),
        ).alias("value_12m"),
        try_divide(value - prior_year_value, prior_year_value).alias("yoy_growth"),
    )


def find_supply_spells(trade: DataFrame) -> DataFrame:
    """Find runs of consecutive months in which a country supplied a commodity, and the gaps between them."""
    supply_window = Window.partitionBy("cty_code", "commodity")
    # Gaps and islands: month number minus row number is constant within a run and grows by the length of each gap.
    island_id = month_number("month_start") - row_number().over(
        supply_window.orderBy("month_start")
    )
    spells = materialize(
        compute_monthly_totals(trade, "cty_code", "commodity")
        .withColumn("missed", island_id)
        .groupBy("cty_code", "commodity", "missed")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            count("*").cast("int").alias("months"),
            F.sum("total_value").alias("total_value"),
        )
        .withColumn(
            "months_idle_before",
            col("missed") - lag("missed").over(supply_window.orderBy("missed")),
        )
        .drop("missed")
    )
    return spells.withColumn(
        "ongoing", col("last_month") == _overall_max(spells, "last_month")
    )


def _overall_max(df: DataFrame, column: str) -> Column:
    return df.agg(F.max(column)).scalar()
