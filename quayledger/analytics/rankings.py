"""Yearly trade rankings and shares.

Facts are always aggregated before ranking. A window partition therefore holds one row per country, port or
child code, and stays small even when the data is heavily skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    left,
    row_number,
    try_divide,
    when,
)

from quayledger.functions.aggregates import label_of_largest, null_to_zero, sum_where
from quayledger.operators.frames import explode_literals
from quayledger.operators.lineage import materialize
from quayledger.operators.lookup import join_lookup
from quayledger.sources.schemas import FLOWS

ALL = "ALL"
CODE_LENGTHS = (0, 2, 4, 6)


def rank_commodities(trade: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` commodities for each flow and year, with their share of total trade.

    The top N are first selected within each chapter, and the chapter total is taken from its first-ranked row,
    so the yearly window holds only ``top_n`` candidates from each of at most 100 chapters.
    """
    totals = (
        trade.groupBy("flow", "year", "chapter", "commodity", "description")
        .agg(F.sum("value_mo").alias("value"))
        .groupBy("flow", "year", "chapter", "commodity")
        .agg(
            F.min("description").alias("description"),
            F.sum("value").alias("total_value"),
        )
    )
    rank_order = (desc("total_value"), "commodity")
    chapter_window = Window.partitionBy("flow", "year", "chapter")
    year_window = Window.partitionBy("flow", "year")
    candidates = totals.withColumns(
        {
            "place": row_number().over(chapter_window.orderBy(*rank_order)),
            "chapter_value": F.sum("total_value").over(chapter_window),
        }
    ).filter(col("place") <= top_n)
    year_total = F.sum(when(col("place") == 1, col("chapter_value"))).over(year_window)
    return candidates.select(
        "flow",
        "year",
        row_number().over(year_window.orderBy(*rank_order)).alias("rank_no"),
        "commodity",
        "description",
        "total_value",
        (col("total_value") / year_total).alias("share"),
    ).filter(col("rank_no") <= top_n)


def rank_partners(trade: DataFrame, top_n: int) -> DataFrame:
    """The ``top`` countries of each year by imports plus exports, with their rank the year before."""
    totals = trade.groupBy("year", "cty_code").agg(
        *(
            sum_where(col("flow") == flow, "value_mo").alias(f"{flow}_value")
            for flow in FLOWS
        )
    )
    total = col("import_value") + col("export_value")
    year_window = Window.partitionBy("year")
    ranked = totals.select(
        "year",
        row_number()
        .over(year_window.orderBy(total.desc(), "cty_code"))
        .alias("rank_no"),
        "cty_code",
        "import_value",
        "export_value",
        total.alias("total_value"),
        (total / F.sum(total).over(year_window)).alias("share"),
    )
    prior_year_window = (
        Window.partitionBy("cty_code").orderBy("year").rangeBetween(-1, -1)
    )
    return ranked.withColumn(
        "previous_rank", F.min("rank_no").over(prior_year_window)
    ).filter(col("rank_no") <= top_n)


def compute_hierarchy_totals(trade: DataFrame) -> DataFrame:
    """Roll up yearly totals by commodity, heading, chapter and overall, each with its share of the parent level.

    Rows are exploded to the four levels only after aggregation by country and commodity. A parent's
    total is the sum over its children, of which there are at most 100.
    """
    digits = col("digits")
    totals = (
        trade.groupBy("flow", "year", "hts6", "cty_code")
        .agg(F.sum("value_mo").alias("value"))
        .withColumn("digits", explode_literals(CODE_LENGTHS))
        .groupBy("flow", "year", left("hts6", digits).alias("prefix"), "digits")
        .agg(
            F.sum("value").alias("total_value"),
            count_distinct("cty_code").alias("countries"),
        )
    )
    parent_window = Window.partitionBy(
        "flow", "year", "digits", left("prefix", digits - 2)
    )
    share = col("total_value") / F.sum("total_value").over(parent_window)
    return totals.select(
        "flow",
        "year",
        when(digits > 0, col("prefix")).otherwise(ALL).alias("code"),
        "digits",
        "total_value",
        "countries",
        when(digits > 0, share).alias("share_of_parent"),
    )


def rank_ports(port_trade: DataFrame) -> DataFrame:
    """Rank ports by value per flow and year, with their transport mode breakdown, weight and top chapter."""
    chapter_totals = port_trade.groupBy("flow", "year", "port", "chapter").agg(
        F.sum("value_mo").alias("value"),
        null_to_zero(F.sum("air_val_mo")).alias("air"),
        null_to_zero(F.sum("ves_val_mo")).alias("vessel"),
        (null_to_zero(F.sum("air_wgt_mo")) + null_to_zero(F.sum("ves_wgt_mo"))).alias(
            "kilograms"
        ),
    )
    port_totals = chapter_totals.groupBy("flow", "year", "port").agg(
        *(F.sum(name).alias(name) for name in ("value", "air", "vessel", "kilograms")),
        label_of_largest("chapter", "value").alias("top_chapter"),
    )
    value = col("value")
    air_value = col("air")
    vessel_value = col("vessel")
    return port_totals.select(
        "flow",
        "year",
        "port",
        row_number()
        .over(Window.partitionBy("flow", "year").orderBy(value.desc(), "port"))
        .alias("rank_no"),
        value.alias("total_value"),
        (air_value / value).alias("air_share"),
        (vessel_value / value).alias("vessel_share"),
        (value - air_value - vessel_value).alias("other_value"),
        (col("kilograms") / 1000).alias("tonnes"),
        "top_chapter",
    )


def compute_location_quotients(state_trade: DataFrame) -> DataFrame:
    """Divide each commodity's share of state trade by its national share. Values above 1 indicate specialisation."""
    totals = materialize(
        state_trade.groupBy("year", "state_id", "commodity").agg(
            F.sum("value_mo").alias("total_value")
        )
    )
    state_totals = (
        totals.groupBy("year", "state_id")
        .agg(F.sum("total_value").alias("state_value"))
        .withColumn(
            "national_value", F.sum("state_value").over(Window.partitionBy("year"))
        )
    )
    commodity_value = F.sum("total_value").over(Window.partitionBy("year", "commodity"))
    shares = join_lookup(totals, state_totals, ["year", "state_id"]).select(
        *totals.columns,
        (col("total_value") / col("state_value")).alias("state_share"),
        (commodity_value / col("national_value")).alias("national_share"),
    )
    return shares.withColumn(
        "location_quotient", try_divide("state_share", "national_share")
    )
