"""Price analyses based on unit values (dollars per unit of the primary quantity)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    exp,
    lag,
    ln,
    struct,
    try_divide,
    when,
)

from quayledger.functions.aggregates import null_to_zero
from quayledger.operators.lineage import materialize_as_parquet
from quayledger.operators.lookup import join_lookup
from quayledger.operators.median import grouped_median
from quayledger.warehouse.facts import has_quantity


def compute_chained_index(trade: DataFrame) -> DataFrame:
    """Compute a chained Tornqvist price index per chapter, starting at 100.

    Each month is compared with the previous month using only the items (country, commodity, unit) present in
    both, so a change in product mix is not mistaken for a change in price.
    """
    item_keys = ["chapter", "cty_code", "commodity", "unit_qy1"]
    prices = (
        trade.filter(has_quantity())
        .groupBy(*item_keys, "month_start")
        .agg(
            F.sum("value_mo").alias("value"),
            (F.sum("value_mo") / F.sum("quantity_mo")).alias("price"),
        )
    )
    lagged = lag(struct("month_start", "value", "price")).over(
        Window.partitionBy(item_keys).orderBy("month_start")
    )
    matched = prices.withColumn(
        "earlier", when(add_months(lagged.month_start, 1) == prices.month_start, lagged)
    )

    previous = col("earlier")
    log_change = ln(try_divide("price", previous.price))
    weights = (when(previous.isNotNull(), col("value")), previous.value)
    current_mean, previous_mean = (
        try_divide(F.sum(weight * log_change), F.sum(weight)) for weight in weights
    )
    links = matched.groupBy("chapter", "month_start").agg(
        count(previous).alias("matched_items"),
        null_to_zero((current_mean + previous_mean) / 2).alias("log_link"),
    )
    log_index = F.sum("log_link").over(
        Window.partitionBy("chapter").orderBy("month_start")
    )
    return links.withColumns(
        {"link": exp("log_link"), "price_index": 100 * exp(log_index)}
    ).drop("log_link")


def find_unit_value_outliers(
    trade: DataFrame, factor: float, min_peers: int
) -> DataFrame:
    """Return rows priced over ``factor`` times above or below the exact median for their commodity, unit and year."""
    group_keys = ["commodity", "unit_qy1", "year"]
    output_cols = ["commodity", "cty_code", "district", "month_start", "unit_qy1"]
    unit_value = col("value_mo") / col("quantity_mo")
    prices = trade.filter(has_quantity()).select(
        *output_cols, "year", unit_value.alias("unit_value")
    )
    # The median lies between a group's min and max, so groups with a narrow range have no outliers and can be pruned.
    min_value = F.min("unit_value")
    max_value = F.max("unit_value")
    is_candidate = (count("*") >= min_peers) & (
        (max_value > min_value * factor) | (min_value < max_value / factor)
    )
    candidate_groups = (
        prices.groupBy(group_keys)
        .agg(is_candidate.alias("suspect"))
        .filter("suspect")
        .select(group_keys)
    )
    candidates = materialize_as_parquet(
        join_lookup(prices, candidate_groups, group_keys)
    )
    medians = grouped_median(candidates, group_keys, "unit_value")

    value = col("unit_value")
    median = col("median")
    outliers = join_lookup(candidates, medians, group_keys).filter(
        (value > median * factor) | (value < median / factor)
    )
    return outliers.select(*output_cols, value, median.alias("median_unit_value"))
