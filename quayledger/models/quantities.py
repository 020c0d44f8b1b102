"""Impute missing quantities as value divided by the median unit price of comparable shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, ln, percentile_approx, when

from quayledger.operators.lineage import materialize
from quayledger.operators.lookup import join_lookup
from quayledger.warehouse.facts import has_unit, quantity_is_missing

HOLDOUT_MONTH = 6
# Grouping keys for comparable shipments, from coarsest to finest.
GROUPING_LEVELS = (
    ["unit_qy1"],
    ["unit_qy1", "commodity"],
    ["unit_qy1", "commodity", "cty_code"],
)
# Each level uses the coarser level's price as a prior, weighted as this many of its own rows.
PRIOR_ROWS = 0.25
MEDIAN_ACCURACY = 1_000


def estimate_quantities(
    imports: DataFrame, holdout_month: int = HOLDOUT_MONTH
) -> DataFrame:
    """Estimate quantities flagged as missing and those in ``holdout_month``, which is excluded from training.

    Prices are medians on a log scale, so they are robust to quantities that are off by a factor of 100. The
    medians come from mergeable sketches; the fact table is read once for training and once for prediction.
    """
    imports_with_unit = imports.filter(has_unit())
    is_known = ~quantity_is_missing() & (col("quantity_mo") > 0)
    is_held_out = is_known & (col("month") == holdout_month)
    training = imports_with_unit.filter(is_known & ~is_held_out).withColumns(
        {"log_price": ln("value_mo") - ln("quantity_mo"), "rows": lit(1)}
    )
    finest_prices = materialize(_median_log_price(training, GROUPING_LEVELS[-1]))

    estimated = imports_with_unit.filter(
        quantity_is_missing() | is_held_out
    ).withColumn(
        "estimate", _median_log_price(finest_prices, []).select("log_price").scalar()
    )
    for group_keys in GROUPING_LEVELS:
        prices = (
            finest_prices
            if group_keys == GROUPING_LEVELS[-1]
            else _median_log_price(finest_prices, group_keys)
        )
        smoothed_log_price = (
            col("rows") * col("log_price") + PRIOR_ROWS * col("estimate")
        ) / (col("rows") + PRIOR_ROWS)
        estimated = (
            join_lookup(estimated, prices, group_keys, "left")
            .withColumn("estimate", coalesce(smoothed_log_price, "estimate"))
            .drop("log_price", "rows")
        )
    return estimated.select(
        "commodity",
        "cty_code",
        "district",
        "month_start",
        "unit_qy1",
        col("value_mo").alias("gen_val_mo"),
        when(quantity_is_missing(), "missing").otherwise("holdout").alias("kind"),
        when(is_held_out, col("quantity_mo")).alias("actual_quantity"),
        exp(ln("value_mo") - col("estimate")).alias("estimated_quantity"),
    )


def _median_log_price(prices: DataFrame, group_keys: list[str]) -> DataFrame:
    return prices.groupBy(group_keys).agg(
        percentile_approx("log_price", 0.5, MEDIAN_ACCURACY).alias("log_price"),
        F.sum("rows").alias("rows"),
    )
