"""Seasonal adjustment and a one-year forecast of monthly totals.

Both take one row per commodity and month and repartition once, by commodity. Every window's partition key
includes the commodity, so no further shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    expm1,
    greatest,
    inline,
    lit,
    ln,
    log1p,
    make_date,
    median,
    struct,
    try_divide,
    when,
)

from quayledger.functions.aggregates import null_to_zero, sum_where

MEDIAN_POLISH_ITERATIONS = 5

# Half-lives in months of the exponential weights for the import level and the activity rate (share of months
# with imports), and the weight in years of the prior that shrinks each seasonal effect towards zero. Tuned by
# backtesting on 2023 and 2024.
LEVEL_HALF_LIFE = 6
ACTIVITY_HALF_LIFE = 3
SEASONAL_PRIOR_YEARS = 3


def adjust_seasonally(
    totals: DataFrame, iterations: int = MEDIAN_POLISH_ITERATIONS
) -> DataFrame:
    """Divide each total by its seasonal factor, estimated by a year-by-month median polish of log values.

    Medians keep a one-off spike in orders ahead of a tariff from being mistaken for seasonality.
    """
    month = F.month("month_start")
    year_window = Window.partitionBy("commodity", F.year("month_start"))
    month_window = Window.partitionBy("commodity", month)
    residual = col("residual")
    effect = col("effect")

    decomposed = totals.repartition("commodity").withColumns(
        {"residual": ln("total_value"), "effect": lit(0.0)}
    )
    for _ in range(iterations):
        decomposed = (
            decomposed.withColumn(
                "residual", residual - median(residual).over(year_window)
            )
            .withColumn("step", median(residual).over(month_window))
            .withColumns(
                {"residual": residual - col("step"), "effect": effect + col("step")}
            )
        )

    first_occurrence_effect = when(
        col("month_start") == F.min("month_start").over(month_window), effect
    )
    factor = exp(effect - avg("counted_effect").over(Window.partitionBy("commodity")))
    return decomposed.withColumn("counted_effect", first_occurrence_effect).select(
        "commodity",
        "month_start",
        "total_value",
        factor.alias("seasonal_factor"),
        try_divide("total_value", factor).alias("adjusted_value"),
    )


def forecast_year(totals: DataFrame, year: int) -> DataFrame:
    """Forecast the twelve months of ``year`` from earlier totals, alongside the actual and prior-year values.

    Many commodities are imported intermittently, so the model has two parts. A commodity that was
    imported in less than half of the recent months is forecast as 0, its median. For the others the forecast
    is an exponentially weighted level plus a damped seasonal effect, both on a log scale.
    """
    month = F.month("month_start")
    row_year = F.year("month_start")
    log_value = when(row_year < year, log1p("total_value"))
    month_window = Window.partitionBy("commodity", month)
    history = (
        totals.filter(row_year <= year)
        .repartition("commodity")
        .withColumn(
            "deviation",
            log_value - avg(log_value).over(Window.partitionBy("commodity", row_year)),
        )
        .withColumn(
            "effect",
            F.sum("deviation").over(month_window)
            / (count("deviation").over(month_window) + SEASONAL_PRIOR_YEARS),
        )
    )

    age_months = when(row_year < year, (year - row_year) * 12 - month)

    def decay_weight(half_life: int, months_ago: Column = age_months) -> Column:
        return F.pow(0.5, months_ago / half_life)

    def summarize_month(calendar_month: int) -> Column:
        return struct(
            make_date(lit(year), lit(calendar_month), lit(1)).alias("month_start"),
            sum_where(
                (month == calendar_month) & (row_year == year), "total_value"
            ).alias("actual_value"),
            sum_where(
                (month == calendar_month) & (row_year == year - 1), "total_value"
            ).alias("naive_value"),
            null_to_zero(F.max(when(month == calendar_month, col("effect")))).alias(
                "effect"
            ),
        )

    level_weight = decay_weight(LEVEL_HALF_LIFE)
    # The activity weights of all months since the first import form a geometric series.
    total_weight = (1 - decay_weight(ACTIVITY_HALF_LIFE, F.max(age_months) + 1)) / (
        1 - 0.5 ** (1 / ACTIVITY_HALF_LIFE)
    )
    fitted = history.groupBy("commodity").agg(
        try_divide(
            F.sum(level_weight * (log_value - col("effect"))), F.sum(level_weight)
        ).alias("level"),
        (F.sum(decay_weight(ACTIVITY_HALF_LIFE)) / total_weight).alias("activity"),
        array(*map(summarize_month, range(1, 13))).alias("months"),
    )
    forecast = when(col("activity") >= 0.5, expm1(col("level") + col("effect")))
    return (
        fitted.filter(col("activity").isNotNull())
        .select("commodity", "level", "activity", inline("months"))
        .withColumn("forecast_value", greatest(forecast, lit(0.0)))
        .drop("level", "activity", "effect")
    )
