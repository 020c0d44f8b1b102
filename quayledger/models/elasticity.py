"""Estimate the elasticity of imports with respect to the tariff.

The model is ln(imports) = commodity intercept + elasticity * ln(1 + rate). With commodity fixed effects,
the least-squares fit needs only each commodity's centred sums of squares, which are additive across
commodities. A single aggregation therefore fits all chapters and the pooled model together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    ln,
    log1p,
    regr_slope,
    regr_sxy,
    sqrt,
    when,
)

from quayledger.functions.aggregates import null_to_zero
from quayledger.functions.dates import month_number

ALL = "ALL"
MIN_VARIATION = 1e-10


def fit_elasticities(
    monthly: DataFrame, by: Sequence[str] = (), with_trend: bool = False
) -> DataFrame:
    """Fit the elasticity and its standard error per ``by`` group, for each chapter and pooled as 'ALL'.

    Both are null where the rate never varied. ``monthly`` has an ``import_value`` and an ``effective_rate`` per
    commodity and month. ``with_trend`` adds a linear time trend per commodity, so that underlying growth is not
    attributed to tariffs that rose over the same period.
    """

    def sum_of_products(left: Column, right: Column) -> Column:
        centred = regr_sxy(left, right)
        if not with_trend:
            return centred
        month_index = month_number("month_start")
        return centred - null_to_zero(
            regr_slope(left, month_index) * regr_sxy(right, month_index)
        )

    x = log1p("effective_rate")
    y = ln("import_value")
    aggregations = {
        "observations": count("*"),
        "own_parameters": least(count("*"), lit(2 if with_trend else 1)),
        "sxx": sum_of_products(x, x),
        "sxy": sum_of_products(x, y),
        "syy": sum_of_products(y, y),
    }
    chapter_stats = (
        monthly.filter(col("effective_rate") > -1)
        .groupBy(*by, "chapter", "commodity")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .withColumn("chapter", explode(array("chapter", lit(ALL))))
        .groupBy(*by, "chapter")
        .agg(
            count("*").alias("commodities"),
            *(F.sum(name).alias(name) for name in aggregations),
        )
    )
    sxx = col("sxx")
    sxy = col("sxy")
    syy = col("syy")
    slope = when(sxx >= MIN_VARIATION, sxy / sxx)
    residual_dof = col("observations") - col("own_parameters") - 1
    residual_ss = greatest(syy - slope * sxy, lit(0.0))
    return chapter_stats.select(
        *by,
        "chapter",
        "observations",
        "commodities",
        slope.alias("elasticity"),
        when(
            slope.isNotNull() & (residual_dof >= 1),
            sqrt(residual_ss / residual_dof / sxx),
        ).alias("std_error"),
    )
