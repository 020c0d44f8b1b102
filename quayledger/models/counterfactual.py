"""Estimate what a year's imports would have been without the blanket duties.

A tariff on one country lowers imports from it and may raise those from all others. Both elasticities are fitted
per chapter on the full history, and each month's actual value is then rescaled to the tariff rate excluding
the blanket duty.

The confidence intervals reflect the uncertainty of the elasticities only. They do not cover the choice of model,
and a month in which the tariff stopped imports altogether stays at zero.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
)

from quayledger.functions.aggregates import null_to_zero, sum_where
from quayledger.functions.dates import month_number
from quayledger.models.elasticity import ALL, fit_elasticities
from quayledger.operators.lineage import materialize
from quayledger.tariffs.blanket import BLANKET_EVENTS, Events, blanket_level
from quayledger.tariffs.terms import Tariff
from quayledger.warehouse.facts import is_surcharged

MODEL_KEY = ["surcharged", "chapter"]


def aggregate_imports_by_origin(imports: DataFrame, tariff: Tariff) -> DataFrame:
    """Aggregate monthly imports for the ``surcharged`` country and for all others, both with the former's rate."""
    monthly = imports.groupBy(
        is_surcharged().alias("surcharged"),
        "chapter",
        "commodity",
        "hts6",
        "month_start",
    ).agg(F.sum("value_mo").alias("import_value"))
    rate = tariff.rates(month_number("month_start")).effective.alias("effective_rate")
    return monthly.join(tariff.known_terms, "hts6", "left").select(
        *monthly.columns, rate
    )


def estimate_without_blanket_duties(
    monthly: DataFrame, year: int, confidence: float, events: Events = BLANKET_EVENTS
) -> DataFrame:
    """Return actual and counterfactual imports per commodity in ``year``, with confidence intervals.

    ``monthly`` is the output of ``aggregate_imports_by_origin``. A month with no rate in the timeline is assumed
    to have had only the blanket duty. Estimates are null if the rates never varied enough to fit a model.
    """
    monthly = materialize(monthly)
    fits = fit_elasticities(monthly, by=["surcharged"], with_trend=True)
    elasticities = _shrink_to_pooled_estimate(
        fits.join(monthly.select(MODEL_KEY).distinct(), MODEL_KEY, "full")
    )

    blanket_rate = blanket_level(month_number("month_start"), events)
    rate = coalesce("effective_rate", blanket_rate)
    log_price_change = null_to_zero(log1p(rate - blanket_rate) - log1p(rate))
    adjusted_value = col("import_value") * exp(col("elasticity") * log_price_change)
    origin_totals = (
        monthly.filter(F.year("month_start") == year)
        .join(broadcast(elasticities), MODEL_KEY)
        .groupBy("commodity", "surcharged")
        .agg(
            F.sum("import_value").alias("actual"),
            F.sum(adjusted_value).alias("estimate"),
            (F.sum(adjusted_value * log_price_change * col("std_error")) ** 2).alias(
                "variance"
            ),
        )
    )

    def null_if_any_null(column: str, total: Column) -> Column:
        return when(count(column) == count("*"), total)

    surcharged = col("surcharged")
    estimate = null_if_any_null("estimate", F.sum("estimate"))
    # Apply the delta method on a log scale so that the lower bound stays positive.
    relative_error = try_divide(
        sqrt(null_if_any_null("variance", F.sum("variance"))), estimate
    )
    interval_factor = exp(NormalDist().inv_cdf((1 + confidence) / 2) * relative_error)
    return origin_totals.groupBy("commodity").agg(
        F.sum("actual").alias("actual_value"),
        estimate.alias("counterfactual_value"),
        (estimate / interval_factor).alias("counterfactual_low"),
        (estimate * interval_factor).alias("counterfactual_high"),
        sum_where(surcharged, "actual").alias("surcharged_actual"),
        null_if_any_null("estimate", sum_where(surcharged, "estimate")).alias(
            "surcharged_counterfactual"
        ),
    )


def _shrink_to_pooled_estimate(fits: DataFrame) -> DataFrame:
    """Shrink each chapter's elasticity towards the pooled estimate; noisier estimates shrink more.

    This is a normal random-effects model with the DerSimonian-Laird (1986) estimator of between-chapter variance.
    A chapter without a usable fit gets the pooled elasticity and the full between-chapter variance. There are
    at most a hundred two-digit chapters, which bounds both the window size and the broadcast of the result.
    """
    slope = col("elasticity")
    std_error = col("std_error")
    origin_window = Window.partitionBy("surcharged")
    is_pooled = col("chapter") == ALL
    chapter_fits = fits.withColumns(
        {
            "overall": F.max(when(is_pooled, slope)).over(origin_window),
            "overall_variance": F.max(when(is_pooled, std_error**2)).over(
                origin_window
            ),
            "precision": try_divide(lit(1.0), std_error**2),
        }
    ).filter(~is_pooled)

    def origin_sum(value: Column) -> Column:
        return F.sum(value).over(origin_window)

    precision = col("precision")
    pooled_slope = col("overall")
    between_variance = col("between")
    num_fits = count(precision).over(origin_window)
    cochran_q = origin_sum(precision * slope**2) - try_divide(
        origin_sum(precision * slope) ** 2, origin_sum(precision)
    )
    scale = origin_sum(precision) - try_divide(
        origin_sum(precision**2), origin_sum(precision)
    )
    tau_squared = greatest(
        when(num_fits > 1, try_divide(cochran_q - (num_fits - 1), scale)), lit(0.0)
    )

    chapter_weight = null_to_zero(
        between_variance * precision / (1 + between_variance * precision)
    )
    variance = (1 - chapter_weight) * between_variance + (
        1 - chapter_weight
    ) ** 2 * col("overall_variance")
    return chapter_fits.withColumn("between", tau_squared).select(
        *MODEL_KEY,
        (
            pooled_slope
            + chapter_weight * (coalesce(slope, pooled_slope) - pooled_slope)
        ).alias("elasticity"),
        sqrt(variance).alias("std_error"),
    )
