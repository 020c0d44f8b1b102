"""Duty on monthly imports from the surcharged country.

Imports are aggregated by commodity and month before being joined to the tariff terms, so the join is small
and has no hot keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from quayledger.functions.aggregates import null_to_zero, sum_where
from quayledger.functions.codes import chapter_of
from quayledger.functions.dates import month_number, month_number_of, month_start
from quayledger.operators.frames import explode_literals
from quayledger.tariffs.blanket import BLANKET_EVENTS, Events, blanket_level
from quayledger.tariffs.terms import Tariff
from quayledger.tariffs.timeline import RATE_TOLERANCE
from quayledger.warehouse.facts import is_surcharged, read_imports
from quayledger.warehouse.raw import open_raw

SCENARIOS = {
    "actual": BLANKET_EVENTS,
    "none": (),
    "peak_holds": BLANKET_EVENTS[:-1],
    "early_deal": (*BLANKET_EVENTS, (date(2025, 4, 25), 0.30)),
}


def read_duties(
    spark: SparkSession,
    data_dir: str,
    events: Events | None = None,
    cutoff: date | str | None = None,
) -> DataFrame:
    """Run ``compute_duty_by_commodity`` on the imports and tariff in ``data_dir``, using stored totals if available."""
    source = open_raw(spark, data_dir)
    totals = source.stored("import_totals")
    imports = (
        read_imports(spark, data_dir)
        if totals is None
        else totals.dropna(subset="value_mo")
    )
    return compute_duty_by_commodity(imports, source.tariff().under(events, cutoff))


def compute_duty_by_commodity(imports: DataFrame, tariff: Tariff) -> DataFrame:
    """Compute import value and duty components per commodity and month. Duties are null if the rate is unknown."""
    monthly = (
        imports.filter(is_surcharged())
        .groupBy("commodity", "hts6", "month_no")
        .agg(F.sum("value_mo").alias("import_value"))
    )
    value = col("import_value")
    rates = tariff.rates(col("month_no"))
    return monthly.join(tariff.known_terms, "hts6", "left").select(
        "commodity",
        chapter_of("hts6").alias("chapter"),
        month_start(col("month_no")).alias("month_start"),
        value,
        rates.effective.alias("effective_rate"),
        (value * rates.base).alias("base_duty"),
        (value * rates.surcharge).alias("surcharge_duty"),
        (value * rates.blanket).alias("blanket_duty"),
        (value * rates.effective).alias("total_duty"),
    )


def compute_scenario_duties(
    duties: DataFrame, scenarios: Mapping[str, Events]
) -> DataFrame:
    """Recompute the output of ``compute_duty_by_commodity`` per chapter and month for each blanket tariff scenario.

    The blanket rate is the same for all goods, so imports are aggregated once regardless of the number of scenarios.
    """
    if not scenarios:
        raise ValueError("At least one scenario is needed")
    chapter_totals = (
        duties.filter(col("total_duty").isNotNull())
        .groupBy("chapter", "month_start")
        .agg(
            F.sum("import_value").alias("import_value"),
            F.sum(col("base_duty") + col("surcharge_duty")).alias("own_duty"),
        )
    )
    scenario_levels = [
        struct(
            lit(name).alias("scenario"),
            blanket_level(month_number("month_start"), events).alias("level"),
        )
        for name, events in scenarios.items()
    ]
    duty = col("own_duty") + col("import_value") * col("level")
    return chapter_totals.select("*", inline(array(*scenario_levels))).select(
        "scenario",
        "chapter",
        "month_start",
        "import_value",
        duty.alias("duty"),
        (duty / col("import_value")).alias("weighted_rate"),
    )


def compute_state_exposure(state_imports: DataFrame, tariff: Tariff) -> DataFrame:
    """Compute tariff exposure per state and month, with duty relative to imports with a known rate and to the total."""
    # Imports from other countries need no rate lookup, so they are aggregated under a null commodity code.
    exposed_code = when(is_surcharged(), col("hts6")).alias("hts6")
    totals = state_imports.groupBy("state_id", "month_start", exposed_code).agg(
        F.sum("value_mo").alias("value")
    )
    rate = tariff.rates(month_number("month_start")).effective
    state_totals = (
        totals.join(tariff.known_terms, "hts6", "left")
        .groupBy("state_id", "month_start")
        .agg(
            F.sum("value").alias("import_value"),
            sum_where(col("hts6").isNotNull(), "value").alias("exposed_value"),
            sum_where(rate.isNotNull(), "value").alias("rated_value"),
            null_to_zero(F.sum(col("value") * rate)).alias("duty"),
        )
    )
    return state_totals.withColumns(
        {
            "weighted_rate": try_divide("duty", "rated_value"),
            "burden": try_divide("duty", "import_value"),
        }
    )


def compute_rate_change_impact(
    imports: DataFrame,
    tariff: Tariff,
    start_date: date | str,
    end_date: date | str,
    window_months: int,
) -> DataFrame:
    """Compare imports over ``window_months`` before and after each rate change from ``start_date`` to ``end_date``.

    The "after" period starts with the month of the change. Other countries do not pay the tariff and serve as
    the control group: ``relative_change`` below 1 means that the surcharged country lost market share to them.
    Each row evaluates the rates for its neighbouring months, so neither the timeline nor a range join is needed.
    """
    monthly = imports.groupBy("commodity", "hts6", "month_no").agg(
        sum_where(is_surcharged(), "value_mo").alias("target"),
        sum_where(~is_surcharged(), "value_mo").alias("other"),
    )
    change_month = col("month_no") - col("offset")
    event_windows = (
        monthly.join(tariff.known_terms, "hts6")
        .withColumn("offset", explode_literals(range(-window_months, window_months)))
        .filter(
            change_month.between(month_number_of(start_date), month_number_of(end_date))
        )
        .withColumns(
            {
                "old_rate": tariff.rates(change_month - 1).effective,
                "new_rate": tariff.rates(change_month).effective,
            }
        )
        .filter(F.abs(col("new_rate") - col("old_rate")) > RATE_TOLERANCE)
    )
    period_filters = {"before": col("offset") < 0, "after": col("offset") >= 0}
    totals = (
        event_windows.withColumn("change_month", month_start(change_month))
        .groupBy("commodity", "change_month", "old_rate", "new_rate")
        .agg(
            *(
                sum_where(in_period, group).alias(f"{group}_{period}")
                for group in ("target", "other")
                for period, in_period in period_filters.items()
            )
        )
    )
    growth_ratios = try_divide("target_after", "target_before"), try_divide(
        "other_after", "other_before"
    )
    return totals.withColumn("relative_change", try_divide(*growth_ratios))


def compute_correction_effects(
    imports: DataFrame, published: Tariff, corrected: Tariff
) -> DataFrame:
    """Aggregate the imports whose published and corrected rates differ, per commodity and year.

    ``effect`` is 'rate_recovered' if only the corrected terms have a rate, 'rate_withdrawn' if only the
    published terms do, and 'rate_changed' otherwise.
    """
    with_rates = (
        imports.filter(is_surcharged())
        .groupBy("commodity", "hts6", "year", "month_no")
        .agg(F.sum("value_mo").alias("value"))
    )
    for version, tariff in {"published": published, "corrected": corrected}.items():
        rate = tariff.rates(col("month_no")).effective.alias(version)
        with_rates = with_rates.join(tariff.known_terms, "hts6", "left").select(
            *with_rates.columns, rate
        )

    published_rate = col("published")
    corrected_rate = col("corrected")
    effect = (
        when(published_rate.isNull() & corrected_rate.isNotNull(), "rate_recovered")
        .when(published_rate.isNotNull() & corrected_rate.isNull(), "rate_withdrawn")
        .when(F.abs(corrected_rate - published_rate) > RATE_TOLERANCE, "rate_changed")
    )
    return (
        with_rates.filter(effect.isNotNull())
        .groupBy("commodity", "year", effect.alias("effect"))
        .agg(
            count("*").alias("months"),
            F.sum("value").alias("import_value"),
            F.sum(col("value") * published_rate).alias("published_duty"),
            F.sum(col("value") * corrected_rate).alias("corrected_duty"),
        )
    )
