"""Datasets for the dashboard's world map and its chart of imports against tariffs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log10, lower

from quayledger.functions.dates import as_date, month_start, utc_date
from quayledger.operators.frames import union_all, apply_optional_filters
from quayledger.serving.slices import Code, digits, monthly_slice
from quayledger.sources.schemas import FLOWS, SURCHARGED_COUNTRY, MonthlyTable
from quayledger.tariffs.blanket import Events
from quayledger.tariffs.terms import explode_months
from quayledger.warehouse.dimensions import iso_by_name
from quayledger.warehouse.facts import typed_facts
from quayledger.warehouse.raw import TIMELINE, RawSource
from quayledger.warehouse.serving_layer import country_totals

MIN_AXIS_UPPER_BOUND = 2.0


def country_volumes(
    source: RawSource,
    iso_codes: DataFrame,
    flow: str | None = None,
    year: Code = None,
    month: Code = None,
) -> DataFrame:
    """Return monthly trade per country name, with the ISO code and log10 value for a choropleth map."""
    tables = [
        MonthlyTable(flow_name, "hs") for flow_name in ([flow] if flow else FLOWS)
    ]
    totals = source.stored("country_totals")
    if totals is None:
        facts = union_all(
            typed_facts(monthly_slice(source, t, year=year, month=month), t)
            for t in tables
        )
        totals = country_totals(facts)
    else:
        totals = apply_optional_filters(
            totals, flow=flow, year=int(year or 0), month=int(month or 0)
        )
    joined_df = totals.join(
        iso_by_name(iso_codes, lower("name")), lower("cty_name") == col("name"), "left"
    )
    return joined_df.drop("name").withColumn("log_total_value", log10("total_value"))


def import_series(
    source: RawSource, country: str = SURCHARGED_COUNTRY, commodity: Code = None
) -> DataFrame:
    """Return monthly imports from one country per commodity. Months without rows are not filled in."""
    totals = source.stored("import_totals")
    if totals is None:
        table = MonthlyTable("import", "hs")
        raw_df = monthly_slice(source, table, commodity=commodity).filter(
            col("cty_name") == country
        )
        district_facts = typed_facts(raw_df, table).filter("has_place")
        return district_facts.groupBy("commodity", "month_start").agg(
            F.sum("value_mo").alias("total_val_mo")
        )
    country_imports = apply_optional_filters(totals, hts6=digits(commodity, 6)).filter(
        col("cty_name") == country
    )
    return country_imports.select("commodity", "month_start", "total_val_mo")


def tariff_series(
    source: RawSource,
    commodity: Code = None,
    since: date | str | None = None,
    events: Events | None = None,
    cutoff: date | str | None = None,
) -> DataFrame:
    """Return the published MFN rate (a fraction) and effective rate (in percent) per six-digit commodity and month.

    Uses the stored timeline if it exists and neither ``events`` nor ``cutoff`` is overridden. Otherwise derives the
    monthly rates from the terms of the requested codes only, since these two rates do not depend on other codes.
    """
    hts6 = digits(commodity, 6)
    timeline = source.stored(TIMELINE)
    if timeline is None or events is not None or cutoff:
        tariff = source.tariff(False, hts6).under(events, cutoff)
        month = col("month_no")
        timeline = explode_months(tariff.terms).withColumns(
            {
                "month_start": month_start(month),
                "effective_ad_val_rate": tariff.rates(month).effective,
            }
        )
    else:
        timeline = apply_optional_filters(timeline, hts6=hts6).withColumn(
            "month_start", utc_date("month")
        )
    series = timeline.filter(col("hts6").rlike(r"\A[0-9]{6}\z")).select(
        col("hts6").try_cast("int").alias("commodity"),
        "month_start",
        "base_mfn_rate",
        (col("effective_ad_val_rate") * 100).alias("percent_ad_val_rate"),
    )
    return series.filter(col("month_start") >= as_date(since)) if since else series


def align_series(imports: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Align both series by month, starting at each commodity's first import, and add the rate axis upper bound.

    Both inputs have one row per commodity and month, so a single shuffle by commodity covers the aggregation and
    both windows, and each window partition is bounded by the number of months.
    """
    commodity_window = Window.partitionBy("commodity")
    measures = ("total_val_mo", "base_mfn_rate", "percent_ad_val_rate")
    aligned_df = (
        union_all([imports.withColumn("traded", col("month_start")), tariffs])
        .repartition("commodity")
        .groupBy("commodity", "month_start")
        .agg(*(F.max(name).alias(name) for name in (*measures, "traded")))
        .withColumn("first_traded", F.min("traded").over(commodity_window))
        .filter("month_start >= first_traded")
    )
    axis_max = greatest(
        F.max("percent_ad_val_rate").over(commodity_window), lit(MIN_AXIS_UPPER_BOUND)
    )
    chart_df = aligned_df.select(
        "commodity", "month_start", *measures, axis_max.alias("axis_max")
    )
    return chart_df.sortWithinPartitions("commodity", "month_start")


def sort_series_by_month(series: DataFrame) -> DataFrame:
    """Repartition by commodity and sort each commodity's rows by month for line charts; cheaper than a global sort."""
    return series.repartition("commodity").sortWithinPartitions(
        "commodity", "month_start"
    )
