"""Completeness checks for fetched data. A failed request produces no row, so gaps are easy to overlook."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from quayledger.functions.aggregates import null_to_zero
from quayledger.functions.codes import flow_of_indicator
from quayledger.ingest import codelists, monthly
from quayledger.ingest.partner_tariffs import (
    TariffScope,
    filter_tariff_responses,
    filter_tariffs_in_scope,
)
from quayledger.operators.frames import explode_literals
from quayledger.operators.gaps import find_missing_entries
from quayledger.operators.lineage import materialize
from quayledger.sources.schemas import (
    ALL_PRODUCTS,
    FLOWS,
    LEVELS,
    VALUE_INDICATORS,
    WORLD,
)
from quayledger.sources.sdmx_xml import parse_data
from quayledger.warehouse.dimensions import countries, country_months


def find_missing_annual_slices(
    indicators: DataFrame, codes: DataFrame, years: Iterable[int]
) -> DataFrame:
    """Return the reporter, indicator, product and year combinations for which no partner has a row."""
    expected_indicators = codelists.select_indicators(codes).select(
        struct("dataset", "indicator").alias("wanted")
    )
    expected_series = find_missing_entries(
        indicators.select("reporter").distinct(), expected_indicators
    ).select(
        "reporter",
        "wanted.*",
        explode_literals(f"{year:04d}" for year in years).alias("time_period"),
    )
    products = codelists.select_codes(
        codes, codelists.INDICATOR_PRODUCTS, "productcode"
    )
    return find_missing_entries(expected_series, products, indicators).select(
        "reporter",
        "dataset",
        "indicator",
        "productcode",
        col("time_period").cast("int").alias("year"),
    )


def find_missing_partner_tariffs(
    responses: DataFrame, codes: DataFrame, scope: TariffScope
) -> DataFrame:
    """Return the partner and product pairs without a landed tariff, with their fetch attempt counts."""
    tariff_responses = filter_tariff_responses(responses)
    products = codelists.select_codes(codes, codelists.TARIFF_PRODUCTS, "productcode")
    missing_df = find_missing_entries(
        scope.partners,
        products,
        filter_tariffs_in_scope(parse_data(tariff_responses), scope),
    )
    attempts = tariff_responses.groupBy("request_key").agg(
        count("*").alias("attempts"), F.max("fetched_at").alias("last_attempt")
    )
    joined_df = missing_df.withColumn("request_key", scope.request_key()).join(
        attempts, "request_key", "left"
    )
    return joined_df.select(
        "partner",
        "productcode",
        null_to_zero("attempts").alias("attempts"),
        "last_attempt",
    )


def compute_fetch_coverage(responses: DataFrame, years: Iterable[int]) -> DataFrame:
    """Classify every flow, level and month as 'landed', 'failed' (only incomplete pulls) or 'missing' (no pull)."""
    dimensions = {
        "flow": FLOWS,
        "geo_level": LEVELS,
        "req_year": years,
        "req_month": range(1, 13),
    }
    expected_df = responses.sparkSession.range(1, numPartitions=1).drop("id")
    for name, values in dimensions.items():
        expected_df = expected_df.withColumn(name, explode_literals(values))

    pull_stats = (
        monthly.summarize_pulls(
            monthly.validate(responses), keys=[*dimensions, "pull_id"]
        )
        .groupBy(*dimensions)
        .agg(
            count("*").alias("pulls"),
            count_if("complete").alias("complete_pulls"),
            F.sum("bad_responses").alias("bad_responses"),
        )
    )
    status = when(col("complete_pulls") > 0, "landed").when(col("pulls") > 0, "failed")
    return (
        expected_df.join(pull_stats, list(dimensions), "left")
        .fillna(0)
        .withColumn("status", status.otherwise("missing"))
    )


def compute_annual_coverage(
    annual_trade: DataFrame,
    reporter: str | None,
    facts: DataFrame,
    iso_codes: DataFrame,
) -> DataFrame:
    """Return the landed monthly value as a fraction of the reporter's published total, per flow, partner and year."""
    published_df = annual_trade.filter(
        (col("reporter") == lit(reporter))
        & (col("productcode") == ALL_PRODUCTS)
        & (col("partner_cty") != WORLD)
        & col("trade_indicator").isin(*VALUE_INDICATORS.values())
        & col("obs_value").isNotNull()
    )
    annual_totals = published_df.groupBy(
        flow_of_indicator("trade_indicator").alias("flow"),
        col("partner_cty").alias("iso3"),
        col("time_period").alias("year"),
    ).agg((avg("obs_value") * 1000).alias("annual_value"))

    monthly_df = materialize(country_months(facts))
    landed_totals = (
        monthly_df.join(
            countries(monthly_df, iso_codes).select("cty_code", "iso3"), "cty_code"
        )
        .dropna(subset=["iso3", "value"])
        .groupBy("flow", "iso3", F.year("month_start").alias("year"))
        .agg(F.sum("value").alias("monthly_value"))
    )
    joined_df = annual_totals.join(landed_totals, ["flow", "iso3", "year"], "full")
    return joined_df.withColumn("coverage", try_divide("monthly_value", "annual_value"))
