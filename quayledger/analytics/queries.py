"""Trade analytics queries over the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayledger.analytics import estimates, prices, rankings, series, sourcing
from quayledger.sources.schemas import SURCHARGED_COUNTRY
from quayledger.warehouse.facts import read_detail, read_imports, read_trade


def top_commodities(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the ``top`` commodities by value for each flow and year, with their share of total trade."""
    return rankings.rank_commodities(read_trade(spark, data_dir), top)


def top_partners(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` countries by imports plus exports for each year, and where they stood the year before."""
    return rankings.rank_partners(read_trade(spark, data_dir), top)


def commodity_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up value and country count per flow and year to two-, four- and six-digit codes and to 'ALL'."""
    return rankings.compute_hierarchy_totals(read_trade(spark, data_dir))


def port_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ports per flow and year, with their transport mode breakdown, tonnage and top chapter."""
    return rankings.rank_ports(read_trade(spark, data_dir, ["port"]))


def state_export_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure export specialisation as location quotients per year, state and commodity."""
    return rankings.compute_location_quotients(
        read_trade(spark, data_dir, ["state"], ["export"])
    )


def trade_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exports minus imports per country, chapter and month, with the year-to-date balance."""
    return series.compute_trade_balances(read_trade(spark, data_dir))


def import_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled monthly imports per commodity, with a rolling 12-month sum and year-over-year growth."""
    return series.compute_trends(read_imports(spark, data_dir))


def supply_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run of consecutive months in which a country supplied a commodity, flagged if ongoing."""
    return series.find_supply_spells(read_imports(spark, data_dir))


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure supply risk per commodity and year: country count, Herfindahl index and top supplier shares."""
    return sourcing.compute_supplier_concentration(read_imports(spark, data_dir))


def supplier_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise product-mix similarity between supplier countries per year, to identify substitutes."""
    return sourcing.compute_supplier_overlap(read_imports(spark, data_dir))


def trade_diversion(
    spark: SparkSession,
    data_dir: str,
    country: str = SURCHARGED_COUNTRY,
    year: int = 2025,
    first_month: int = 2,
) -> DataFrame:
    """Compare market shares in ``year`` with the prior year for the commodities that ``country`` supplied.

    Returns one row per commodity and supplier country. Both periods start at ``first_month``, the month the
    blanket duties took effect.
    """
    return sourcing.compute_trade_diversion(
        read_imports(spark, data_dir), country, year, first_month
    )


def import_growth_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the yearly change in imports from each country into new, discontinued and continuing commodities."""
    return sourcing.compute_growth_margins(read_imports(spark, data_dir))


def import_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly import price index per chapter, starting at 100."""
    return prices.compute_chained_index(read_imports(spark, data_dir))


def unit_value_outliers(
    spark: SparkSession, data_dir: str, factor: float = 10, min_peers: int = 5
) -> DataFrame:
    """Find import rows priced over ``factor`` times above or below their peer median, usually a quantity error."""
    return prices.find_unit_value_outliers(
        read_imports(spark, data_dir), factor, min_peers
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's distinct (port, commodity) pair count, per flow and year and for 'ALL' years."""
    return estimates.estimate_distinct_routes(read_detail(spark, data_dir, ["port"]))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of row values per flow, chapter and year."""
    return estimates.estimate_value_quantiles(read_trade(spark, data_dir))


def approx_busy_lanes(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Return the (country, port) pairs that each account for at least ``min_share`` of all import rows."""
    return estimates.find_frequent_lanes(
        read_detail(spark, data_dir, ["port"], ["import"]), min_share
    )
