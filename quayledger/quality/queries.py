"""Entry points for running data quality checks on the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayledger.ingest import annual, codelists
from quayledger.ingest.partner_tariffs import TariffScope
from quayledger.operators.frames import union_all
from quayledger.quality import cells, consistency, coverage
from quayledger.sources.schemas import HOME_REPORTER, LEVELS
from quayledger.sources.tables import read_table
from quayledger.storage.workspace import output_folder
from quayledger.warehouse.facts import read_detail, read_facts
from quayledger.warehouse.raw import MONTHLY, open_raw
from quayledger.warehouse.staging import VIEWS


def annual_missing_slices(
    spark: SparkSession,
    data_dir: str,
    first_year: int = annual.FIRST_YEAR,
    last_year: int = annual.LAST_YEAR,
) -> DataFrame:
    """Return the annual fetch backlog: expected indicators, products and years for which a reporter has no row."""
    codes = codelists.get_current_codes(read_table(spark, data_dir, "sdmx_responses"))
    indicators = read_table(spark, data_dir, "annual_indicators")
    return coverage.find_missing_annual_slices(
        indicators, codes, range(first_year, last_year + 1)
    )


def partner_tariff_missing_slices(
    spark: SparkSession, data_dir: str, reporter_name: str = HOME_REPORTER
) -> DataFrame:
    """Return the tariff fetch backlog: partners and products without a rate, with their attempt counts."""
    responses = read_table(spark, data_dir, "sdmx_responses")
    codes = codelists.get_current_codes(responses)
    return coverage.find_missing_partner_tariffs(
        responses, codes, TariffScope.of(codes, reporter_name)
    )


def monthly_fetch_coverage(
    spark: SparkSession, data_dir: str, first_year: int = 2020, last_year: int = 2025
) -> DataFrame:
    """Return the fetch status of every flow, level and month: 'landed', 'failed' or 'missing'."""
    responses = read_table(spark, data_dir, "monthly_responses")
    return coverage.compute_fetch_coverage(responses, range(first_year, last_year + 1))


def annual_monthly_coverage(
    spark: SparkSession, data_dir: str, reporter_name: str = HOME_REPORTER
) -> DataFrame:
    """Return landed monthly trade as a fraction of the annual service's total, per flow, partner and year.

    A ``coverage`` well below 1 points to months or commodities that never landed.
    """
    codes = codelists.get_current_codes(read_table(spark, data_dir, "sdmx_responses"))
    reporter = codelists.find_code_by_name(
        codes, codelists.INDICATOR_COUNTRIES, reporter_name
    )
    annual_trade = VIEWS["annual_trade"].apply(
        open_raw(spark, data_dir).raw("annual_trade")
    )
    iso_codes = read_table(spark, data_dir, "country_iso3")
    return coverage.compute_annual_coverage(
        annual_trade, reporter, read_facts(spark, data_dir), iso_codes
    )


def staging_reject_report(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine monthly rows with an unparseable code or amount; in ``strict`` mode, raise if any are found.

    Returns one row per table, column and invalid value, with its count and the months affected.
    """
    tables = _read_monthly_tables(spark, data_dir)
    return cells.build_reject_report(
        cells.quarantine_bad_rows(tables, output_folder(spark, output_dir), strict)
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, '-' placeholders, distinct values and lengths for each column of the six monthly tables."""
    return cells.profile_columns(_read_monthly_tables(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys with multiple detail rows, whether they are exact duplicates or revisions, and their excess value.

    ``versions`` is 1 if the rows are identical.
    """
    tables = _read_monthly_tables(spark, data_dir)
    return union_all(
        consistency.find_duplicate_keys(raw_df, MONTHLY[name])
        for name, raw_df in tables.items()
    )


def district_subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries, commodities and months whose district values do not sum to the published subtotal."""
    return consistency.find_subtotal_mismatches(read_facts(spark, data_dir))


def year_to_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months whose year-to-date value differs from the running total, a sign of missing or revised rows."""
    return consistency.find_year_to_date_mismatches(read_detail(spark, data_dir))


def cross_level_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile yearly trade per flow, country and commodity across the district, port and state tables.

    ``agrees`` is true if all three totals are present and within 1% of the largest.
    """
    return consistency.reconcile_levels(read_detail(spark, data_dir, LEVELS))


def _read_monthly_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    source = open_raw(spark, data_dir)
    return {name: source.raw(name) for name in MONTHLY}
