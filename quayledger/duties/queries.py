"""Duty analysis queries over the landed tables or the warehouse in ``data_dir``.

``events`` lists the blanket duties as (date, level) pairs, and rates are unknown after ``cutoff``. Both default to the
values the warehouse was loaded with or, for landed tables, to the 2025 duties and the end of that year.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayledger.duties import monthly, partners, yearly
from quayledger.ingest.codelists import TARIFF_COUNTRIES, get_current_codes
from quayledger.ingest.partner_tariffs import (
    TariffScope,
    filter_tariff_responses,
    filter_tariffs_in_scope,
)
from quayledger.sources.schemas import HOME_REPORTER
from quayledger.sources.sdmx_xml import parse_data
from quayledger.sources.tables import read_table
from quayledger.tariffs.blanket import Events
from quayledger.warehouse.facts import read_imports
from quayledger.warehouse.raw import open_raw, open_tariff


def estimated_duty(
    spark: SparkSession,
    data_dir: str,
    events: Events | None = None,
    cutoff: date | str | None = None,
) -> DataFrame:
    """Estimate the duty on imports from the surcharged country per commodity and month, by duty type.

    Rates come from the corrected timeline. Rows without a rate are kept with null duties.
    """
    return monthly.read_duties(spark, data_dir, events, cutoff).drop("chapter")


def blanket_duty_scenarios(
    spark: SparkSession,
    data_dir: str,
    scenarios: Mapping[str, Events] = monthly.SCENARIOS,
    cutoff: date | str | None = None,
) -> DataFrame:
    """Estimate the duty on the same imports under alternative blanket duties, per scenario, chapter and month.

    ``scenarios`` maps a name to a list of (date, level) events. Import values are held fixed.
    """
    return monthly.compute_scenario_duties(
        monthly.read_duties(spark, data_dir, cutoff=cutoff), scenarios
    )


def state_tariff_exposure(
    spark: SparkSession,
    data_dir: str,
    events: Events | None = None,
    cutoff: date | str | None = None,
) -> DataFrame:
    """Compute duty per state and month, relative to the state's dutiable imports and to its total imports."""
    return monthly.compute_state_exposure(
        read_imports(spark, data_dir, "state"),
        open_tariff(spark, data_dir, events, cutoff),
    )


def tariff_change_impact(
    spark: SparkSession,
    data_dir: str,
    first: date | str = date(2020, 4, 1),
    last: date | str = date(2025, 10, 1),
    months: int = 3,
    events: Events | None = None,
    cutoff: date | str | None = None,
) -> DataFrame:
    """Compare imports before and after each commodity rate change, with other countries as the control group."""
    imports = read_imports(spark, data_dir)
    tariff = open_tariff(spark, data_dir, events, cutoff)
    return monthly.compute_rate_change_impact(imports, tariff, first, last, months)


def timeline_correction_effects(
    spark: SparkSession,
    data_dir: str,
    events: Events | None = None,
    cutoff: date | str | None = None,
) -> DataFrame:
    """Return imports whose rate differs under the corrected timeline, for review before reports switch to it."""
    source = open_raw(spark, data_dir)
    published, corrected = (
        source.tariff(is_corrected).under(events, cutoff)
        for is_corrected in (False, True)
    )
    return monthly.compute_correction_effects(
        read_imports(spark, data_dir), published, corrected
    )


def specific_duty_equivalents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ad valorem equivalents of per-unit duties, which the timeline omits, per commodity, unit and year."""
    schedule = read_table(spark, data_dir, "tariff_schedule")
    return yearly.compute_ad_valorem_equivalents(
        read_imports(spark, data_dir), schedule
    )


def annual_tariff_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the import-weighted tariff and implied duty per reporter, partner and year."""
    return yearly.compute_tariff_burden(
        read_table(spark, data_dir, "annual_indicators")
    )


def preference_margins(
    spark: SparkSession, data_dir: str, reporter_name: str = HOME_REPORTER
) -> DataFrame:
    """Compute each partner's saving against the general rate, in percentage points, per product and year."""
    return yearly.compute_preference_margins(
        _read_partner_rates(spark, data_dir, reporter_name)[0]
    )


def partner_duty_estimates(
    spark: SparkSession, data_dir: str, reporter_name: str = HOME_REPORTER
) -> DataFrame:
    """Estimate ordinary duty and savings from preferential rates per country, commodity and year."""
    return partners.compute_partner_duties(
        read_imports(spark, data_dir),
        *_read_partner_rates(spark, data_dir, reporter_name),
    )


def _read_partner_rates(
    spark: SparkSession, data_dir: str, reporter_name: str
) -> tuple[DataFrame, DataFrame]:
    """Return the reporter's latest tariff rates and the country codelist they reference."""
    responses = read_table(spark, data_dir, "sdmx_responses")
    codes = get_current_codes(responses)
    tariffs = filter_tariffs_in_scope(
        parse_data(filter_tariff_responses(responses)),
        TariffScope.of(codes, reporter_name),
    )
    return yearly.get_latest_rates(tariffs), codes.filter(
        codes.codelist == TARIFF_COUNTRIES
    )
