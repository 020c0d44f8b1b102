"""Apply request filters to the raw tables.

Filters are compared with the stored strings before any column is parsed. This enables partition pruning by
year and Parquet predicate pushdown, which filtering on a parsed column would prevent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayledger.operators.frames import apply_optional_filters
from quayledger.sources.schemas import ANNUAL_DATASETS, MonthlyTable, require_one_of
from quayledger.warehouse.raw import RawSource
from quayledger.warehouse.staging import VIEWS

Code = int | str | None


def monthly_slice(
    source: RawSource,
    table: MonthlyTable,
    country_name: str | None = None,
    year: Code = None,
    month: Code = None,
    commodity: Code = None,
    state: str | None = None,
) -> DataFrame:
    """Return the matching raw rows of a monthly table. Filters that are None, empty or zero are ignored."""
    return _apply_filters(
        source.raw(table.name), table, country_name, year, month, commodity, state
    )


def month_tallies(
    source: RawSource,
    table: MonthlyTable,
    country_name: str | None,
    year: Code,
    state: str | None = None,
) -> DataFrame | None:
    """Return the precomputed row counts for a ``monthly_slice``, or None if the source has none."""
    counts_df = source.stored(f"months_{table.name}")
    return (
        None
        if counts_df is None
        else _apply_filters(counts_df, table, country_name, year, None, None, state)
    )


def _apply_filters(
    df: DataFrame,
    table: MonthlyTable,
    country: str | None,
    year: Code,
    month: Code,
    commodity: Code,
    state: Code,
) -> DataFrame:
    return apply_optional_filters(
        df,
        cty_name=country,
        year=digits(year, 4),
        month=digits(month, 2),
        state=state,
        **{table.own.commodity: digits(commodity, 6)},
    )


def annual_slice(
    source: RawSource, data_type: str, partner: str | None = None, year: Code = None
) -> DataFrame:
    """Return staged annual 'trade' or 'tariff' rows, with the indicator column renamed to ``indicator``."""
    table = f"annual_{require_one_of(data_type, ANNUAL_DATASETS, 'data type')}"
    filtered_df = apply_optional_filters(
        source.raw(table), partner=partner, time_period=digits(year, 4)
    )
    return (
        VIEWS[table]
        .apply(filtered_df)
        .withColumnRenamed(f"{data_type}_indicator", "indicator")
    )


def digits(code: Code, width: int) -> str | None:
    """Zero-pad a code to its stored width. Return None if it is missing, empty or zero (as a number or string)."""
    return str(code).zfill(width) if str(code or "").strip("0") else None
