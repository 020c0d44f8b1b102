"""Filtered, paginated queries over the staged data, one function per API endpoint.

Rows are ordered by all their columns, so successive pages neither overlap nor skip rows; ``row_no`` is a
row's position in that order. Filters that are None, empty or zero are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quayledger.functions.parsing import integer
from quayledger.operators.paging import page, prune_to_page_sections
from quayledger.serving.slices import Code, annual_slice, month_tallies, monthly_slice
from quayledger.sources.schemas import NO_CODE, MonthlyTable
from quayledger.warehouse.facts import typed_facts
from quayledger.warehouse.raw import RawSource
from quayledger.warehouse.staging import VIEWS

DEFAULT_LIMIT = 10


def indicator_page(
    source: RawSource,
    data_type: str = "trade",
    partner: str | None = None,
    year: Code = None,
    limit: int = DEFAULT_LIMIT,
    offset: int = 0,
) -> DataFrame:
    """Return a page of annual 'trade' or 'tariff' indicators."""
    indicators_df = annual_slice(source, data_type, partner, year)
    return page(indicators_df, indicators_df.columns, limit, offset)


def commodity_page(
    source: RawSource,
    data_type: str = "import",
    country_name: str | None = None,
    year: Code = None,
    month: Code = None,
    limit: int = DEFAULT_LIMIT,
    offset: int = 0,
    detail_only: bool = False,
) -> DataFrame:
    """Return a page of total trade values by commodity and description.

    By default every matching row is summed, so the service's own subtotal rows inflate the totals.
    Set ``detail_only`` to exclude them and avoid double counting.
    """
    table = MonthlyTable(data_type, "hs")
    facts_df = typed_facts(
        monthly_slice(source, table, country_name, year, month), table
    )
    if detail_only:
        facts_df = facts_df.filter("is_detail")
    totals_df = facts_df.groupBy("commodity", "description").agg(
        F.sum("value_mo").alias("total_value")
    )
    return page(totals_df, ["commodity", "description"], limit, offset).fillna(NO_CODE)


def port_page(
    source: RawSource,
    data_type: str = "import",
    country_name: str | None = None,
    year: Code = None,
    limit: int = DEFAULT_LIMIT,
    offset: int = 0,
) -> DataFrame:
    """Return a page of monthly imports or exports by port."""
    table = MonthlyTable(data_type, "port")
    raw_df, counts_df = (
        read(source, table, country_name, year)
        for read in (monthly_slice, month_tallies)
    )
    return _location_page(raw_df, counts_df, table, "port", limit, offset)


def state_page(
    source: RawSource,
    data_type: str = "import",
    country_name: str | None = None,
    year: Code = None,
    state: str | None = None,
    limit: int = DEFAULT_LIMIT,
    offset: int = 0,
) -> DataFrame:
    """Return a page of monthly imports or exports by state."""
    table = MonthlyTable(data_type, "state")
    raw_df, counts_df = (
        read(source, table, country_name, year, state=state)
        for read in (monthly_slice, month_tallies)
    )
    return _location_page(raw_df, counts_df, table, "state_id", limit, offset)


def _location_page(
    raw_df: DataFrame,
    counts_df: DataFrame | None,
    table: MonthlyTable,
    location_column: str,
    limit: int,
    offset: int,
) -> DataFrame:
    """Paginate port or state rows with the same columns for both flows. Codes are strings, with '-' for null."""
    pruned_df, skipped_count = prune_to_page_sections(
        raw_df,
        {name: integer(name) for name in ("year", "month")},
        limit,
        offset,
        counts_df,
    )
    staged_df = (
        VIEWS[table.name]
        .apply(pruned_df)
        .selectExpr(
            f"{table.flow}_year AS year",
            f"{table.flow}_month AS month",
            location_column,
            "cty_code",
            "cty_name",
            f"{table.own.commodity} AS commodity",
            f"{table.own.description} AS description",
            f"{table.own.value_mo} AS value_mo",
            "air_val_mo",
            "air_wgt_mo",
            "ves_val_mo",
            "ves_wgt_mo",
            "summary_lvl",
            "comm_lvl",
        )
    )
    string_casts = {
        column: col(column).cast("string") for column in (location_column, "cty_code")
    }
    page_df = page(
        staged_df, staged_df.columns, limit, offset - skipped_count
    ).withColumn("row_no", col("row_no") + skipped_count)
    return page_df.withColumns(string_casts).fillna(NO_CODE)
