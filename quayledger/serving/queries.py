"""Paginated and dashboard queries over ``data_dir``, which is a warehouse or a directory of landed tables.

The page queries run a batch of requests, numbered from 1. Each request holds the keyword arguments for one
function in ``pages``; the default batches are typical API calls.

The time series queries select a commodity by code or by ``name``. ``events`` and ``cutoff`` override the
tariff release.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, regexp_replace

from quayledger.ingest.codelists import TARIFF_PRODUCTS, get_current_codes
from quayledger.operators.frames import union_all
from quayledger.serving import annual_charts, monthly_charts, pages
from quayledger.serving.annual_charts import SHARE_THRESHOLD
from quayledger.serving.names import resolve_commodity_code, search
from quayledger.serving.slices import Code
from quayledger.session import run_concurrently
from quayledger.sources.schemas import SURCHARGED_COUNTRY
from quayledger.sources.tables import read_table
from quayledger.tariffs.blanket import Events
from quayledger.warehouse.dimensions import description_history
from quayledger.warehouse.facts import read_facts
from quayledger.warehouse.raw import RawSource, open_raw

Requests = Sequence[Mapping[str, object]]

INDICATOR_REQUESTS = (
    {"data_type": "trade"},
    {"data_type": "tariff", "partner": "WLD", "year": 2022, "offset": 10},
    {"data_type": "trade", "partner": "", "year": 2021, "limit": 200, "offset": 50},
)
COMMODITY_REQUESTS = (
    {"data_type": "import"},
    {"data_type": "export", "year": 2024, "limit": 500, "offset": 5},
    {
        "data_type": "import",
        "country_name": "CHINA",
        "year": 2025,
        "month": 1,
        "limit": 100,
    },
)
PORT_REQUESTS = (
    {"data_type": "import"},
    {
        "data_type": "import",
        "country_name": "CHINA",
        "year": 2024,
        "limit": 100,
        "offset": 5,
    },
    {"data_type": "export", "year": 2025, "limit": 200, "offset": 40},
)
STATE_REQUESTS = (
    {"data_type": "import"},
    {
        "data_type": "import",
        "country_name": "CHINA",
        "state": "JZ",
        "limit": 100,
        "offset": 5,
    },
    {"data_type": "export", "year": 2025, "state": "", "limit": 200, "offset": 40},
)
SAMPLE_NAMES = ("Type", "of", "wide, 12")


def annual_indicator_page(
    spark: SparkSession, data_dir: str, requests: Requests = INDICATOR_REQUESTS
) -> DataFrame:
    """Return pages of annual trade or tariff observations, filtered by partner and year."""
    return _run_requests(pages.indicator_page, open_raw(spark, data_dir), requests)


def commodity_totals_page(
    spark: SparkSession, data_dir: str, requests: Requests = COMMODITY_REQUESTS
) -> DataFrame:
    """Return pages of total trade value per commodity, filtered by flow, country, year and month."""
    return _run_requests(pages.commodity_page, open_raw(spark, data_dir), requests)


def port_trade_page(
    spark: SparkSession, data_dir: str, requests: Requests = PORT_REQUESTS
) -> DataFrame:
    """Return pages of monthly trade by port, filtered by flow, country and year."""
    return _run_requests(pages.port_page, open_raw(spark, data_dir), requests)


def state_trade_page(
    spark: SparkSession, data_dir: str, requests: Requests = STATE_REQUESTS
) -> DataFrame:
    """Return pages of monthly trade by state, filtered by flow, country, year and state."""
    return _run_requests(pages.state_page, open_raw(spark, data_dir), requests)


def product_shares(
    spark: SparkSession,
    data_dir: str,
    threshold: float = SHARE_THRESHOLD,
    year: Code = None,
    flow: str | None = None,
    product_class: str | None = None,
) -> DataFrame:
    """Return each product group's percentage share of annual trade with the world.

    Shares are computed per reporter, year, flow and product class. Groups below ``threshold`` percent
    are combined into 'Others'.
    """
    trade_df = annual_charts.world_trade(
        open_raw(spark, data_dir), year, flow, product_class
    )
    return annual_charts.shares_with_others(trade_df, threshold)


def import_export_comparison(
    spark: SparkSession,
    data_dir: str,
    threshold: float = SHARE_THRESHOLD,
    year: Code = None,
) -> DataFrame:
    """Return bar chart data comparing imports and exports by HS chapter range, per reporter and year."""
    return annual_charts.compare_flows(
        product_shares(spark, data_dir, threshold, year, product_class="HS")
    )


def annual_trade_summary(
    spark: SparkSession, data_dir: str, year: Code = None
) -> DataFrame:
    """Return the dashboard KPIs, total imports and total exports, per reporter and year."""
    trade_df = annual_charts.world_trade(
        open_raw(spark, data_dir), year, product_class="HS"
    )
    return annual_charts.headline_totals(trade_df)


def country_volume_map(
    spark: SparkSession,
    data_dir: str,
    flow: str | None = None,
    year: Code = None,
    month: Code = None,
    iso_dir: str | None = None,
) -> DataFrame:
    """Return world map data: one row per flow, month and country name, with ISO code and log-scaled value.

    ``iso_dir`` is the directory containing ``country_iso3``, for a warehouse without a serving layer.
    """
    source = open_raw(spark, data_dir)
    iso_codes_df = source.stored("country_iso3")
    if iso_dir or iso_codes_df is None:
        iso_codes_df = read_table(spark, iso_dir or data_dir, "country_iso3")
    return monthly_charts.country_volumes(source, iso_codes_df, flow, year, month)


def commodity_name_search(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Search current and historical commodity descriptions for the words in ``names``, best match first.

    By default, search for a few common words and every product name from the annual service, which maps that
    service's names to the monthly codes.
    """
    names_array = lit(list(SAMPLE_NAMES if names is None else names)).cast(
        "array<string>"
    )
    search_terms_df = spark.range(1).select(explode(names_array))
    if names is None:
        codes_df = get_current_codes(read_table(spark, data_dir, "sdmx_responses"))
        products_df = codes_df.filter(col("codelist") == TARIFF_PRODUCTS).dropna(
            subset="name"
        )
        search_terms_df = search_terms_df.union(
            products_df.select(regexp_replace("name", r"(?s)\A.*? -- ", ""))
        )
    return search(
        description_history(read_facts(spark, data_dir)), search_terms_df.toDF("name")
    )


def commodity_monthly_series(
    spark: SparkSession,
    data_dir: str,
    country: str = SURCHARGED_COUNTRY,
    commodity: Code = None,
    name: str | None = None,
) -> DataFrame:
    """Return imports from one country per commodity and month, sorted by month if a commodity is given."""
    commodity = _resolve_commodity(spark, data_dir, commodity, name)
    series_df = monthly_charts.import_series(
        open_raw(spark, data_dir), country, commodity
    )
    return monthly_charts.sort_series_by_month(series_df) if commodity else series_df


def commodity_tariff_series(
    spark: SparkSession,
    data_dir: str,
    commodity: Code = None,
    since: date | str | None = None,
    name: str | None = None,
    events: Events | None = None,
    cutoff: date | str | None = None,
) -> DataFrame:
    """Return ordinary and effective tariffs per commodity and month, sorted by month if a commodity is given."""
    commodity = _resolve_commodity(spark, data_dir, commodity, name)
    series_df = monthly_charts.tariff_series(
        open_raw(spark, data_dir), commodity, since, events, cutoff
    )
    return monthly_charts.sort_series_by_month(series_df) if commodity else series_df


def trade_vs_tariff(
    spark: SparkSession,
    data_dir: str,
    commodity: Code = None,
    name: str | None = None,
    events: Events | None = None,
    cutoff: date | str | None = None,
) -> DataFrame:
    """Return line chart data comparing imports from the surcharged country with the tariff applied to them.

    There is one row per commodity and month present in either series, starting at the commodity's first import.
    ``axis_max`` is the upper bound of the chart's percent axis.
    """
    source = open_raw(spark, data_dir)
    commodity = _resolve_commodity(spark, data_dir, commodity, name)
    tariffs_df = monthly_charts.tariff_series(
        source, commodity, events=events, cutoff=cutoff
    )
    return monthly_charts.align_series(
        monthly_charts.import_series(source, commodity=commodity), tariffs_df
    )


def _resolve_commodity(
    spark: SparkSession, data_dir: str, commodity: Code, name: str | None
) -> Code:
    if commodity and name:
        raise ValueError("Give a commodity's code or its name, not both")
    return (
        resolve_commodity_code(description_history(read_facts(spark, data_dir)), name)
        if name
        else commodity
    )


def _run_requests(
    endpoint: Callable[..., DataFrame], source: RawSource, requests: Requests
) -> DataFrame:
    results = run_concurrently(
        source.spark, lambda request: endpoint(source, **request), requests
    )
    return union_all(
        df.select(lit(request_no).alias("request"), "*")
        for request_no, df in enumerate(results, start=1)
    )
