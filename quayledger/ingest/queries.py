"""Entry points that run the ingest jobs on the response tables in ``data_dir``.

Each job writes under ``output_dir`` (default: a new directory) and returns the written data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quayledger.ingest import annual, codelists, monthly, partner_tariffs
from quayledger.sources.monthly_json import with_common_columns
from quayledger.sources.schemas import HOME_REPORTER
from quayledger.sources.tables import read_table
from quayledger.storage.workspace import output_folder


def monthly_trade_ingest(
    spark: SparkSession,
    data_dir: str,
    flows: Iterable[str] | None = None,
    levels: Iterable[str] | None = None,
    years: Iterable[int] | None = None,
    output_dir: str | None = None,
    prefixes: Sequence[str] = monthly.PREFIXES,
) -> DataFrame:
    """Parse the JSON of complete monthly pulls into Parquet, partitioned by flow, level and year.

    Returns one row per landed data row (``response_id``, ``row_no``), still as strings, with ``place``, ``commodity``,
    ``description`` and ``value_mo`` mapped from the source columns for the row's flow and level. A pull is complete
    when each of the commodity ``prefixes`` has a valid response; add '0*' if the fetch includes chapters 01 to 09.
    """
    responses = read_table(spark, data_dir, "monthly_responses")
    landed = monthly.ingest_monthly(
        responses, output_folder(spark, output_dir), flows, levels, years, prefixes
    )
    return with_common_columns(landed).select(
        "response_id",
        "row_no",
        "flow",
        "geo_level",
        "year",
        "month",
        "summary_lvl",
        "place",
        "cty_code",
        "cty_name",
        "commodity",
        "description",
        "value_mo",
        "air_wgt_mo",
    )


def discarded_pulls(
    spark: SparkSession, data_dir: str, prefixes: Sequence[str] = monthly.PREFIXES
) -> DataFrame:
    """List the pulls that are discarded because a request failed or was never sent.

    Returns one row per pull, with the reason and the commodity prefixes to refetch.
    """
    validated = monthly.validate(read_table(spark, data_dir, "monthly_responses"))
    return monthly.get_incomplete_pulls(
        monthly.summarize_pulls(validated, prefixes=prefixes), prefixes
    )


def annual_indicator_ingest(
    spark: SparkSession,
    data_dir: str,
    first_year: int = annual.FIRST_YEAR,
    last_year: int = annual.LAST_YEAR,
    reporter_name: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse the annual XML responses into a trade dataset and a tariff dataset.

    Returns one row per observation, limited to the requested years and to indicators that the codelist identifies
    as trade measures or percentage tariffs.
    """
    responses = read_table(spark, data_dir, "sdmx_responses")
    codes = codelists.get_current_codes(responses)
    landing_dir = output_folder(spark, output_dir)
    landed = annual.ingest_annual(
        responses, codes, landing_dir, first_year, last_year, reporter_name
    )
    return landed.drop("obs_note", "other_fields")


def partner_tariff_ingest(
    spark: SparkSession,
    data_dir: str,
    reporter_name: str = HOME_REPORTER,
    datatype: str = partner_tariffs.REPORTED,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the tariffs that one reporter charges each partner, partitioned by partner.

    Returns one row per observation; rates are in percent.
    """
    responses = read_table(spark, data_dir, "sdmx_responses")
    scope = partner_tariffs.TariffScope.of(
        codelists.get_current_codes(responses), reporter_name, datatype
    )
    landed = partner_tariffs.ingest_partner_tariffs(
        responses, scope, output_folder(spark, output_dir)
    )
    return landed.drop("fetched_at", "other_fields")


def codelist_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the name lookup table for the annual service's country, product and indicator codes.

    Returns one row per codelist and code, with the name from the latest response that contains the code.
    """
    responses = read_table(spark, data_dir, "sdmx_responses")
    return codelists.ingest_codelists(responses, output_folder(spark, output_dir))
