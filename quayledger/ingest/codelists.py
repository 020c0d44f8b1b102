"""Ingest the annual service's country, product and indicator codelists into one lookup table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, when

from quayledger.ingest.rejects import write_rejects
from quayledger.operators.frames import deduplicate_by_rank
from quayledger.operators.lineage import cached, materialize
from quayledger.sources.responses import filter_rejected
from quayledger.sources.sdmx_xml import explode_codes, parse_codelists
from quayledger.storage import files
from quayledger.storage.parquet import write_dataset

# Codelist IDs for the trade and tariff indicators, followed by those for the partner tariffs.
INDICATOR_COUNTRIES = "CL_TS_COUNTRY"
INDICATOR_PRODUCTS = "CL_TS_PRODUCTCODE"
INDICATORS = "CL_TS_INDICATOR"
TARIFF_COUNTRIES = "CL_COUNTRY"
TARIFF_PRODUCTS = "CL_PRODUCTCODE"


def ingest_codelists(responses: DataFrame, landing_dir: str) -> DataFrame:
    """Write the lookup table to ``codelists`` and invalid responses to ``rejects/codelists``; return the table."""
    with cached(_parse_codelist_responses(responses)) as parsed:
        write_rejects(filter_rejected(parsed), landing_dir, "codelists")
        return write_dataset(
            _deduplicate_codes(parsed), files.join(landing_dir, "codelists")
        )


def get_current_codes(responses: DataFrame) -> DataFrame:
    """Return the ``(codelist, code, name, language)`` lookup table, materialized for reuse."""
    return materialize(_deduplicate_codes(_parse_codelist_responses(responses)))


def select_codes(
    codes: DataFrame, codelist: str, column: str, names: Iterable[str] | None = None
) -> DataFrame:
    """Select one codelist's codes aliased as ``column``, optionally filtered by ``names``."""
    entries = codes.filter(col("codelist") == codelist)
    if names is not None:
        entries = entries.filter(col("name").isin(list(names)))
    return entries.select(col("code").alias(column))


def find_code_by_name(codes: DataFrame, codelist: str, name: str) -> str | None:
    """Return the smallest code whose name matches exactly, or None."""
    return select_codes(codes, codelist, "code", [name]).agg(F.min("code")).first()[0]


def select_indicators(codes: DataFrame) -> DataFrame:
    """Return ``(dataset, indicator)`` pairs: 'trade' for trade measures, 'tariff' for percentage rates, or both."""
    name = col("name")
    datasets = array(
        when(name.contains("Trade"), "trade"),
        when(name.contains("Tariff") & name.contains("%"), "tariff"),
    )
    return codes.filter(col("codelist") == INDICATORS).select(
        explode(array_compact(datasets)).alias("dataset"),
        col("code").alias("indicator"),
    )


def _parse_codelist_responses(responses: DataFrame) -> DataFrame:
    return parse_codelists(responses.filter(col("dataset") == "codelist"))


def _deduplicate_codes(parsed: DataFrame) -> DataFrame:
    """Keep every code ever listed, using its first occurrence in the latest response that contains it."""
    entries = explode_codes(
        parsed, keep=["request_key", "fetched_at", "response_id"]
    ).withColumns({"codelist": col("request_key"), "earliness": -col("position")})
    rank_columns = ["fetched_at", "response_id", "earliness", "name", "language"]
    return deduplicate_by_rank(entries, ["codelist", "code"], rank_columns).select(
        "codelist", "code", "name", "language"
    )
