"""Ingest the annual trade and tariff indicators into two Parquet datasets.

<landing_dir>/annual_indicators/dataset=trade/
<landing_dir>/annual_indicators/dataset=tariff/
<landing_dir>/rejects/annual_indicators/         invalid responses from the last run
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayledger.ingest.codelists import (
    INDICATOR_COUNTRIES,
    find_code_by_name,
    select_indicators,
)
from quayledger.ingest.rejects import write_rejects
from quayledger.operators.lineage import cached
from quayledger.operators.lookup import join_lookup
from quayledger.sources.responses import filter_rejected
from quayledger.sources.schemas import ANNUAL_DATASETS, string_schema
from quayledger.sources.sdmx_xml import observations, parse_data
from quayledger.storage import files
from quayledger.storage.parquet import write_dataset

FIRST_YEAR, LAST_YEAR = 2017, 2025
KEY_FIELDS = ("freq", "reporter", "partner", "productcode", "indicator", "time_period")
FIELDS = (*KEY_FIELDS, "datasource", "obs_note")
LANDED_SCHEMA = f"""response_id bigint, dataset string, {string_schema(FIELDS)}, obs_value double,
    other_fields map<string, string>"""


def ingest_annual(
    responses: DataFrame,
    codes: DataFrame,
    landing_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    reporter_name: str | None = None,
) -> DataFrame:
    """Overwrite both datasets with observations in the year range for the indicators selected from the codelist.

    Raises ValueError if ``reporter_name`` is not in the codelist, because the run would empty both datasets.
    """
    in_scope = col("time_period").isin(
        [str(year) for year in range(first_year, last_year + 1)]
    )
    if reporter_name:
        reporter = find_code_by_name(codes, INDICATOR_COUNTRIES, reporter_name)
        if reporter is None:
            raise ValueError(
                f"{INDICATOR_COUNTRIES} has no reporter named {reporter_name!r}"
            )
        in_scope &= col("reporter") == reporter

    with cached(parse_indicators(responses)) as parsed:
        write_rejects(filter_rejected(parsed), landing_dir, "annual_indicators")
        observation_rows = observations(
            parsed, FIELDS, keep=["response_id", "dataset"]
        ).filter(in_scope)
        selected_rows = join_lookup(
            observation_rows, select_indicators(codes), ["dataset", "indicator"]
        ).select(observation_rows.columns)
        return write_dataset(
            selected_rows, files.join(landing_dir, "annual_indicators"), ["dataset"]
        )


def read_landed_annual(spark: SparkSession, landing_dir: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).parquet(
        files.join(landing_dir, "annual_indicators")
    )


def parse_indicators(responses: DataFrame) -> DataFrame:
    return parse_data(responses.filter(col("dataset").isin(*ANNUAL_DATASETS)))
