"""Ingest one reporter's tariffs per partner and commodity.

<landing_dir>/partner_tariffs/reporter=*/partner=*/
<landing_dir>/rejects/partner_tariffs/                invalid responses from the last run
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, contains, lit

from quayledger.ingest.codelists import (
    TARIFF_COUNTRIES,
    find_code_by_name,
    select_codes,
)
from quayledger.ingest.rejects import write_rejects
from quayledger.operators.lineage import cached
from quayledger.operators.lookup import join_lookup
from quayledger.sources.responses import filter_rejected
from quayledger.sources.schemas import HOME_REPORTER
from quayledger.sources.sdmx_xml import observations, parse_data
from quayledger.storage import files
from quayledger.storage.parquet import overwrite_partitions, read_back

ANNUAL = "A"
REPORTED = "Reported"
FIELDS = (
    "freq",
    "reporter",
    "partner",
    "productcode",
    "datatype",
    "time_period",
    "tarifftype",
    "min_rate",
    "max_rate",
    "nbr_lines",
)


@dataclass(frozen=True)
class TariffScope:
    """Filter criteria for the requested tariffs. Nothing is in scope if ``reporter`` is None."""

    reporter: str | None
    partners: DataFrame
    datatype: str

    @classmethod
    def of(
        cls,
        codes: DataFrame,
        reporter_name: str = HOME_REPORTER,
        datatype: str = REPORTED,
    ) -> TariffScope:
        """Build a reporter's scope. Partners are all listed countries whose code is not a substring of its code."""
        reporter = find_code_by_name(codes, TARIFF_COUNTRIES, reporter_name)
        is_reporter = contains(lit(reporter).cast("string"), col("partner"))
        return cls(
            reporter,
            select_codes(codes, TARIFF_COUNTRIES, "partner").filter(~is_reporter),
            datatype,
        )

    def request_key(self) -> Column:
        """Build the tariff request key for a row's ``partner`` and ``productcode``."""
        return concat_ws(
            ".",
            lit(ANNUAL),
            lit(self.reporter),
            "partner",
            "productcode",
            lit(self.datatype),
        )


def ingest_partner_tariffs(
    responses: DataFrame, scope: TariffScope, landing_dir: str
) -> DataFrame:
    """Overwrite only the partner partitions that receive rows, and return all landed rows."""
    with cached(parse_data(filter_tariff_responses(responses))) as parsed:
        write_rejects(filter_rejected(parsed), landing_dir, "partner_tariffs")
        tariffs = filter_tariffs_in_scope(parsed, scope)
        path = files.join(landing_dir, "partner_tariffs")
        overwrite_partitions(tariffs, path, ["reporter", "partner"])
    return read_back(tariffs, path)


def filter_tariff_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(col("dataset") == "partner_tariff")


def filter_tariffs_in_scope(parsed: DataFrame, scope: TariffScope) -> DataFrame:
    """Keep the observations that match ``scope``; the service also returns unrequested ones."""
    observation_rows = observations(
        parsed, FIELDS, keep=["response_id", "fetched_at"]
    ).filter(
        (col("freq") == ANNUAL)
        & (col("reporter") == lit(scope.reporter))
        & (col("datatype") == scope.datatype)
    )
    return join_lookup(observation_rows, scope.partners, ["partner"]).select(
        observation_rows.columns
    )
