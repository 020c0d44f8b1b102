"""Declared schemas of the landed tables, and the codes and sentinel values used by the statistics services."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

FLOWS = ("import", "export")
LEVELS = ("hs", "port", "state")
ANNUAL_DATASETS = ("trade", "tariff")

# Codes and sentinel values in the monthly statistics.
NO_CODE = "-"
COUNTRY_LEVEL = "DET"
ALL_DISTRICTS = "TOTAL FOR ALL DISTRICTS"
MISSING_QUANTITY = "M"
SURCHARGED_COUNTRY = "CHINA"

# Codes and sentinel values in the annual statistics.
HOME_REPORTER = "United States"
WORLD = "WLD"
ALL_PRODUCTS = "Total"
GENERAL_RATE_PARTNER = "000"
VALUE_INDICATORS = {"import": "MPRT-TRD-VL", "export": "XPRT-TRD-VL"}
WEIGHTED_TARIFF_INDICATOR = "TRF-WGT-AVG"

# Columns of the monthly tables, all strings, in the order the service returns them.
_TRANSPORT_MODE_COLUMNS = "air_val_mo air_wgt_mo ves_val_mo ves_wgt_mo"
_REQUEST_COLUMNS = "year month summary_lvl comm_lvl"
_IMPORT_COLUMNS = "i_commodity i_commodity_sdesc gen_val_mo"
_EXPORT_COLUMNS = "e_commodity e_commodity_sdesc all_val_mo"
_MONTHLY_COLUMNS = {
    "import_hs": f"""cty_code cty_name district dist_name {_IMPORT_COLUMNS} gen_val_yr con_val_mo con_val_yr
        air_val_mo air_val_yr air_wgt_mo air_wgt_yr cc_mo cc_yr cnt_val_mo cnt_val_yr cnt_wgt_mo cnt_wgt_yr
        gen_qy1_mo gen_qy1_mo_flag gen_qy1_yr gen_qy1_yr_flag gen_qy2_mo gen_qy2_mo_flag gen_qy2_yr
        gen_qy2_yr_flag last_update unit_qy1 unit_qy2 ves_val_mo ves_val_yr ves_wgt_mo ves_wgt_yr
        {_REQUEST_COLUMNS}""",
    "export_hs": f"""cty_code cty_name district dist_name {_EXPORT_COLUMNS} all_val_yr
        air_val_mo air_val_yr air_wgt_mo air_wgt_yr cc_mo cc_yr cnt_val_mo cnt_val_yr cnt_wgt_mo cnt_wgt_yr
        last_update qty_1_mo qty_1_mo_flag qty_1_yr qty_1_yr_flag qty_2_mo qty_2_mo_flag qty_2_yr
        qty_2_yr_flag unit_qy1 unit_qy2 ves_val_mo ves_val_yr ves_wgt_mo ves_wgt_yr {_REQUEST_COLUMNS}""",
    "import_port": f"port port_name cty_code cty_name {_IMPORT_COLUMNS} last_update {_TRANSPORT_MODE_COLUMNS} {_REQUEST_COLUMNS}",
    "export_port": f"port port_name cty_code cty_name {_EXPORT_COLUMNS} last_update {_TRANSPORT_MODE_COLUMNS} {_REQUEST_COLUMNS}",
    "import_state": f"state cty_code cty_name {_IMPORT_COLUMNS} last_update {_TRANSPORT_MODE_COLUMNS} {_REQUEST_COLUMNS}",
    "export_state": f"state cty_code cty_name {_EXPORT_COLUMNS} last_update {_TRANSPORT_MODE_COLUMNS} {_REQUEST_COLUMNS}",
}


def require_one_of(value: str, allowed: Iterable[str], label: str) -> str:
    """Return ``value``, or raise ValueError if it is not in ``allowed``."""
    if value not in allowed:
        raise ValueError(
            f"Unknown {label} {value!r}; expected one of {', '.join(allowed)}"
        )
    return value


def string_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{column} string" for column in columns)


def column_types(schema: str) -> dict[str, str]:
    """Map column names to types for a flat DDL schema such as 'year int, value double', without a SparkSession."""
    return dict(column.split() for column in schema.split(","))


@dataclass(frozen=True)
class FlowColumns:
    """Flow-specific column names for the fields shared by imports and exports."""

    commodity: str
    description: str
    value_mo: str
    value_yr: str
    quantity_mo: str


FLOW_COLUMNS = {
    "import": FlowColumns(
        "i_commodity", "i_commodity_sdesc", "gen_val_mo", "gen_val_yr", "gen_qy1_mo"
    ),
    "export": FlowColumns(
        "e_commodity", "e_commodity_sdesc", "all_val_mo", "all_val_yr", "qty_1_mo"
    ),
}
LOCATION_COLUMNS = {"hs": "district", "port": "port", "state": "state"}


@dataclass(frozen=True)
class MonthlyTable:
    """A monthly trade table for one flow, broken down by customs district ('hs'), port or state."""

    flow: str
    level: str

    def __post_init__(self) -> None:
        require_one_of(self.flow, FLOWS, "data type")
        require_one_of(self.level, LEVELS, "level")

    @property
    def name(self) -> str:
        return f"{self.flow}_{self.level}"

    @property
    def columns(self) -> list[str]:
        return _MONTHLY_COLUMNS[self.name].split()

    @property
    def own(self) -> FlowColumns:
        return FLOW_COLUMNS[self.flow]


MONTHLY_TABLES = tuple(MonthlyTable(flow, level) for level in LEVELS for flow in FLOWS)

SCHEMAS = {
    **{table.name: string_schema(table.columns) for table in MONTHLY_TABLES},
    "monthly_responses": """response_id bigint, pull_id bigint, flow string, geo_level string, req_year int,
        req_month int, commodity_prefix string, fetched_at timestamp, http_status int, body string""",
    "sdmx_responses": """response_id bigint, dataset string, request_key string, fetched_at timestamp,
        http_status int, body string""",
    "annual_indicators": """dataset string, freq string, reporter string, partner string, productcode string,
        indicator string, time_period string, datasource string, obs_value double""",
    "tariff_schedule": """hts8 string, brief_description string, mfn_text_rate string, mfn_ad_val_rate double,
        mfn_specific_rate double, mfn_other_rate double, begin_effect_date string, end_effective_date string,
        additional_duty string, quantity_1_code string, col2_text_rate string""",
    "tariff_crosswalk": "hts8 string, mapped_99_code string",
    "country_iso3": "name string, iso3 string",
}
