"""Schemas of the staged views. Raw columns not listed here are dropped."""

from __future__ import annotations

# Maps renamed staged columns to their raw column names.
RAW_NAMES = {
    "import_year": "year",
    "import_month": "month",
    "export_year": "year",
    "export_month": "month",
    "state_id": "state",
    "partner_cty": "partner",
    "trade_indicator": "indicator",
    "tariff_indicator": "indicator",
    "date_tariff": "month",
}

_TRANSPORT_MODE_COLUMNS = (
    "air_val_mo double, air_wgt_mo double, ves_val_mo double, ves_wgt_mo double"
)
_IMPORT_COLUMNS = f"""i_commodity int, i_commodity_sdesc string, gen_val_mo double, {_TRANSPORT_MODE_COLUMNS},
    summary_lvl string, comm_lvl string, import_year int, import_month int"""
_EXPORT_COLUMNS = f"""e_commodity int, e_commodity_sdesc string, all_val_mo double, {_TRANSPORT_MODE_COLUMNS},
    summary_lvl string, comm_lvl string, export_year int, export_month int"""

# Container amounts, quantities and yearly vessel amounts are numeric for exports but remain strings for imports.
STAGED_SCHEMAS = {
    "import_hs": f"""cty_code int, cty_name string, district int, dist_name string,
        gen_val_yr double, air_val_yr double, air_wgt_yr double, {_IMPORT_COLUMNS}, cc_mo string, cc_yr string,
        cnt_val_mo string, cnt_val_yr string, cnt_wgt_mo string, cnt_wgt_yr string, last_update string,
        gen_qy1_mo string, gen_qy1_mo_flag string, gen_qy1_yr string, gen_qy1_yr_flag string,
        gen_qy2_mo string, gen_qy2_mo_flag string, gen_qy2_yr string, gen_qy2_yr_flag string,
        unit_qy1 string, unit_qy2 string, ves_val_yr string, ves_wgt_yr string""",
    "export_hs": """cty_code int, cty_name string, district int, dist_name string,
        all_val_yr double, air_val_yr double, air_wgt_yr double,
        e_commodity int, e_commodity_sdesc string, all_val_mo double, air_val_mo double, air_wgt_mo double,
        summary_lvl string, comm_lvl string, export_year int, export_month int, cc_mo string, cc_yr string,
        cnt_val_mo double, cnt_val_yr double, cnt_wgt_mo double, cnt_wgt_yr double, last_update string,
        qty_1_mo double, qty_1_mo_flag string, qty_1_yr double, qty_1_yr_flag string,
        qty_2_mo double, qty_2_mo_flag string, qty_2_yr double, qty_2_yr_flag string,
        unit_qy1 string, unit_qy2 string,
        ves_val_mo double, ves_val_yr double, ves_wgt_mo double, ves_wgt_yr double""",
    "import_port": f"port int, cty_code int, cty_name string, {_IMPORT_COLUMNS}",
    "export_port": f"port int, cty_code int, cty_name string, {_EXPORT_COLUMNS}",
    "import_state": f"state_id string, cty_code int, cty_name string, {_IMPORT_COLUMNS}",
    "export_state": f"state_id string, cty_code int, cty_name string, {_EXPORT_COLUMNS}",
    "annual_trade": """freq string, reporter string, partner_cty string, productcode string,
        trade_indicator string, time_period int, datasource string, obs_value double""",
    "annual_tariff": """freq string, reporter string, partner_cty string, productcode string,
        tariff_indicator string, time_period int, datasource string, obs_value double""",
    "tariff_timeline": """hts6 int, date_tariff timestamp,
        base_mfn_rate double, surcharge_rate double, effective_ad_val_rate double""",
}
