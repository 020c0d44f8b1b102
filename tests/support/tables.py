"""Helpers for building small source tables in tests. All countries, codes and amounts are synthetic."""

from __future__ import annotations

import itertools
import json
from datetime import datetime, timedelta, timezone
from pathlib import Path
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from quayledger.sources.schemas import SCHEMAS, column_types

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
BASE_TIMESTAMP = datetime(2026, 1, 1, tzinfo=timezone.utc)
_response_ids = itertools.count(1)


def get_arrow_schema(table_name: str) -> pa.Schema:
    return pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in column_types(SCHEMAS[table_name]).items()
    )


def read_arrow_table(data_dir: str | Path, table_name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet")


def read_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return read_arrow_table(data_dir, table_name).to_pylist()


def append_to_tables(data_dir: str | Path, **tables: list[dict]) -> str:
    """Append one file to each given table, with omitted columns as null. Create any other missing tables empty."""
    for table_name in SCHEMAS:
        table_dir = Path(data_dir) / f"{table_name}.parquet"
        if table_name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                tables.get(table_name, []), get_arrow_schema(table_name)
            )
            pq.write_table(arrow_table, table_dir / ".arriving")
            (table_dir / ".arriving").rename(
                table_dir / f"part-{next(_response_ids):06d}.parquet"
            )
    return str(data_dir)


def make_fact_row(
    value: object = 100,
    month: str = "2024-01",
    commodity: str = "940350",
    **overrides: object,
) -> dict:
    """Build a detail row compatible with any of the six monthly table schemas."""
    row = {
        **{
            "cty_code": 5700,
            "cty_name": "CHINA",
            "summary_lvl": "DET",
            "comm_lvl": "HS6",
        },
        **{"district": 27, "dist_name": "HARBOUR", "port": 2704, "state": "CA"},
        **{
            "i_commodity": commodity,
            "e_commodity": commodity,
            "gen_val_mo": value,
            "all_val_mo": value,
        },
        **{"year": month[:4], "month": month[5:], **overrides},
    }
    return {
        column: None if field_value is None else str(field_value)
        for column, field_value in row.items()
    }


def make_tariff_line(
    hts8: str,
    rate: float | None,
    begin: str | None,
    end: str | None,
    **overrides: object,
) -> dict:
    return {
        "hts8": hts8,
        "mfn_ad_val_rate": rate,
        "begin_effect_date": begin,
        "end_effective_date": end,
        **overrides,
    }


def link(hts8: str | None, surcharge: str | None) -> dict:
    return {"hts8": hts8, "mapped_99_code": surcharge}


def indicator(productcode: str, value: float | None, **overrides: object) -> dict:
    row = {
        "dataset": "trade",
        "freq": "A",
        "reporter": "USA",
        "partner": "WLD",
        "indicator": "MPRT-TRD-VL",
    }
    return {
        **row,
        "time_period": "2022",
        "productcode": productcode,
        "obs_value": value,
        **overrides,
    }


def make_monthly_response(
    pull_id: int, prefix: int, body: object, minute: int = 0, **overrides: object
) -> dict:
    request = {"flow": "export", "geo_level": "port", "req_year": 2024, "req_month": 1}
    text = json.dumps(body) if isinstance(body, list) else body
    return (
        _make_response(text, minute)
        | request
        | {"pull_id": pull_id, "commodity_prefix": f"{prefix}*"}
        | overrides
    )


def make_complete_pull(
    pull_id: int, first_body: object, **overrides: object
) -> list[dict]:
    """Build nine successful responses, one per commodity prefix. Only the first contains data rows."""
    return [
        make_monthly_response(
            pull_id, n, first_body if n == 1 else [["ECHO"]], **overrides
        )
        for n in range(1, 10)
    ]


def make_sdmx_response(
    dataset: str, body: str | None, minute: int = 0, key: str = "", **overrides: object
) -> dict:
    return (
        _make_response(body, minute)
        | {"dataset": dataset, "request_key": key}
        | overrides
    )


def make_pairs_xml(tag: str, pairs: dict[str, str]) -> str:
    return "".join(
        f"<generic:{tag} id={quoteattr(key)} value={quoteattr(value)}/>"
        for key, value in pairs.items()
    )


def make_obs_xml(year: str, value: str, **attributes: str) -> str:
    return (
        f"<generic:Obs>{make_pairs_xml('ObsDimension', {'TIME_PERIOD': year})}<generic:ObsValue value={quoteattr(value)}/>"
        f"<generic:Attributes>{make_pairs_xml('Value', attributes or {'DATASOURCE': 'TEST'})}</generic:Attributes>"
        "</generic:Obs>"
    )


def make_series_xml(*observations: str, **key: str) -> str:
    series_key = (
        f"<generic:SeriesKey>{make_pairs_xml('Value', key)}</generic:SeriesKey>"
    )
    return f"<generic:Series>{series_key}{''.join(observations)}</generic:Series>"


def make_data_xml(*series: str) -> str:
    return (
        '<?xml version="1.0"?><message:GenericData xmlns:message="urn:m" xmlns:generic="urn:g">'
        f"<message:DataSet>{''.join(series)}</message:DataSet></message:GenericData>"
    )


def make_codelist_response(
    name: str, codes: dict[str, str] | str, minute: int = 0
) -> dict:
    if isinstance(codes, dict):
        codes = "".join(
            f'<Code id="{code}"><Name xml:lang="en">{text}</Name></Code>'
            for code, text in codes.items()
        )
    body = f"<Structure><Structures><Codelists><Codelist><Name>List</Name>{codes}</Codelist></Codelists></Structures>"
    return make_sdmx_response("codelist", f"{body}</Structure>", minute, key=name)


def _make_response(body: str | None, minute: int) -> dict:
    fetched_at = BASE_TIMESTAMP + timedelta(minutes=minute)
    return {
        "response_id": next(_response_ids),
        "fetched_at": fetched_at,
        "http_status": 200,
        "body": body,
    }
