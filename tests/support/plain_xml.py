"""Reference implementations of the queries over XML responses, using ElementTree because SQL cannot parse XML."""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from statistics import fmean, multimode
from xml.etree import ElementTree

import regex

from tests.support.compare import Rows, run_reference_sql
from tests.support.tables import read_rows

YEARS = range(2017, 2026)
INDICATOR_KEY = [
    "dataset",
    "freq",
    "reporter",
    "partner",
    "productcode",
    "indicator",
    "time_period",
]


def codelist_ingest(data_dir: str) -> Rows:
    entries = {}
    for response, document in _parse_documents(data_dir, "codelist"):
        for code in reversed(
            document.findall("Structures/Codelists/Codelist/Code[@id]")
        ):
            name = next(code.iterfind("Name"), ElementTree.Element("Name"))
            entries[response["request_key"], code.get("id")] = {
                "name": (name.text or "").strip() or None,
                "language": name.get("{http://www.w3.org/XML/1998/namespace}lang")
                or None,
            }
    return [
        {"codelist": codelist, "code": code, **fields}
        for (codelist, code), fields in entries.items()
    ]


def annual_indicator_ingest(data_dir: str) -> Rows:
    required_indicators = _get_required_indicators(data_dir)
    return [
        _select_columns(row, ["response_id", *INDICATOR_KEY, "datasource", "obs_value"])
        for row in _load_observations(data_dir, "trade", "tariff")
        if (row["dataset"], row.get("indicator")) in required_indicators
        and row.get("time_period") in map(str, YEARS)
    ]


def partner_tariff_ingest(data_dir: str) -> Rows:
    columns = "response_id freq reporter partner productcode datatype time_period tarifftype min_rate max_rate"
    return [
        _select_columns(row, [*columns.split(), "nbr_lines", "obs_value"])
        for row in _load_partner_tariffs(data_dir)
    ]


def annual_missing_slices(data_dir: str) -> Rows:
    ingested = {
        (
            row["reporter"],
            (row["dataset"], row["indicator"]),
            row["productcode"],
            int(row["time_period"]),
        )
        for row in read_rows(data_dir, "annual_indicators")
    }
    reporters = {slice_[0] for slice_ in ingested}
    products = _load_codelist(data_dir, "CL_TS_PRODUCTCODE")
    expected = set(
        itertools.product(
            reporters, _get_required_indicators(data_dir), products, YEARS
        )
    )
    return [
        {
            "reporter": reporter,
            "dataset": dataset,
            "indicator": indicator,
            "productcode": product,
            "year": year,
        }
        for reporter, (dataset, indicator), product, year in expected - ingested
    ]


def partner_tariff_missing_slices(data_dir: str) -> Rows:
    reporter, partners = _get_reporter_and_partners(data_dir)
    ingested = {
        (row["partner"], row.get("productcode"))
        for row in _load_partner_tariffs(data_dir)
    }
    attempts_by_request = defaultdict(list)
    for response in read_rows(data_dir, "sdmx_responses"):
        attempts_by_request[response["dataset"], response["request_key"]].append(
            response["fetched_at"]
        )
    return [
        {
            "partner": partner,
            "productcode": product,
            "attempts": len(fetch_times),
            "last_attempt": max(fetch_times, default=None),
        }
        for partner, product in set(
            itertools.product(partners, _load_codelist(data_dir, "CL_PRODUCTCODE"))
        )
        - ingested
        for fetch_times in [
            attempts_by_request[
                "partner_tariff", f"A.{reporter}.{partner}.{product}.Reported"
            ]
        ]
    ]


def preference_margins(data_dir: str) -> Rows:
    valid_rows = [
        row
        for row in _load_partner_tariffs(data_dir)
        if row["obs_value"] is not None and "productcode" in row
    ]
    rates = {
        (row["partner"], row["productcode"], year): row["obs_value"]
        for row in sorted(valid_rows, key=_precedence_key)
        if (year := _parse_int(row.get("time_period"))) is not None
    }
    margins = []
    for (partner, product, year), rate in rates.items():
        general_year = max(
            (key[2] for key in rates if key[:2] == ("000", product) and key[2] <= year),
            default=None,
        )
        general_rate = rates.get(("000", product, general_year))
        row = {
            "partner": partner,
            "productcode": product,
            "year": year,
            "partner_rate": rate,
        }
        margin = None if general_rate is None else general_rate - rate
        margins.append(
            row
            | {
                "general_year": general_year,
                "general_rate": general_rate,
                "margin": margin,
            }
        )
    return [row for row in margins if row["partner"] != "000"]


def partner_duty_estimates(data_dir: str) -> Rows:
    valid_rows = [
        row
        for row in _load_partner_tariffs(data_dir)
        if row["obs_value"] is not None and "productcode" in row
    ]
    rates = defaultdict(dict)
    import_values = defaultdict(float)
    country_codes_by_name = defaultdict(list)
    for row in sorted(valid_rows, key=_precedence_key):
        if (year := _parse_int(row.get("time_period"))) is not None:
            rates[row["partner"], row["productcode"]][year] = row["obs_value"]
    for row in read_rows(data_dir, "import_hs"):
        country = _parse_int(row["cty_code"])
        value = _parse_float(row["gen_val_mo"]) or 0
        is_district = row["dist_name"] not in (None, "TOTAL FOR ALL DISTRICTS")
        if (
            row["summary_lvl"] == "DET"
            and country is not None
            and is_district
            and value > 0
        ):
            import_values[country, row["i_commodity"], int(row["year"])] += value
            country_codes_by_name[
                row["cty_name"] and row["cty_name"].strip(" ").upper()
            ].append(country)
    partners = {}
    for code, name in sorted(
        _load_codelist(data_dir, "CL_COUNTRY").items(), reverse=True
    ):
        if (
            code != "000"
            and name
            and (countries := country_codes_by_name[name.strip(" ").upper()])
        ):
            partners[min(multimode(countries))] = code

    def get_rate_as_of(
        partner: str | None, product: str, year: int, default: float | None = None
    ) -> float | None:
        rates_by_year = rates[partner, product]
        return rates_by_year.get(
            max(
                (rate_year for rate_year in rates_by_year if rate_year <= year),
                default=None,
            ),
            default,
        )

    estimates = []
    for (country, product, year), value in import_values.items():
        general_rate = get_rate_as_of("000", product, year)
        applied_rate = get_rate_as_of(
            partners.get(country), product, year, general_rate
        )
        row = {
            "cty_code": country,
            "commodity": int(product),
            "year": year,
            "partner": partners.get(country),
        }
        row |= {
            "import_value": value,
            "general_rate": general_rate,
            "applied_rate": applied_rate,
        }
        row["duty"] = None if applied_rate is None else value * applied_rate / 100
        estimates.append(
            row
            | {
                "preference_saving": (
                    None
                    if general_rate is None
                    else value * (general_rate - applied_rate) / 100
                )
            }
        )
    return estimates


def commodity_name_search(data_dir: str) -> Rows:
    def tokenize(text: str) -> set[str]:
        return {word.lower() for word in regex.findall(r"[\p{L}0-9]+", text)}

    history = sorted(
        run_reference_sql("commodity_description_history", data_dir),
        key=lambda row: row["valid_from"],
    )
    versions = [(tokenize(row["description"]), row) for row in history]
    results = []
    product_names = {
        name.split(" -- ", 1)[-1]
        for name in _load_codelist(data_dir, "CL_PRODUCTCODE").values()
        if name
    }
    for name in product_names | {"Type", "of", "wide, 12"}:
        query_tokens = tokenize(name)
        latest_matches = {
            row["commodity"]: row
            for tokens, row in versions
            if query_tokens and query_tokens <= tokens
        }.values()
        ranked = sorted(
            latest_matches,
            key=lambda row: (
                -row["is_current"],
                len(tokenize(row["description"])),
                row["commodity"],
            ),
        )
        for rank, row in enumerate(ranked, 1) if ranked else [(None, {})]:
            results.append(
                {
                    "name": name,
                    "rank_no": rank,
                    **_select_columns(row, ["commodity", "description", "is_current"]),
                }
            )
    return results


def stream_annual_upsert(data_dir: str) -> Rows:
    existing_rows = sorted(
        run_reference_sql("annual_values", data_dir),
        key=lambda row: _nulls_first_key(row["obs_value"]),
    )
    updates = sorted(
        _load_observations(data_dir, "trade", "tariff"), key=_precedence_key
    )
    rows_by_key = {
        tuple(map(row.get, INDICATOR_KEY)): row for row in existing_rows + updates
    }
    return [
        _select_columns(row, [*INDICATOR_KEY, "obs_value", "response_id"])
        for key, row in rows_by_key.items()
        if None not in key
    ]


def annual_monthly_coverage(data_dir: str) -> Rows:
    reporter = _get_reporter_code(data_dir, "CL_TS_COUNTRY")
    flows = {"MPRT-TRD-VL": "import", "XPRT-TRD-VL": "export"}
    annual_values = defaultdict(list)
    monthly_totals = defaultdict(float)
    for row in run_reference_sql("annual_values", data_dir):
        is_total = (row["dataset"], row["reporter"], row["productcode"]) == (
            "trade",
            reporter,
            "Total",
        )
        if (
            is_total
            and row["indicator"] in flows
            and row["partner"] != "WLD"
            and row["obs_value"] is not None
        ):
            annual_values[flows[row["indicator"]], row["partner"], row["year"]].append(
                row["obs_value"]
            )
    iso3_by_country = {
        row["cty_code"]: row["iso3"]
        for row in run_reference_sql("country_dimension", data_dir)
    }
    for row in run_reference_sql("monthly_summary_table", data_dir):
        if iso3_by_country.get(row["cty_code"]) and row["total_value"] is not None:
            monthly_totals[
                row["flow"], iso3_by_country[row["cty_code"]], row["year"]
            ] += row["total_value"]
    results = []
    for key in annual_values.keys() | monthly_totals.keys():
        annual = 1000 * fmean(annual_values[key]) if key in annual_values else None
        monthly = monthly_totals.get(key)
        coverage = monthly / annual if annual and monthly is not None else None
        columns = ("flow", "iso3", "year", "annual_value", "monthly_value", "coverage")
        results.append(
            dict(zip(columns, (*key, annual, monthly, coverage), strict=True))
        )
    return results


def full_load_from_responses(data_dir: str) -> Rows:
    measures = defaultdict(list)
    for row in run_reference_sql("monthly_trade_ingest", data_dir):
        measures[
            f"staged_{row['flow']}_{row['geo_level']}", _parse_int(row["year"])
        ].append(_parse_float(row["value_mo"]))
    for row in annual_indicator_ingest(data_dir):
        measures[f"staged_annual_{row['dataset']}", int(row["time_period"])].append(
            row["obs_value"]
        )
    for row in run_reference_sql("tariff_timeline_build", data_dir):
        measures["staged_tariff_timeline", row["month"].year].append(
            row["effective_ad_val_rate"]
        )
    return [
        {
            "view_name": view,
            "year": year,
            "row_count": len(values),
            "null_measures": values.count(None),
        }
        | {
            "measure_sum": (
                sum(non_null)
                if (non_null := [value for value in values if value is not None])
                else None
            )
        }
        for (view, year), values in measures.items()
    ]


def _parse_documents(data_dir: str, *datasets: str):
    """Yield ``(response, XML root)`` for each well-formed HTTP 200 response, oldest first."""
    responses = sorted(
        read_rows(data_dir, "sdmx_responses"),
        key=lambda row: (row["fetched_at"], row["response_id"]),
    )
    for response in responses:
        if response["dataset"] in datasets and response["http_status"] == 200:
            try:
                yield response, ElementTree.fromstring(response["body"] or "")
            except ElementTree.ParseError:
                continue


def _load_observations(data_dir: str, *datasets: str) -> Rows:
    observations = []
    for response, document in _parse_documents(data_dir, *datasets):
        rows, is_valid = [], True
        for series in document.findall("{*}DataSet/{*}Series"):
            is_valid &= series.find("{*}Obs") is not None
            for obs in series.findall("{*}Obs"):
                series_key = series.findall("{*}SeriesKey/{*}Value")
                measure = obs.find("{*}ObsValue")
                groups = [
                    series_key,
                    obs.findall("{*}ObsDimension"),
                    obs.findall("{*}Attributes/{*}Value"),
                ]
                text = None if measure is None else measure.get("value")
                is_valid &= all(groups) and (
                    text == "NaN" or _parse_float(text) is not None
                )
                fields = {
                    element.get("id").lower(): element.get("value")
                    for group in groups
                    for element in group
                }
                rows.append(fields | response | {"obs_value": _parse_float(text)})
        observations += rows if is_valid else []
    return observations


def _load_partner_tariffs(data_dir: str) -> Rows:
    reporter, partners = _get_reporter_and_partners(data_dir)
    return [
        row
        for row in _load_observations(data_dir, "partner_tariff")
        if (row.get("freq"), row.get("reporter"), row.get("datatype"))
        == ("A", reporter, "Reported")
        and row.get("partner") in partners
    ]


def _load_codelist(data_dir: str, codelist: str) -> dict[str, str]:
    return {
        row["code"]: row["name"] or ""
        for row in codelist_ingest(data_dir)
        if row["codelist"] == codelist
    }


def _get_required_indicators(data_dir: str) -> set[tuple[str, str]]:
    indicators = _load_codelist(data_dir, "CL_TS_INDICATOR").items()
    trade_indicators = {("trade", code) for code, name in indicators if "Trade" in name}
    return trade_indicators | {
        ("tariff", code)
        for code, name in indicators
        if "Tariff" in name and "%" in name
    }


def _get_reporter_code(data_dir: str, codelist: str) -> str | None:
    return min(
        (
            code
            for code, name in _load_codelist(data_dir, codelist).items()
            if name == "United States"
        ),
        default=None,
    )


def _get_reporter_and_partners(data_dir: str) -> tuple[str | None, set[str]]:
    reporter = _get_reporter_code(data_dir, "CL_COUNTRY")
    return reporter, {
        code
        for code in _load_codelist(data_dir, "CL_COUNTRY")
        if reporter is not None and code not in reporter
    }


def _parse_float(text: str | None) -> float | None:
    return (
        float(text)
        if re.fullmatch(r" *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *", text or "", re.ASCII)
        else None
    )


def _parse_int(text: str | None) -> int | None:
    is_integer = (
        re.fullmatch(r" *[+-]?\d+ *", text or "", re.ASCII)
        and -(2**31) <= int(text) < 2**31
    )
    return int(text) if is_integer else None


def _nulls_first_key(value: float | None) -> float:
    return float("-inf") if value is None else value


def _precedence_key(row: dict) -> tuple:
    return row["fetched_at"], row["response_id"], _nulls_first_key(row["obs_value"])


def _select_columns(row: dict, columns: list[str]) -> dict:
    return {column: row.get(column) for column in columns}
