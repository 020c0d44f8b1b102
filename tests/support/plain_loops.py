"""Pure Python reference implementations of the iterative queries."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from statistics import fmean, median

from tests.support.compare import Rows, run_reference_sql
from tests.support.tables import read_rows


def group_by(items: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def seasonal_adjustment(data_dir: str) -> Rows:
    adjusted = []
    for rows in group_by(
        run_reference_sql("monthly_import_totals", data_dir),
        lambda row: row["commodity"],
    ).values():
        residuals = {row["month_start"]: math.log(row["total_value"]) for row in rows}
        effects = {"year": defaultdict(float), "month": defaultdict(float)}
        for _, date_part in itertools.product(range(5), effects):
            for period, dates in group_by(
                residuals, lambda date, date_part=date_part: getattr(date, date_part)
            ).items():
                median_residual = median(residuals[date] for date in dates)
                effects[date_part][period] += median_residual
                residuals.update(
                    {date: residuals[date] - median_residual for date in dates}
                )
        for row in rows:
            factor = math.exp(
                effects["month"][row["month_start"].month]
                - fmean(effects["month"].values())
            )
            adjusted.append(
                row
                | {
                    "seasonal_factor": factor,
                    "adjusted_value": row["total_value"] / factor,
                }
            )
    return adjusted


def state_port_allocation(data_dir: str) -> Rows:
    rows = [
        row
        for row in run_reference_sql("trade_rows", data_dir)
        if row["table_name"] in ("import_state", "import_port")
    ]
    allocations = []
    for year, year_rows in group_by(rows, lambda row: row["year"]).items():
        cooccurrences, marginals = Counter(), (Counter(), Counter())
        for cell_rows in group_by(
            year_rows, lambda row: (row["cty_code"], row["commodity"], row["month"])
        ).values():
            states, ports = Counter(), Counter()
            for row in cell_rows:
                geo_totals, geo_column = (
                    (states, "state_id")
                    if row["geo_level"] == "state"
                    else (ports, "port")
                )
                geo_totals[row[geo_column]] += row["value_mo"]
            if states and ports:
                cooccurrences.update(itertools.product(states, ports))
                marginals[0].update(states)
                marginals[1].update(ports)
        shares = dict(cooccurrences)
        for _, axis in itertools.product(range(10), (0, 1)):
            for geo_id, pairs in group_by(
                shares, lambda pair, axis=axis: pair[axis]
            ).items():
                scale = (
                    marginals[axis][geo_id]
                    / marginals[axis].total()
                    / sum(shares[pair] for pair in pairs)
                )
                shares.update({pair: shares[pair] * scale for pair in pairs})
        allocations += [
            {
                "year": year,
                "state_id": state,
                "port": port,
                "shared_cells": cooccurrences[state, port],
            }
            | {"share": share, "estimated_value": share * marginals[1].total()}
            for (state, port), share in shares.items()
        ]
    return allocations


def surcharge_families(data_dir: str) -> Rows:
    surcharge_codes = {
        row["hts8"]
        for row in read_rows(data_dir, "tariff_schedule")
        if row["hts8"].startswith("99")
    }
    components = []
    for entry in run_reference_sql("crosswalk_entries", data_dir):
        if (
            re.fullmatch("[0-9]{8}", entry["hts8"] or "")
            and entry["mapped_99_code"] in surcharge_codes
        ):
            edge = {
                ("commodity", entry["hts8"][:6]),
                ("surcharge", entry["mapped_99_code"]),
            }
            merged = edge.union(
                *(component for component in components if component & edge)
            )
            components = [
                component for component in components if not component & edge
            ] + [merged]
    return [
        {
            "hts6": code,
            "family": min(codes),
            "commodities": len(codes),
            "surcharges": len(component) - len(codes),
        }
        for component in components
        for codes in [
            [code for node_type, code in component if node_type == "commodity"]
        ]
        for code in codes
    ]
