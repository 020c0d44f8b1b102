"""Reference SQL (DuckDB dialect) that defines each query's result independently of the Spark implementation.

The statements live in each package's ``sql`` directory and are named after what they compute. A line such as
``-- uses: trade_rows, tariff_timeline_corrected`` declares dependencies on other statements. The tests
compare every query against its reference SQL.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def has_definition(name: str) -> bool:
    return name in _load_statements()


def definition(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    match = re.search(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE)
    deps = [
        dep
        for direct_dep in (match[1].split(", ") if match else [])
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*deps, name]))
