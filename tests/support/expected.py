"""Compute each query's expected result independently, using reference SQL or a pure Python fallback."""

from __future__ import annotations

from quayledger.catalog import all_queries
from quayledger.definitions import has_definition
from tests.support import plain_loops, plain_xml
from tests.support.compare import Rows, run_reference_sql

# These queries have no exact expected result. test_estimates and test_models check their error bounds.
APPROXIMATE_QUERIES = {
    "approx_distinct_routes",
    "approx_value_quantiles",
    "import_forecast",
    "missing_quantity_estimates",
    "commodity_segments",
    "chapter_from_description",
    "tariff_counterfactual_imports",
}
QUERIES = all_queries()
EXACT_QUERIES = [name for name in QUERIES if name not in APPROXIMATE_QUERIES]


def compute_expected_rows(query_name: str, data_dir: str) -> Rows:
    if has_definition(query_name):
        return run_reference_sql(query_name, data_dir)
    return (getattr(plain_xml, query_name, None) or getattr(plain_loops, query_name))(
        data_dir
    )
