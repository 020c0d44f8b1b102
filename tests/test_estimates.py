"""Test that sketch-based queries stay within their error bounds."""

from __future__ import annotations

import pytest

from quayledger.analytics import estimates, queries
from tests.support.compare import collect_rows, run_reference_sql
from tests.support.plain_loops import group_by


@pytest.fixture(params=["large_dir", "rough_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_route_counts_are_within_tolerance(spark, data_dir):
    detail_rows = [
        row
        for row in run_reference_sql("typed_rows", data_dir)
        if row["is_detail"] and row["geo_level"] == "port"
    ]
    groups = group_by(
        detail_rows, lambda row: (row["flow"], row["cty_code"], str(row["year"]))
    )
    groups |= group_by(detail_rows, lambda row: (row["flow"], row["cty_code"], "ALL"))

    result = collect_rows(queries.approx_distinct_routes(spark, data_dir))
    assert len(result) == len(groups)
    for row in result:
        group_rows = groups[row["flow"], row["cty_code"], row["period"]]
        exact_count = len(
            {(group_row["port"], group_row["commodity"]) for group_row in group_rows}
        )
        assert row["row_count"] == len(group_rows)
        assert abs(row["routes"] - exact_count) <= max(1, 0.05 * exact_count)


def test_routes_are_deduplicated_across_years(spark):
    detail_df = spark.range(900_000).selectExpr(
        "'import' AS flow",
        "1 AS cty_code",
        "2020 + int(id / 300000) AS year",
        "int(id % 300) AS port",
        "int(id % 300000 / 300) AS commodity",
    )
    route_counts = {
        row["period"]: row["routes"]
        for row in collect_rows(estimates.estimate_distinct_routes(detail_df))
    }
    assert route_counts == pytest.approx(
        dict.fromkeys(["2020", "2021", "2022", "ALL"], 300_000), rel=0.05
    )


def test_approx_quantiles_of_large_group_are_within_tolerance(spark):
    trade_df = spark.range(1, 1_000_003).selectExpr(
        "'import' AS flow",
        "'94' AS chapter",
        "2024 AS year",
        "double(id * 7919 % 1000003) AS value_mo",
    )
    (row,) = collect_rows(estimates.estimate_value_quantiles(trade_df))
    assert [row["p50"], row["p90"], row["p99"]] == pytest.approx(
        [500_000, 900_000, 990_000], abs=5_000
    )
