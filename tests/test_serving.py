"""Tests for paginated endpoint and chart query parameters, and for serving these queries from a warehouse."""

from __future__ import annotations

import pytest

from quayledger.serving import pages, queries
from quayledger.warehouse.raw import LandedTables
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_reference_sql,
    collect_sorted_tuples,
)
from tests.support.expected import QUERIES
from tests.support.tables import make_fact_row, indicator, append_to_tables

ENDPOINTS = [
    pages.indicator_page,
    pages.commodity_page,
    pages.port_page,
    pages.state_page,
]
SERVING_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ == queries.__name__
]
# This query's default search names come from the fetched responses, which are not stored in the warehouse.
SERVING_QUERIES.remove("commodity_name_search")


@pytest.mark.parametrize("endpoint", ENDPOINTS)
def test_endpoint_defaults_and_parameter_validation(warehouse, endpoint):
    assert collect_sorted_tuples(endpoint(warehouse, year=0), "row_no") == [
        (n,) for n in range(1, 11)
    ]
    assert endpoint(warehouse, offset=10**9).isEmpty()
    with pytest.raises(ValueError, match="Unknown data type"):
        endpoint(warehouse, data_type="transit")
    with pytest.raises(ValueError, match="negative"):
        endpoint(warehouse, offset=-1)


def test_parameters_are_safe_from_sql_injection(spark, tmp_path):
    # Synthetic SQL injection payload.
    payload = "x' OR '1'='1"
    source = LandedTables(
        spark,
        append_to_tables(
            tmp_path, import_state=[make_fact_row(), make_fact_row(cty_name=payload)]
        ),
    )
    assert collect_sorted_tuples(
        pages.state_page(source, country_name=payload), "cty_name"
    ) == [(payload,)]
    assert pages.state_page(source, year="2024 OR 1=1").isEmpty()


def test_concatenated_pages_match_full_result(warehouse):
    all_rows = collect_rows(
        pages.port_page(warehouse, "export", year=2024, limit=10**6)
    )
    page_size = len(all_rows) // 4 + 1
    page_dfs = [
        pages.port_page(
            warehouse, "export", year=2024, limit=page_size, offset=n * page_size
        )
        for n in range(4)
    ]
    assert_same_rows(
        [row for page_df in page_dfs for row in collect_rows(page_df)], all_rows
    )


def test_detail_only_excludes_subtotals(spark, tmp_path):
    rows = [
        make_fact_row(10),
        make_fact_row(10, dist_name="TOTAL FOR ALL DISTRICTS"),
        make_fact_row(10, cty_code="-"),
        make_fact_row(5, summary_lvl="CGP"),
    ]
    source = LandedTables(spark, append_to_tables(tmp_path, import_hs=rows))
    assert collect_sorted_tuples(pages.commodity_page(source)) == [
        (1, 940350, "-", 35.0)
    ]
    assert collect_sorted_tuples(pages.commodity_page(source, detail_only=True)) == [
        (1, 940350, "-", 10.0)
    ]


def test_share_threshold_is_inclusive(spark, tmp_path):
    values = {
        "01-05_Animal": 50.0,
        "06-15_Plant": 25.0,
        "16-24_Food": 15.0,
        "25-26_Ore": 10.0,
        "Total": 100.0,
    }
    data_dir = append_to_tables(
        tmp_path,
        annual_indicators=[indicator(code, value) for code, value in values.items()],
    )
    shares_df = queries.product_shares(spark, data_dir, threshold=25)
    assert collect_sorted_tuples(shares_df, "product", "share_pct") == [
        ("Animal", 50.0),
        ("Others", 25.0),
        ("Plant", 25.0),
    ]
    assert (
        queries.product_shares(spark, data_dir, threshold=5)
        .filter("product = 'Others'")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "name, filters",
    [
        ("product_shares", {"year": 2022, "flow": "export", "product_class": "SoP"}),
        ("annual_trade_summary", {"year": 2019}),
        ("country_volume_map", {"flow": "import", "year": 2025, "month": 1}),
    ],
)
def test_filters_return_matching_subset_of_full_result(
    spark, sample_dir, name, filters
):
    expected = [
        row
        for row in run_reference_sql(name, sample_dir)
        if filters.items() <= row.items()
    ]
    assert expected
    assert_same_rows(QUERIES[name](spark, sample_dir, **filters), expected)


def test_commodity_series_handles_leading_zero_and_sorts_by_month(
    spark, warehouse, sample_dir
):
    reference_rows = run_reference_sql("trade_vs_tariff", sample_dir)
    commodity = min(row["commodity"] for row in reference_rows)
    assert commodity < 100_000
    expected = [row for row in reference_rows if row["commodity"] == commodity]
    assert_same_rows(
        queries.trade_vs_tariff(spark, warehouse.root, commodity), expected
    )
    for series_query in (
        queries.trade_vs_tariff,
        queries.commodity_monthly_series,
        queries.commodity_tariff_series,
    ):
        months = [
            row["month_start"]
            for row in collect_rows(
                series_query(spark, warehouse.root, commodity=commodity)
            )
        ]
        assert months == sorted(months)


def test_tariff_series_filters_by_start_month(spark, warehouse, sample_dir):
    reference_rows = run_reference_sql("commodity_tariff_series", sample_dir)
    expected = [
        row for row in reference_rows if row["month_start"].isoformat() >= "2025-03-01"
    ]
    assert_same_rows(
        queries.commodity_tariff_series(spark, warehouse.root, since="2025-03-01"),
        expected,
    )
