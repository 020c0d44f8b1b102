"""Tests for the physical plan properties that queries need in order to scale to much larger inputs."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from quayledger.serving import pages, queries
from tests.support.expected import QUERIES
from tests.support.plans import get_final_plan

REPORT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("analytics", "duties")
]
REPORT_QUERIES += [
    "trade_vs_tariff",
    "duplicate_key_report",
    "raw_column_profile",
    "cross_level_reconciliation",
]
REPORT_QUERIES += [
    "import_vintage_totals",
    "seasonal_adjustment",
    "state_port_allocation",
    "annual_missing_slices",
]


def extract_plan_field(plan: str, field_name: str) -> str:
    return " ".join(re.findall(rf"{field_name}: \[(.*?)\], [A-Z]", plan))


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_scan_each_fact_table_once_and_avoid_python_udfs(
    spark, sample_dir, name
):
    plan = get_final_plan(QUERIES[name](spark, sample_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    scanned_tables = re.findall(
        r"FileScan parquet .*?/((?:im|ex)port_\w+)\.parquet\]", plan
    )
    assert set(Counter(scanned_tables).values()) <= {1}
    # Spark estimates broadcast size from a generator's input, regardless of how many rows it produces.
    assert not re.search(
        r"BroadcastExchange.*\n(?:.*(?:Project|Filter|Window|Sort) .*\n)*.*Generate ",
        plan,
    )


def test_unused_columns_are_pruned(spark, sample_dir):
    plan = get_final_plan(QUERIES["supplier_concentration"](spark, sample_dir))
    columns = re.findall(r"(\w+):string", re.search("ReadSchema: .*", plan)[0])
    assert sorted(columns) == [
        "cty_code",
        "dist_name",
        "gen_val_mo",
        "i_commodity",
        "summary_lvl",
        "year",
    ]


def test_single_month_map_prunes_to_one_partition(spark, warehouse, sample_dir):
    plan = get_final_plan(
        queries.country_volume_map(
            spark, warehouse.root, "export", 2025, 1, iso_dir=sample_dir
        )
    )
    assert re.search(
        r"year#\d+ = 2025.*month#\d+ = 01", extract_plan_field(plan, "PartitionFilters")
    )
    assert "raw_import_hs" not in plan


def test_country_and_commodity_filters_are_pushed_down(spark, warehouse):
    commodity = (
        queries.commodity_monthly_series(spark, warehouse.root).first().commodity
    )
    pushed_filters = extract_plan_field(
        get_final_plan(queries.trade_vs_tariff(spark, warehouse.root, commodity)),
        "PushedFilters",
    )
    for column, value in (
        ("cty_name", "CHINA"),
        ("i_commodity", f"{commodity:06d}"),
        ("hts6", f"{commodity:06d}"),
    ):
        assert f"EqualTo({column},{value})" in pushed_filters


def test_unfiltered_first_page_scans_one_year_without_global_sort(warehouse):
    plan = get_final_plan(pages.port_page(warehouse))
    assert "2020" in extract_plan_field(plan, "PartitionFilters")
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_single_tariff_series_from_landed_tables_avoids_materialization_and_broadcasts_surcharges(
    spark, sample_dir
):
    commodity = queries.commodity_tariff_series(spark, sample_dir).first().commodity
    plan = get_final_plan(queries.commodity_tariff_series(spark, sample_dir, commodity))
    assert "ExistingRDD" not in plan
    assert f"StringContains(hts8,{commodity})" in extract_plan_field(
        plan, "PushedFilters"
    )
    assert re.search(r"BroadcastHashJoin \[mapped_99_code", plan)


def test_shares_are_computed_once_and_without_a_join(spark, sample_dir):
    plan = get_final_plan(queries.import_export_comparison(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Window "), plan.count("Join")) == (
        1,
        1,
        0,
    )
