"""Tests for the inventory counts reported after a raw table build. All countries and codes are synthetic."""

from __future__ import annotations

from quayledger.warehouse.raw import LandedTables, Warehouse
from tests.support.compare import collect_sorted_tuples
from tests.support.plans import work_done
from tests.support.tables import make_fact_row, append_to_tables


def test_counts_distinct_products_and_partners_without_shuffling_all_pairs(
    spark, tmp_path
):
    pair_rows = [
        make_fact_row(commodity=f"{code:06d}", cty_name=f"LAND {partner_id}")
        for code in range(60)
        for partner_id in range(50)
    ]
    edge_case_rows = [
        make_fact_row(month="2023-01", cty_name=name)
        for name in ("CHINA", "CHINA", "china ", "", None)
    ]
    data_dir = append_to_tables(
        tmp_path / "data",
        import_port=pair_rows + edge_case_rows,
        export_state=[make_fact_row(None, cty_name=None)],
    )
    warehouse = Warehouse(spark, str(tmp_path / "house"))
    warehouse.build(LandedTables(spark, data_dir), "first")
    with work_done(spark) as metrics:
        inventory_rows = collect_sorted_tuples(warehouse.inventory())
    assert inventory_rows == [
        ("raw_export_state", 2024, 1, 1, 0),
        ("raw_import_port", 2023, 5, 1, 3),
        ("raw_import_port", 2024, 3000, 60, 50),
    ]
    assert 0 < metrics["rows_shuffled"] < len(pair_rows) / 2
