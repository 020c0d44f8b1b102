"""Tests for raw tables, staging, loads and merges, including recovery from partial failures."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayledger.plans import loads, runs
from quayledger.quality.cells import UnparseableCellsError
from quayledger.quality.queries import staging_reject_report
from quayledger.sources.schemas import MONTHLY_TABLES
from quayledger.warehouse import port_deliveries, queries, revisions, summary
from quayledger.warehouse.facts import read_detail, read_facts
from quayledger.warehouse.raw import LandedTables, RawSource, Warehouse
from quayledger.warehouse.staging import StagedView
from tests.support.compare import (
    assert_same_rows,
    run_reference_sql,
    collect_sorted_tuples,
)
from tests.support.expected import compute_expected_rows
from tests.support.plans import work_done
from tests.support.tables import (
    make_fact_row,
    append_to_tables,
    read_rows,
    make_complete_pull,
)


@dataclass
class FlakySource:
    """Source wrapper that records requested tables and raises ``OSError`` for those in ``broken``."""

    source: RawSource
    broken: set[str]
    asked: list[str] = field(default_factory=list)

    @property
    def release(self):
        return self.source.release

    def raw(self, name: str):
        self.asked.append(name)
        if name in self.broken:
            raise OSError(f"{name} is out of reach")
        return self.source.raw(name)


def test_raw_tables_preserve_source_rows_and_are_partitioned_and_sorted(
    warehouse, sample_dir
):
    assert_same_rows(warehouse.raw("export_hs"), read_rows(sample_dir, "export_hs"))
    sort_columns_by_partition = {
        "raw_import_hs/data/*/year=2024": ["cty_name", "i_commodity"],
        "raw_export_hs/data/*/year=2024/month=01": ["cty_name", "e_commodity"],
        "raw_annual_tariff/data/*/time_period=2022": ["partner", "indicator"],
    }
    for partition_glob, sort_columns in sort_columns_by_partition.items():
        arrow_table = pq.ParquetFile(
            next(Path(warehouse.root).glob(f"raw/{partition_glob}/*.parquet"))
        ).read(sort_columns)
        assert arrow_table == arrow_table.sort_by(
            [(name, "ascending") for name in sort_columns], null_placement="at_start"
        )


def test_staging_publishes_view_and_unparseable_cell_report(spark, tmp_path, caplog):
    rows = [
        make_fact_row(" 12 ", port="-"),
        make_fact_row("N/A", cty_code="9XXX"),
        make_fact_row("-"),
        make_fact_row(None),
    ]
    queries.staged_import_port(
        spark, append_to_tables(tmp_path, import_port=rows), output_dir=tmp_path
    )
    assert "3 unreadable cell(s)" in caplog.text
    assert (
        spark.read.parquet(f"{tmp_path}/reports/staged_import_port_unreadable").count()
        == 3
    )
    staged_df = spark.sql("SELECT port, cty_code, gen_val_mo FROM staged_import_port")
    assert collect_sorted_tuples(staged_df) == [
        (2704, 5700, None),
        (2704, 5700, None),
        (2704, None, None),
        (None, 5700, 12.0),
    ]
    unparseable_cells = collect_sorted_tuples(
        spark.table("staged_import_port_unreadable"), "column_name", "bad_text", "cells"
    )
    assert unparseable_cells == [
        ("cty_code", "9XXX", 1),
        ("gen_val_mo", "-", 1),
        ("gen_val_mo", "N/A", 1),
    ]


def test_strict_validation_raises_after_writing_quarantine(spark, tmp_path):
    data_dir = append_to_tables(
        tmp_path / "data",
        import_hs=[make_fact_row(district="-", cnt_val_mo="stays text")],
    )
    assert staging_reject_report(spark, data_dir, strict=True).isEmpty()
    append_to_tables(
        data_dir, export_hs=[make_fact_row("", cnt_val_mo="junk", cty_name="ATLANTIS")]
    )
    with pytest.raises(UnparseableCellsError):
        staging_reject_report(spark, data_dir, strict=True, output_dir=tmp_path)
    (row,) = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert (row.table_name, row.cty_name) == ("export_hs", "ATLANTIS")
    assert row.bad_cells == {"all_val_mo": "", "cnt_val_mo": "junk"}


def test_stages_are_retried_recorded_and_resumed(spark, tmp_path, monkeypatch):
    calls, delays = [], []
    monkeypatch.setattr(runs, "sleep", delays.append)

    def run_flaky_stage(_run_id: str) -> None:
        calls.append("second")
        if calls.count("second") < 6:
            raise OSError("not yet")

    stages = {
        "first": lambda _: calls.append("first"),
        "second": run_flaky_stage,
        "third": lambda _: calls.append("third"),
    }
    with pytest.raises(OSError, match="not yet"):
        runs.run_stages(spark, tmp_path, stages)
    assert (calls, delays) == (["first"] + ["second"] * 4, [60] * 3)

    runs.run_stages(spark, tmp_path, stages, retry_delay=1)
    assert (calls[5:], delays[3:]) == (["second", "second", "third"], [1])
    status_counts_df = (
        runs.run_history(spark, tmp_path).groupBy("run", "status", "error").count()
    )
    assert collect_sorted_tuples(status_counts_df) == [
        (1, "failed", "OSError: not yet", 5),
        (1, "succeeded", None, 3),
    ]

    runs.run_stages(spark, tmp_path, stages)
    assert calls[8:] == ["first", "second", "third"]


def test_failed_refresh_skips_staging_and_resumes_from_failed_table(
    spark, tiny_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    source = FlakySource(LandedTables(spark, tiny_dir), set())
    loads.refresh(warehouse, source, stages=["raw"])

    source.broken = {"import_port"}
    with pytest.raises(OSError, match="out of reach"):
        loads.refresh(warehouse, source, retry_delay=0)
    assert_same_rows(warehouse.raw("import_port"), read_rows(tiny_dir, "import_port"))
    assert warehouse.table("import_hs").version().number == 2
    assert (
        warehouse.raw("import_hs").inputFiles()
        == warehouse.table("import_hs").read(1).inputFiles()
    )

    source.broken, source.asked = set(), []
    loads.refresh(warehouse, source, retry_delay=0)
    assert source.asked == ["import_port"]
    assert_same_rows(
        loads.summarize_published(warehouse),
        run_reference_sql("warehouse_refresh", tiny_dir),
    )
    assert not spark.read.parquet(f"{tmp_path}/reports/unreadable_cells").isEmpty()


def test_interrupted_full_load_resumes_without_reingesting(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def raise_interrupt(*_args):
        raise KeyboardInterrupt

    warehouse = Warehouse(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(loads, "write_timeline", raise_interrupt)
        loads.full_load(warehouse, tiny_dir, retry_delay=0)
    loads.full_load(warehouse, tiny_dir, retry_delay=0)

    attempts = collect_sorted_tuples(
        runs.run_history(spark, tmp_path), "started_at", "stage"
    )
    assert [stage for _, stage in attempts] == [
        "annual",
        "monthly",
        "tariff",
        "raw",
        "staged",
    ]
    assert_same_rows(
        loads.summarize_published(warehouse),
        compute_expected_rows("full_load_from_responses", tiny_dir),
    )
    assert all(
        warehouse.raw(table.name).columns == table.columns for table in MONTHLY_TABLES
    )


def test_permanent_views_reflect_latest_refresh_across_sessions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), database="trade")
    for value in (" 12 ", "1,5"):
        data_dir = append_to_tables(tmp_path / "data", export_hs=[make_fact_row(value)])
        loads.refresh(warehouse, LandedTables(spark, data_dir), retry_delay=0)
    other_session = spark.newSession()
    assert collect_sorted_tuples(
        other_session.table("trade.raw_export_hs"), "month", "all_val_mo"
    ) == [("01", " 12 "), ("01", "1,5")]
    assert_same_rows(
        other_session.table("trade.staged_export_hs"),
        run_reference_sql("staged_export_hs", data_dir),
    )
    assert other_session.table("trade.staged_import_port").isEmpty()


def test_refresh_fails_when_staging_drops_rows(warehouse, monkeypatch):
    original_apply = StagedView.apply
    monkeypatch.setattr(
        StagedView,
        "apply",
        lambda view, raw_df: original_apply(view, raw_df).dropna(subset=[view.measure]),
    )
    monkeypatch.setattr(runs, "RETRIES", 0)
    with pytest.raises(RuntimeError, match="differ from their raw tables"):
        loads.refresh(warehouse, warehouse, stages=["staged"])


def test_row_count_check_scans_each_table_once(spark, tmp_path):
    # The duplicate and unparseable rows are synthetic. The export table is left empty.
    source = LandedTables(
        spark,
        append_to_tables(
            tmp_path,
            import_hs=[
                make_fact_row(),
                make_fact_row(),
                make_fact_row("N/A"),
                make_fact_row(None, cty_name=None),
            ],
        ),
    )
    with work_done(spark) as metrics:
        loads._check_row_counts(
            {name: source.raw(name) for name in ("import_hs", "export_hs")}
        )
    assert metrics["rows_read"] == 4


def test_incremental_summary_merge_matches_full_rebuild_and_is_idempotent(
    spark, tiny_dir, tmp_path
):
    detail_df = read_detail(spark, tiny_dir)
    table = summary.running_summary(spark, tmp_path)
    first_batch_df = detail_df.filter("hash(place) % 2 = 0")
    second_batch_df = detail_df.filter("hash(place) % 2 != 0")
    summary.merge_into_summary(table, first_batch_df, "first")
    assert (
        not summary.merge_into_summary(table, second_batch_df, "second")
        .filter("rows_before > 0")
        .isEmpty()
    )
    assert (
        summary.merge_into_summary(table, first_batch_df, "first")
        .filter("rows_before != rows_after")
        .isEmpty()
    )
    assert_same_rows(table.read(), run_reference_sql("monthly_summary_table", tiny_dir))


def test_merge_releases_handles_replayed_and_out_of_order_revisions(spark, tmp_path):
    rows = [
        make_fact_row(900, last_update="0"),
        make_fact_row(500, last_update="2024-03-01"),
        make_fact_row("N/A", last_update="2025-06-01"),
    ]
    releases_df = revisions.select_releases(
        read_facts(
            spark, append_to_tables(tmp_path / "data", import_hs=rows), flows=["import"]
        )
    )
    table = revisions.current_imports(spark, tmp_path)
    for batch_filter in (
        "year(released) = 2025",
        "released IS NULL",
        "year(released) = 2024",
        "year(released) = 2024",
    ):
        revisions.merge_releases(table, releases_df.filter(batch_filter))
    assert collect_sorted_tuples(table.read(), "released", "gen_val_mo") == [
        (date(2025, 6, 1), None)
    ]


def test_port_delivery_merge_reports_action_per_key_and_is_idempotent(spark, tmp_path):
    header = [
        "PORT",
        "ALL_VAL_MO",
        "CTY_CODE",
        "E_COMMODITY",
        "YEAR",
        "MONTH",
        "SUMMARY_LVL",
        "ECHO",
    ]
    new_values_by_port = {"1": "100", "2": "N/A", "3": "7"}
    body = [header] + [
        [port, value, "5700", "940350", "2024", "01", "DET", "1*"]
        for port, value in new_values_by_port.items()
    ]
    existing_rows = [
        make_fact_row(100, port=1),
        make_fact_row(100, port=2),
        make_fact_row(5, "2020-01", port=4),
    ]
    data_dir = append_to_tables(
        tmp_path / "data",
        export_port=existing_rows,
        monthly_responses=make_complete_pull(1, body),
    )

    merge_results = collect_sorted_tuples(
        queries.port_delivery_merge(spark, data_dir, tmp_path),
        "port",
        "new_value",
        "action",
    )
    assert merge_results == [
        (1, 100.0, "same"),
        (2, None, "updated"),
        (3, 7.0, "inserted"),
        (4, 5.0, "kept"),
    ]
    rerun_actions = collect_sorted_tuples(
        queries.port_delivery_merge(spark, data_dir, tmp_path), "action"
    )
    assert rerun_actions == [("kept",), ("same",), ("same",), ("same",)]

    table = port_deliveries.port_exports(spark, tmp_path)
    assert collect_sorted_tuples(table.read(), "port", "value_mo") == [
        row[:2] for row in merge_results
    ]
    (unchanged_file,) = set(table.read().inputFiles()) & set(
        table.read(version=1).inputFiles()
    )
    assert "year=2020" in unchanged_file
