"""Tests that streams match batch results regardless of micro-batch boundaries and recover from interruptions."""

from __future__ import annotations

import pytest
from quayledger.sources.tables import stream_table
from quayledger.streaming import compaction, queries, responses, runner
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import (
    append_to_tables,
    make_monthly_response,
    make_sdmx_response,
    make_complete_pull,
)

STREAMED_TABLES = {
    "stream_monthly_ingest": ["monthly_responses"],
    "stream_pull_completion": ["monthly_responses"],
    "stream_fetch_health": ["monthly_responses", "sdmx_responses"],
    "stream_annual_upsert": ["sdmx_responses"],
    "stream_country_totals": ["import_hs"],
    "stream_port_duty": ["import_port"],
}


def test_ingest_deduplicates_redelivered_responses_and_quarantines_all_failures(
    spark, tmp_path
):
    body = [["ALL_VAL_MO", "ECHO"], ["5", "1*"], ["5", "1*"]]
    for minute in (10_000, 0):
        batch = [
            make_monthly_response(1, 1, body, minute),
            make_monthly_response(1, 1, body, minute, http_status=500),
        ]
        data_dir = append_to_tables(tmp_path / "data", monthly_responses=batch)
    ingested_df = queries.stream_monthly_ingest(
        spark, data_dir, output_dir=tmp_path, files_per_batch=1
    )
    assert collect_sorted_tuples(ingested_df, "row_no", "value_mo") == [
        (1, "5"),
        (2, "5"),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/streamed/quarantine")
    assert collect_sorted_tuples(quarantine_df, "batch_id", "reject_reason") == [
        (0, "http_500"),
        (1, "http_500"),
    ]


def test_malformed_xml_is_quarantined(spark, tmp_path):
    # Synthetic response with a truncated body.
    data_dir = append_to_tables(
        tmp_path / "data", sdmx_responses=[make_sdmx_response("trade", "<message:Gen")]
    )
    assert queries.stream_annual_upsert(spark, data_dir, output_dir=tmp_path).isEmpty()
    quarantine_df = spark.read.parquet(f"{tmp_path}/current_indicators/quarantine")
    assert collect_sorted_tuples(quarantine_df, "body", "reject_reason") == [
        ("<message:Gen", "malformed_xml")
    ]


def test_running_stream_updates_pull_status(spark, tmp_path):
    pull_responses = make_complete_pull(1, [["ECHO"]])
    data_dir = append_to_tables(tmp_path / "data")
    table = responses.pull_status(spark, tmp_path)
    progress_df = responses.pull_progress(
        stream_table(spark, data_dir, "monthly_responses")
    )
    query = runner.upsert_aggregate(
        progress_df, table, ["pull_id"], every="200 milliseconds"
    )
    steps = [
        (pull_responses[:8], (8, "open")),
        ([make_monthly_response(1, 9, "")], (8, "failed")),
        (pull_responses[8:], (9, "complete")),
    ]
    try:
        for batch, expected in steps:
            append_to_tables(data_dir, monthly_responses=batch)
            query.processAllAvailable()
            assert collect_sorted_tuples(table.read(), "prefixes_done", "status") == [
                expected
            ]
    finally:
        query.stop()


def test_compaction_preserves_rows_and_rewrites_only_years_with_new_data(
    spark, tmp_path
):
    def ingest_pull(pull_id: int, *years: str | None) -> str:
        body = [
            ["YEAR", "ALL_VAL_MO", "ECHO"],
            *([year, " 05", "1*"] for year in years),
        ]
        data_dir = append_to_tables(
            tmp_path / "data",
            monthly_responses=[make_monthly_response(pull_id, 1, body)],
        )
        queries.stream_monthly_ingest(spark, data_dir, output_dir=tmp_path)
        return data_dir

    streamed_dir = f"{tmp_path}/streamed"
    table = compaction.open_compacted_table(spark, tmp_path)
    compaction.compact(spark, streamed_dir, tmp_path)
    assert compaction.compaction_report(spark, streamed_dir, tmp_path).isEmpty()
    ingest_pull(1, "2023", "2023", "2024", None)
    ingest_pull(2, "2023", "")
    compaction.compact(spark, streamed_dir, tmp_path)
    files_before = set(table.read().inputFiles())
    data_dir = ingest_pull(3, "2024")
    for _ in range(2):
        compaction.compact(spark, streamed_dir, tmp_path)

    (rewritten_file,) = set(table.read().inputFiles()) - files_before
    assert "export-port-2024" in rewritten_file
    report_df = compaction.compaction_report(spark, streamed_dir, tmp_path).drop(
        "flow", "geo_level", "bytes_after"
    )
    expected = [
        ("", 1, 1, 5, 1, 1),
        ("2023", 3, 2, 15, 2, 1),
        ("2024", 2, 2, 10, 2, 1),
        (None, 1, 1, 5, 1, 1),
    ]
    assert collect_sorted_tuples(report_df) == expected
    compacted_tables = compaction.CompactedTables(spark, data_dir, compact_dir=tmp_path)
    assert (
        collect_sorted_tuples(compacted_tables.raw("export_port"), "all_val_mo")
        == [(" 05",)] * 7
    )
