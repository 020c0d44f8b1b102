"""Warehouse load pipelines: a refresh from ingested tables, and a full load from fetched responses."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from quayledger.ingest.annual import ingest_annual
from quayledger.ingest.codelists import ingest_codelists
from quayledger.ingest.monthly import ingest_monthly
from quayledger.operators.frames import union_all
from quayledger.plans.runs import RETRY_DELAY_SECONDS, Stage, run_stages
from quayledger.session import run_concurrently
from quayledger.sources.schemas import require_one_of
from quayledger.sources.tables import read_table
from quayledger.storage import files
from quayledger.storage.parquet import write_dataset
from quayledger.tariffs.release import Release
from quayledger.tariffs.timeline import write_timeline
from quayledger.warehouse.metastore import register_views
from quayledger.warehouse.raw import IngestedFiles, RawSource, Warehouse
from quayledger.warehouse.serving_layer import write_serving_layer
from quayledger.warehouse.staging import VIEWS, summarize_views

REFRESH_STAGES = ("raw", "staged")
ALL_STAGES = (*REFRESH_STAGES, "serving")


def refresh(
    warehouse: Warehouse,
    source: RawSource,
    stages: Iterable[str] = REFRESH_STAGES,
    retry_delay: float = RETRY_DELAY_SECONDS,
    resume: bool = True,
    iso_dir: str | None = None,
) -> None:
    """Run the selected stages: rebuild raw tables from ``source``, publish staged views, build the serving layer.

    Results become visible to readers only after the last selected stage succeeds. The serving stage copies
    ``country_iso3`` from ``iso_dir``.
    """
    run_stages(
        warehouse.spark,
        warehouse.root,
        _plan_stages(warehouse, source, stages, iso_dir),
        retry_delay,
        resume,
    )


def full_load(
    warehouse: Warehouse,
    data_dir: str,
    retry_delay: float = RETRY_DELAY_SECONDS,
    resume: bool = True,
    release: Release | None = None,
    stages: Iterable[str] = REFRESH_STAGES,
) -> None:
    """Ingest the responses and the tariff timeline into ``<root>/landing``, then refresh from only those files."""
    spark = warehouse.spark
    landing_dir = files.join(warehouse.root, "landing")
    source = IngestedFiles(spark, landing_dir, release or Release.landed(data_dir))

    def run_annual_stage(_run_id: str) -> None:
        responses_df = read_table(spark, data_dir, "sdmx_responses")
        ingest_annual(
            responses_df, ingest_codelists(responses_df, landing_dir), landing_dir
        )

    def run_monthly_stage(_run_id: str) -> None:
        ingest_monthly(read_table(spark, data_dir, "monthly_responses"), landing_dir)

    def run_tariff_stage(_run_id: str) -> None:
        write_timeline(spark, source.release, landing_dir)

    plan = {
        "annual": run_annual_stage,
        "monthly": run_monthly_stage,
        "tariff": run_tariff_stage,
    } | _plan_stages(warehouse, source, stages, data_dir)
    run_stages(spark, warehouse.root, plan, retry_delay, resume)


def publish_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the nine staged views in this session without reading any rows, and return them keyed by raw table."""
    return {
        table: VIEWS[table].publish(df)
        for table, df in warehouse.complete_build().items()
    }


def summarize_published(warehouse: Warehouse) -> DataFrame:
    """Return row counts and measures per view and year, computed from the published views."""
    return summarize_views(publish_views(warehouse))


def _plan_stages(
    warehouse: Warehouse, source: RawSource, stages: Iterable[str], iso_dir: str | None
) -> dict[str, Stage]:
    selected_stages = sorted(
        {require_one_of(stage, ALL_STAGES, "stage") for stage in stages},
        key=ALL_STAGES.index,
    )

    def run_stage(stage: str, run_id: str) -> None:
        release = source.release if "raw" in selected_stages else warehouse.release
        if stage == "raw":
            warehouse.write_raw(source, run_id)
        elif stage == "staged":
            _check_staging(warehouse.draft(run_id))
        else:
            write_serving_layer(
                warehouse,
                run_id,
                release,
                read_table(warehouse.spark, iso_dir, "country_iso3"),
            )
        if stage == selected_stages[-1]:
            warehouse.publish(run_id, release)
            register_views(warehouse)
            if "staged" in selected_stages:
                publish_views(warehouse)

    return {stage: partial(run_stage, stage) for stage in selected_stages}


def _check_staging(draft: Warehouse) -> None:
    raw = draft.complete_build()
    unreadable_cells_df = union_all(
        VIEWS[table].unreadable_cells(df) for table, df in raw.items()
    )
    tasks = [
        partial(_check_row_counts, raw),
        partial(
            write_dataset,
            unreadable_cells_df,
            files.join(draft.root, "reports", "unreadable_cells"),
        ),
    ]
    run_concurrently(draft.spark, lambda task: task(), tasks)


def _check_row_counts(raw: dict[str, DataFrame]) -> None:
    """Validate that staging preserves row counts, observing each view's input and output in a single scan.

    No columns are selected, so only file footers are read.
    """
    input_metrics, output_metrics = (
        {table: Observation() for table in raw} for _ in range(2)
    )
    row_count = count("*").alias("rows")
    staged_df = union_all(
        VIEWS[table]
        .apply(df.observe(input_metrics[table], row_count))
        .select()
        .observe(output_metrics[table], row_count)
        for table, df in raw.items()
    )
    staged_df.write.format("noop").mode("append").save()
    count_diffs = {
        table: output_metrics[table].get["rows"] - input_metrics[table].get["rows"]
        for table in raw
    }
    if mismatches := {table: diff for table, diff in count_diffs.items() if diff}:
        raise RuntimeError(
            f"Staged views differ from their raw tables by these rows: {mismatches}"
        )
