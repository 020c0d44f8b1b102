"""Entry points for the streaming jobs, which use the tables in ``data_dir`` as file sources.

Each job processes the available files, ``files_per_batch`` at a time, and returns its output table. When called
again with the same ``output_dir``, it resumes from its checkpoint and processes only new files. If ``every``
specifies a trigger interval, it keeps running instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayledger.sources.monthly_json import with_common_columns
from quayledger.sources.tables import FILES_PER_BATCH, read_table, stream_table
from quayledger.storage import files
from quayledger.storage.workspace import output_folder
from quayledger.streaming import imports, indicators, responses, runner
from quayledger.tariffs.blanket import Events
from quayledger.warehouse.raw import open_tariff
from quayledger.warehouse.revisions import current_imports


def stream_monthly_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Append the rows of each valid monthly response on arrival, without waiting for the rest of its pull.

    Redelivered responses are deduplicated.
    """
    streamed_dir = files.join(output_folder(spark, output_dir), "streamed")
    stream_df = stream_table(spark, data_dir, "monthly_responses", files_per_batch)
    responses.land_monthly(stream_df, streamed_dir, every).awaitTermination()
    return with_common_columns(
        responses.read_streamed_monthly(spark, streamed_dir)
    ).select(
        "pull_id",
        "commodity_prefix",
        "row_no",
        "flow",
        "geo_level",
        "year",
        "month",
        "place",
        "cty_code",
        "commodity",
        "value_mo",
    )


def stream_pull_completion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain a pull status table, so that a load can start as soon as a month is 'complete'."""
    table = responses.pull_status(spark, output_folder(spark, output_dir))
    progress_df = responses.pull_progress(
        stream_table(spark, data_dir, "monthly_responses", files_per_batch)
    )
    runner.upsert_aggregate(progress_df, table, ["pull_id"], every).awaitTermination()
    return table.read().drop("shard")


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly counts of requests, failures and bytes per feed to detect service outages."""
    table = responses.fetch_health(spark, output_folder(spark, output_dir))
    health_df = responses.hourly_health(
        stream_table(spark, data_dir, "monthly_responses", files_per_batch),
        stream_table(spark, data_dir, "sdmx_responses", files_per_batch),
    )
    runner.upsert_aggregate(
        health_df, table, ["feed", "hour_start"], every
    ).awaitTermination()
    return table.read().drop("month_no")


def stream_annual_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Seed the annual indicators from the landed table, then upsert the latest observation for each key."""
    table = indicators.current_indicators(spark, output_folder(spark, output_dir))
    indicators.seed(table, read_table(spark, data_dir, "annual_indicators"))
    stream_df = stream_table(spark, data_dir, "sdmx_responses", files_per_batch)
    indicators.upsert_responses(stream_df, table, every).awaitTermination()
    return table.read().select(*indicators.KEY, "obs_value", "response_id")


def stream_country_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain import totals per country and month, using only the latest release of each key."""
    totals_table = imports.country_totals(spark, output_folder(spark, output_dir))
    stream_df = stream_table(spark, data_dir, "import_hs", files_per_batch)
    imports.upsert_revisions(
        stream_df, current_imports(spark, totals_table.root), totals_table, every
    ).awaitTermination()
    return totals_table.read().drop("year")


def stream_port_duty(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    events: Events | None = None,
    cutoff: date | str | None = None,
) -> DataFrame:
    """Maintain the value and duty of imports from the surcharged country per port and month."""
    table = imports.port_duties(spark, output_folder(spark, output_dir))
    stream_df = stream_table(spark, data_dir, "import_port", files_per_batch)
    duties_df = imports.duty_by_port(
        stream_df, open_tariff(spark, data_dir, events, cutoff)
    )
    runner.upsert_aggregate(
        duties_df, table, ["port", "month_start"], every
    ).awaitTermination()
    return table.read().drop("year")
