"""Entry points for running warehouse loads on the tables in ``data_dir``.

``output_dir`` is the root of the warehouse. The staged views are published in the session, and also as permanent
views if ``database`` is set. The tariff comes from the landed tables, or from the published Latin-1 CSV files in
``schedule_path`` and ``crosswalk_path``. The warehouse persists ``events`` and ``cutoff`` for all later queries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    month,
    year,
)

from quayledger.duties.queries import estimated_duty
from quayledger.operators.frames import union_all
from quayledger.plans import loads
from quayledger.plans.runs import RETRY_DELAY_SECONDS
from quayledger.serving.queries import (
    country_volume_map,
    import_export_comparison,
    trade_vs_tariff,
)
from quayledger.storage.workspace import output_folder
from quayledger.tariffs.blanket import BLANKET_EVENTS, Events
from quayledger.tariffs.merge import CUTOFF
from quayledger.tariffs.release import Release
from quayledger.warehouse.raw import LandedTables, Warehouse


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[str] = loads.REFRESH_STAGES,
    retry_delay: float = RETRY_DELAY_SECONDS,
    resume: bool = True,
    output_dir: str | None = None,
    database: str | None = None,
    schedule_path: str | None = None,
    crosswalk_path: str | None = None,
    events: Events = BLANKET_EVENTS,
    cutoff: date | str = CUTOFF,
) -> DataFrame:
    """Run the regular load: rebuild the raw tables from landed data, then validate and publish the staged views.

    Returns the row count, null measure count and measure sum per view and year, or the raw table inventory if the
    'staged' stage is not selected.
    """
    warehouse = Warehouse(spark, output_folder(spark, output_dir), database)
    source = LandedTables(
        spark,
        data_dir,
        Release.landed(data_dir, schedule_path, crosswalk_path, events, cutoff),
    )
    loads.refresh(warehouse, source, stages, retry_delay, resume, iso_dir=data_dir)
    return (
        loads.summarize_published(warehouse)
        if "staged" in stages
        else warehouse.inventory()
    )


def full_load_from_responses(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[str] = loads.REFRESH_STAGES,
    retry_delay: float = RETRY_DELAY_SECONDS,
    resume: bool = True,
    output_dir: str | None = None,
    database: str | None = None,
    schedule_path: str | None = None,
    crosswalk_path: str | None = None,
    events: Events = BLANKET_EVENTS,
    cutoff: date | str = CUTOFF,
) -> DataFrame:
    """Run the initial load, from fetched responses and tariff tables through to staged views.

    Returns the row count, null measure count and measure sum per view and year.
    """
    warehouse = Warehouse(spark, output_folder(spark, output_dir), database)
    release = Release.landed(data_dir, schedule_path, crosswalk_path, events, cutoff)
    loads.full_load(warehouse, data_dir, retry_delay, resume, release, stages)
    return loads.summarize_published(warehouse)


def serving_layer_build(
    spark: SparkSession,
    data_dir: str,
    retry_delay: float = RETRY_DELAY_SECONDS,
    resume: bool = True,
    output_dir: str | None = None,
    database: str | None = "default",
    schedule_path: str | None = None,
    crosswalk_path: str | None = None,
    events: Events = BLANKET_EVENTS,
    cutoff: date | str = CUTOFF,
) -> DataFrame:
    """Run the regular load and build typed facts and aggregates, making the warehouse self-contained.

    Returns a validation summary per dashboard panel and month: the row count, the number of rows without a matching
    ISO code or rate, and the sum of the panel's measure.
    """
    warehouse = Warehouse(spark, output_folder(spark, output_dir), database)
    source = LandedTables(
        spark,
        data_dir,
        Release.landed(data_dir, schedule_path, crosswalk_path, events, cutoff),
    )
    loads.refresh(
        warehouse, source, loads.ALL_STAGES, retry_delay, resume, iso_dir=data_dir
    )

    def to_panel(df: DataFrame, *columns: Column | str) -> DataFrame:
        return df.select(*columns).toDF("panel", "year", "month", "measure", "lookup")

    root = warehouse.root
    period = (year("month_start"), month("month_start"))
    panels = [
        to_panel(
            country_volume_map(spark, root),
            concat("flow", lit("_map")),
            "year",
            "month",
            "total_value",
            "iso3",
        ),
        to_panel(
            trade_vs_tariff(spark, root),
            lit("series"),
            *period,
            "total_val_mo",
            "percent_ad_val_rate",
        ),
        to_panel(
            estimated_duty(spark, root),
            lit("duty"),
            *period,
            "total_duty",
            "effective_rate",
        ),
        to_panel(
            import_export_comparison(spark, root),
            lit("products"),
            "year",
            lit(0),
            "trade_value",
            lit(True),
        ),
    ]
    combined_df = union_all(
        df.withColumn("lookup", isnotnull("lookup")) for df in panels
    )
    return combined_df.groupBy("panel", "year", "month").agg(
        count("*").alias("row_count"),
        count_if(~col("lookup")).alias("unmatched_rows"),
        F.sum("measure").alias("measure_sum"),
    )
