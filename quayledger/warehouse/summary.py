"""Pre-aggregated totals per country, commodity and month, so dashboards avoid scanning district-level rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from quayledger.functions.aggregates import null_to_zero
from quayledger.operators.lineage import materialize
from quayledger.storage import files
from quayledger.storage.parquet import write_dataset
from quayledger.storage.versioned import VersionedTable

KEY = ["flow", "cty_code", "commodity", "year", "month"]
MEASURES = ("row_count", "total_value", "air_value", "vessel_value")


def summarize(detail_df: DataFrame) -> DataFrame:
    """Aggregate detail rows by ``KEY``. All measures are additive, so summaries can be merged incrementally."""
    return detail_df.groupBy(KEY).agg(
        count("*").alias("row_count"),
        F.sum("value_mo").alias("total_value"),
        F.sum("air_val_mo").alias("air_value"),
        F.sum("ves_val_mo").alias("vessel_value"),
    )


def write_summary(detail_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``<output_dir>/monthly_summary``, partitioned by flow and year, and return its rows."""
    return write_dataset(
        summarize(detail_df),
        files.join(output_dir, "monthly_summary"),
        ["flow", "year"],
    )


def running_summary(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the summary table that is updated incrementally with each delivery."""
    return VersionedTable(spark, files.join(output_dir, "running_summary"), ["year"])


def merge_into_summary(
    table: VersionedTable, detail_df: DataFrame, delivery_id: str
) -> DataFrame:
    """Merge a delivery of detail rows into the summary and return its keys with totals before and after.

    Earlier detail rows are not read. ``delivery_id`` is committed together with the new totals, so the
    merge is idempotent.
    """
    delta = materialize(summarize(detail_df))
    before_df = table.read() if table.exists() else delta.limit(0)
    table.merge(delta, _combine_summaries, label=delivery_id)

    def select_totals(summary_df: DataFrame, suffix: str) -> DataFrame:
        renames = {"row_count": f"rows_{suffix}", "total_value": f"value_{suffix}"}
        return summary_df.select(*KEY, *renames).withColumnsRenamed(renames)

    updated_df = select_totals(table.read(), "after").join(delta, KEY, "left_semi")
    return updated_df.join(select_totals(before_df, "before"), KEY, "left").select(
        *KEY,
        null_to_zero("rows_before").alias("rows_before"),
        "rows_after",
        "value_before",
        "value_after",
    )


def _combine_summaries(stored: DataFrame, delta: DataFrame) -> DataFrame:
    return (
        stored.unionByName(delta)
        .groupBy(KEY)
        .agg(*(F.sum(name).alias(name) for name in MEASURES))
    )
