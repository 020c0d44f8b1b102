"""Checks on the raw string values of the monthly tables, before type casting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, get, length, lit, split

from quayledger.functions.aggregates import sum_where
from quayledger.operators.frames import union_all
from quayledger.sources.schemas import NO_CODE
from quayledger.storage import files
from quayledger.storage.parquet import write_dataset
from quayledger.warehouse.facts import MONTH_START_SQL
from quayledger.warehouse.staging import VIEWS


class UnparseableCellsError(ValueError):
    """Raised in strict mode when a non-null cell that staging must cast cannot be parsed."""


def quarantine_bad_rows(
    tables: Mapping[str, DataFrame], output_dir: str, strict: bool = False
) -> DataFrame:
    """Write every row with an unparseable cell to ``<output_dir>/quarantine`` and return those rows.

    Rows keep all their columns and list the invalid ones in ``bad_cells``. In ``strict`` mode, the error is raised
    after the quarantine has been written, so that the rows can be inspected.
    """
    invalid_df = union_all(
        VIEWS[name].bad_rows(raw_df).withColumn("table_name", lit(name))
        for name, raw_df in tables.items()
    )
    path = files.join(output_dir, "quarantine")
    quarantine_df = write_dataset(invalid_df, path, ["table_name"])
    if strict and (count := quarantine_df.count()):
        raise UnparseableCellsError(f"{count} row(s) have unreadable cells; see {path}")
    return quarantine_df


def build_reject_report(quarantine_df: DataFrame) -> DataFrame:
    """Return each invalid value per table and column, with its count and its first and last month."""
    cells = quarantine_df.select(
        "table_name",
        explode("bad_cells").alias("column_name", "bad_text"),
        expr(MONTH_START_SQL).alias("month_start"),
    )
    return cells.groupBy("table_name", "column_name", "bad_text").agg(
        F.count("*").alias("cells"),
        F.min("month_start").alias("first_month"),
        F.max("month_start").alias("last_month"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, dash and exact distinct counts and length ranges per string column, in one scan per table.

    Cells are pre-aggregated by distinct value. This distributes each column across all tasks, and every statistic
    can be derived from those counts.
    """
    text = col("text")
    return (
        union_all(
            _value_counts(raw_df).withColumn("table_name", lit(name))
            for name, raw_df in tables.items()
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_where(text.isNull(), "count").alias("null_count"),
            sum_where(text == NO_CODE, "count").alias("dash_count"),
            F.count(text).alias("distinct_count"),
            F.min(length(text)).alias("min_length"),
            F.max(length(text)).alias("max_length"),
        )
    )


def _value_counts(raw_df: DataFrame) -> DataFrame:
    """Return ``(column_name, text, count)``, with a zero-count row per column so that empty tables still appear."""
    cells = raw_df.selectExpr(
        f"posexplode(array({', '.join(raw_df.columns)})) AS (position, text)"
    )
    column_names = split(lit(" ".join(raw_df.columns)), " ")
    counts = cells.groupBy("position", "text").count()
    zeros = raw_df.sparkSession.range(len(raw_df.columns), numPartitions=1).selectExpr(
        "id AS position", "0 AS count"
    )
    return union_all([counts, zeros]).withColumn(
        "column_name", get(column_names, col("position").cast("int"))
    )
