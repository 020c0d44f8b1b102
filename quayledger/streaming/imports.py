"""Streaming aggregations over monthly import rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, year
from pyspark.sql.streaming import StreamingQuery

from quayledger.functions.aggregates import null_to_zero, sum_where
from quayledger.operators.lineage import cached
from quayledger.operators.lookup import join_by_size, join_lookup
from quayledger.sources.schemas import MonthlyTable
from quayledger.storage import files
from quayledger.storage.bucketed import BucketedTable
from quayledger.storage.versioned import VersionedTable
from quayledger.streaming import runner
from quayledger.tariffs.terms import Tariff
from quayledger.warehouse import revisions
from quayledger.warehouse.facts import is_surcharged, is_trade, typed_facts


def country_totals(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, files.join(output_dir, "country_totals"), ["year"])


def upsert_revisions(
    raw_imports_df: DataFrame,
    current_table: BucketedTable,
    totals_table: VersionedTable,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into ``current_table``, then recompute the affected country-months in ``totals_table``.

    A revision retracts an earlier value, which a running sum cannot do. The latest records for all keys
    are as large as the fact table, so they are stored in a table rather than in streaming state.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        group_keys = ["cty_code", "month_start"]
        with cached(batch_df):
            current_df = current_table.read(
                periods=revisions.merge_releases(current_table, batch_df)
            )
            updated_totals_df = (
                join_by_size(
                    current_df.select(*group_keys, "gen_val_mo"),
                    batch_df.select(group_keys).distinct(),
                    group_keys,
                )
                .groupBy(*group_keys, year("month_start").alias("year"))
                .agg(
                    count("*").alias("row_count"),
                    null_to_zero(F.sum("gen_val_mo")).alias("total_value"),
                )
            )
            totals_table.upsert(updated_totals_df, group_keys)

    releases_df = revisions.select_releases(
        typed_facts(raw_imports_df, MonthlyTable("import", "hs"))
    )
    return runner.start(releases_df, upsert_batch, totals_table.root, every)


def port_duties(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, files.join(output_dir, "port_duties"), ["year"])


def duty_by_port(raw_port_imports_df: DataFrame, tariff: Tariff) -> DataFrame:
    """Aggregate the value and duty of imports from the surcharged country per port and month.

    The tariff terms are computed once when the stream is set up, not once per micro-batch.
    """
    imports_df = typed_facts(
        raw_port_imports_df, MonthlyTable("import", "port")
    ).filter(is_trade() & is_surcharged())
    imports_df = imports_df.select(
        "port", "month_start", "year", "month_no", "hts6", "value_mo"
    )
    rate = tariff.rates(col("month_no")).effective
    return (
        join_lookup(imports_df, tariff.known_terms, ["hts6"], "left")
        .groupBy("port", "month_start", "year")
        .agg(
            F.sum("value_mo").alias("import_value"),
            sum_where(rate.isNull(), "value_mo").alias("unrated_value"),
            null_to_zero(F.sum(col("value_mo") * rate)).alias("duty"),
        )
    )
