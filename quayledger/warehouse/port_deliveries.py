"""Upsert newly fetched exports by port. The latest fetched value overwrites the stored one, even if it is null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from quayledger.functions.parsing import integer, number
from quayledger.ingest import monthly
from quayledger.operators.frames import deduplicate_by_rank
from quayledger.operators.lineage import materialize
from quayledger.operators.lookup import join_lookup
from quayledger.sources.schemas import COUNTRY_LEVEL
from quayledger.storage import files
from quayledger.storage.versioned import VersionedTable

KEY = ["port", "cty_code", "commodity", "year", "month"]


def port_exports(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, files.join(output_dir, "port_exports"), ["year"])


def deduplicate_by_max_value(detail: DataFrame) -> DataFrame:
    """Keep the maximum value per key for the initial load, since landed rows have no usable date to order by."""
    return detail.groupBy(KEY).agg(F.max("value_mo").alias("value_mo"))


def get_latest_fetched_values(responses: DataFrame) -> DataFrame:
    """Return the latest value for each key from complete pulls. Pulls for other tables are not parsed."""
    port_responses = responses.filter("flow = 'export' AND geo_level = 'port'")
    pull_responses = join_lookup(
        responses, port_responses.select("pull_id").distinct(), ["pull_id"]
    )
    pulls = monthly.summarize_pulls(monthly.validate(pull_responses))
    accepted_rows = monthly.extract_accepted_rows(
        port_responses, pulls, keep=["fetched_at", "response_id"]
    )
    order_cols = ["fetched_at", "response_id", "row_no"]
    typed_rows = (
        accepted_rows.filter(col("summary_lvl") == COUNTRY_LEVEL)
        .withColumnRenamed("e_commodity", "commodity")
        .select(
            *(integer(name).alias(name) for name in KEY),
            *order_cols,
            number("all_val_mo").alias("value_mo"),
        )
    )
    return deduplicate_by_rank(
        typed_rows.dropna(subset=KEY), KEY, [*order_cols, "value_mo"]
    ).drop(*order_cols)


def merge_delivery(table: VersionedTable, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``table`` and label each key 'kept', 'inserted', 'same' or 'updated'."""
    batch = materialize(batch)
    snapshot = table.read().select(*KEY, struct("value_mo").alias("stored"))
    table.upsert(batch, KEY)

    joined = snapshot.join(
        batch.select(*KEY, struct("value_mo").alias("delivered")), KEY, "full"
    )
    existing = col("stored")
    incoming = col("delivered")
    action = (
        when(incoming.isNull(), "kept")
        .when(existing.isNull(), "inserted")
        .when(existing.value_mo.eqNullSafe(incoming.value_mo), "same")
        .otherwise("updated")
    )
    return joined.select(
        *KEY,
        existing.value_mo.alias("old_value"),
        coalesce(incoming, existing).value_mo.alias("new_value"),
        action.alias("action"),
    )
