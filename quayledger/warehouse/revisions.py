"""Import revisions: records that repeat an existing key with a later release date.

Deduplication keeps the latest release, breaking ties by highest value; null release dates rank as oldest.
Taking a maximum is order-independent and idempotent, so deliveries can be replayed or arrive out of order.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from quayledger.functions.dates import as_date
from quayledger.operators.frames import deduplicate_by_rank
from quayledger.operators.lineage import materialize_as_parquet
from quayledger.storage import files
from quayledger.storage.bucketed import BucketedTable

KEY = ("cty_code", "district", "commodity", "month_start")
RANKING = ("released", "gen_val_mo")


def select_releases(import_facts: DataFrame) -> DataFrame:
    """Select the key, release date and value of every import record with a complete key."""
    detail_df = import_facts.filter("is_detail AND district IS NOT NULL")
    return detail_df.select(*KEY, "released", col("value_mo").alias("gen_val_mo"))


def current_imports(spark: SparkSession, output_dir: str) -> BucketedTable:
    """Return the table holding the latest release of each key, bucketed within each month."""
    return BucketedTable(
        spark, files.join(output_dir, "current_imports"), "month_start", KEY
    )


def merge_releases(table: BucketedTable, delivery: DataFrame) -> list[str]:
    """Upsert a delivery of ``select_releases`` rows. Rewrite only the affected buckets and return their months."""
    return table.merge(
        deduplicate_by_rank(delivery, KEY, RANKING),
        lambda existing, updates: deduplicate_by_rank(
            existing.unionByName(updates), KEY, RANKING
        ),
    )


def load_by_release_year(
    table: BucketedTable, history: DataFrame, base_year: int
) -> None:
    """Create the table from all releases up to ``base_year``, then merge each later year as one delivery.

    This produces one readable table version per release year.
    """
    with_delivery = history.withColumn(
        "delivery", greatest(F.year("released"), lit(base_year))
    )
    deliveries = materialize_as_parquet(
        deduplicate_by_rank(with_delivery, ["delivery", *KEY], RANKING), ["delivery"]
    )
    later_years = (
        deliveries.select("delivery")
        .filter(col("delivery") > base_year)
        .distinct()
        .collect()
    )
    table.replace(deliveries.filter(col("delivery") == base_year).drop("delivery"))
    for (year,) in sorted(later_years):
        merge_releases(table, deliveries.filter(col("delivery") == year))


def vintage_totals(history: DataFrame, as_of_dates: Iterable[date | str]) -> DataFrame:
    """Compute point-in-time monthly country totals for each as-of date.

    A single aggregation finds each key's latest release for all dates, which avoids duplicating rows per date.
    """
    dates = sorted({as_date(as_of) for as_of in as_of_dates})
    released = col("released")
    vintages = [
        struct(
            lit(as_of).alias("as_of"),
            F.max(
                when(released.isNull() | (released <= as_of), struct(*RANKING))
            ).alias("winner"),
        )
        for as_of in dates
    ]
    latest_releases = (
        history.groupBy(*KEY)
        .agg(array(*vintages).alias("vintages"))
        .select("cty_code", "month_start", inline("vintages"))
        .filter("winner IS NOT NULL AND month_start <= as_of")
    )
    return latest_releases.groupBy("as_of", "cty_code", "month_start").agg(
        count("*").alias("row_count"), F.sum("winner.gen_val_mo").alias("total_value")
    )


def revision_sizes(history: DataFrame) -> DataFrame:
    """Compute the net and absolute revision per month between the first and latest releases.

    Rows with a missing release date or an unparsable value are excluded because they cannot be ordered or compared.
    """
    value = col("gen_val_mo")
    first_and_latest = (
        history.dropna(subset=list(RANKING))
        .groupBy(*KEY)
        .agg(
            min_by(value, struct("released", -value)).alias("first"),
            max_by(value, struct("released", value)).alias("latest"),
        )
    )
    change = col("latest") - col("first")
    return first_and_latest.groupBy("month_start").agg(
        count("*").alias("figures"),
        count_if(change != 0).alias("revised_figures"),
        F.sum("first").alias("first_value"),
        F.sum("latest").alias("latest_value"),
        try_divide(F.sum(change), F.sum("first")).alias("net_revision"),
        try_divide(F.sum(F.abs(change)), F.sum("first")).alias("absolute_revision"),
    )
