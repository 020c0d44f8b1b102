"""Consistency checks within and across the monthly tables.

The service publishes the same trade in several forms: as subtotals, as year-to-date values, and split by
district, port and state. Missing, duplicate and revised rows show up as mismatches between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit, when

from quayledger.functions.aggregates import null_to_zero
from quayledger.sources.schemas import ALL_DISTRICTS, MonthlyTable
from quayledger.warehouse.facts import typed_facts

DOLLAR_TOLERANCE = 0.5
LEVEL_VALUES = {"hs": "district_value", "port": "port_value", "state": "state_value"}


def find_duplicate_keys(raw_df: DataFrame, table: MonthlyTable) -> DataFrame:
    """Return keys with multiple detail rows, with their distinct version count and excess value (sum minus max).

    Rows are compared by SHA-256 digest, so the shuffle carries 32 bytes instead of 39 columns.
    """
    digest = expr(f"unhex(sha2(to_json(array({', '.join(table.columns)})), 256))")
    detail_df = typed_facts(
        raw_df.withColumn("digest", digest), table, keep=["digest"]
    ).filter("is_detail")
    key_cols = ["cty_code", "place", "commodity", "month_start"]
    versions = detail_df.groupBy(*key_cols, "digest", "value_mo").count()
    key_stats = versions.groupBy(key_cols).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("versions"),
        (F.sum(col("value_mo") * col("count")) - F.max("value_mo")).alias(
            "excess_value"
        ),
    )
    return key_stats.filter("row_count > 1").select(
        lit(table.name).alias("table_name"), "*"
    )


def find_subtotal_mismatches(district_facts: DataFrame) -> DataFrame:
    """Find countries, commodities and months where the all-district subtotal or detail is missing, or they differ."""
    valid_df = district_facts.filter(
        "dist_name IS NOT NULL AND has_country AND value_mo IS NOT NULL"
    )
    is_subtotal = col("dist_name") == ALL_DISTRICTS
    totals = valid_df.groupBy("flow", "cty_code", "commodity", "month_start").agg(
        F.sum(when(is_subtotal, col("value_mo"))).alias("subtotal_value"),
        F.sum(when(~is_subtotal, col("value_mo"))).alias("detail_value"),
    )
    subtotal_value = col("subtotal_value")
    detail_value = col("detail_value")
    status = (
        when(subtotal_value.isNull(), "no_subtotal")
        .when(detail_value.isNull(), "no_detail")
        .when(F.abs(subtotal_value - detail_value) > DOLLAR_TOLERANCE, "differs")
    )
    return totals.withColumn("status", status).filter(col("status").isNotNull())


def find_year_to_date_mismatches(district_detail: DataFrame) -> DataFrame:
    """Return months whose published year-to-date value differs from the running total of the monthly values."""
    series_keys = ["flow", "cty_code", "district", "commodity", "year"]
    monthly_df = (
        district_detail.filter(col("district").isNotNull())
        .groupBy(*series_keys, "month")
        .agg(
            null_to_zero(F.max("value_mo")).alias("value"),
            F.max("value_yr").alias("reported_ytd"),
        )
    )
    running_total = F.sum("value").over(
        Window.partitionBy(series_keys).orderBy("month")
    )
    ytd_df = monthly_df.withColumn("computed_ytd", running_total).drop("value")
    return ytd_df.filter(
        F.abs(col("reported_ytd") - col("computed_ytd")) > DOLLAR_TOLERANCE
    )


def reconcile_levels(detail_df: DataFrame) -> DataFrame:
    """Compare yearly trade totals at district, port and state level; they agree if within 1% of the largest."""
    totals = (
        detail_df.filter(col("value_mo").isNotNull())
        .groupBy("flow", "cty_code", "commodity", "year")
        .agg(
            *(
                F.sum(when(col("geo_level") == level, col("value_mo"))).alias(name)
                for level, name in LEVEL_VALUES.items()
            )
        )
    )
    values = [null_to_zero(name) for name in LEVEL_VALUES.values()]
    gap = greatest(*values) - least(*values)
    has_all_levels = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in LEVEL_VALUES.values())
    )
    return totals.withColumns(
        {"gap": gap, "agrees": has_all_levels & (100 * gap <= greatest(*values))}
    )
