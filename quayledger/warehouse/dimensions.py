"""Country and commodity dimensions derived from the facts, where names and descriptions change over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_sub,
    lag,
    lead,
    min_by,
    struct,
    trim,
    unix_date,
    upper,
    when,
)

from quayledger.functions.aggregates import label_of_largest


def description_history(facts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension of commodity descriptions with their validity periods.

    Uses the most frequent description in each month, so an occasional misspelling does not create a new version.
    The window functions run on one row per commodity and month.
    """
    monthly_descriptions = (
        facts.filter(col("description").isNotNull())
        .groupBy("commodity", col("month_start").alias("valid_from"), "description")
        .count()
        .groupBy("commodity", "valid_from")
        .agg(label_of_largest("description", "count").alias("description"))
    )
    window = Window.partitionBy("commodity").orderBy("valid_from")
    versions = monthly_descriptions.withColumn(
        "previous", lag("description").over(window)
    ).filter(~col("description").eqNullSafe(col("previous")))
    valid_to = date_sub(lead("valid_from").over(window), 1)
    return versions.select(
        "commodity", "valid_from", valid_to.alias("valid_to"), "description"
    ).withColumn("is_current", col("valid_to").isNull())


def country_months(facts: DataFrame) -> DataFrame:
    """Pre-aggregate row counts and detail values by country code, name, flow and month for country reports."""
    return (
        facts.filter("has_country")
        .groupBy("cty_code", "cty_name", "flow", "month_start")
        .agg(
            count("*").alias("rows"),
            F.sum(when(col("is_detail"), col("value_mo"))).alias("value"),
        )
    )


def countries(monthly_totals: DataFrame, iso_codes: DataFrame) -> DataFrame:
    """Return one row per code in ``country_months``, with its latest name and an ISO code matching any of its names."""
    names = (
        monthly_totals.groupBy("cty_code", _normalize_name("cty_name").alias("name"))
        .agg(
            F.sum("rows").alias("rows"),
            F.min("month_start").alias("first"),
            F.max("month_start").alias("last"),
        )
        .filter(col("name") != "")
    )
    sort_key = struct(-unix_date("last"), -col("rows"), "name")
    return (
        names.join(iso_by_name(iso_codes, _normalize_name("name")), "name", "left")
        .groupBy("cty_code")
        .agg(
            min_by("name", sort_key).alias("cty_name"),
            count("*").alias("name_count"),
            F.min("first").alias("first_month"),
            F.max("last").alias("last_month"),
            F.min("iso3").alias("iso3"),
        )
    )


def iso_by_name(iso_codes: DataFrame, name: Column) -> DataFrame:
    """Deduplicate the lookup to one ISO code per ``name`` to prevent join fan-out.

    The country list is broadcast because it is bounded at a few hundred rows.
    """
    return broadcast(
        iso_codes.groupBy(name.alias("name")).agg(F.min("iso3").alias("iso3"))
    )


def _normalize_name(column: str) -> Column:
    return upper(trim(column))
