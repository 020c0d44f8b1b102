"""Annual trade protection metrics: specific duties, trade-weighted tariffs and preference margins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lead, try_divide, when

from quayledger.functions.aggregates import null_to_zero, sum_where
from quayledger.functions.codes import commodity_of, is_chapter_range, pad_tariff_line
from quayledger.functions.parsing import integer, nan_to_null
from quayledger.operators.frames import deduplicate_by_rank
from quayledger.operators.lineage import materialize
from quayledger.sources.schemas import (
    GENERAL_RATE_PARTNER,
    VALUE_INDICATORS,
    WEIGHTED_TARIFF_INDICATOR,
)
from quayledger.tariffs.schedule import SENTINEL_RATE_THRESHOLD
from quayledger.warehouse.facts import has_quantity


def compute_ad_valorem_equivalents(
    imports: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Express dollars-per-unit duties as a fraction of value, where schedule and imports use the same unit."""
    rate = col("mfn_specific_rate")
    specific_rates = (
        schedule.filter((rate > 0) & (rate < SENTINEL_RATE_THRESHOLD))
        .groupBy(
            commodity_of(pad_tariff_line("hts8")).alias("hts6"),
            col("quantity_1_code").alias("unit_qy1"),
        )
        .agg(avg(rate).alias("specific_rate"))
    )
    annual_imports = (
        imports.filter(has_quantity())
        .groupBy("commodity", "hts6", "unit_qy1", "year")
        .agg(
            F.sum("value_mo").alias("import_value"),
            F.sum("quantity_mo").alias("quantity"),
        )
    )
    return annual_imports.join(specific_rates, ["hts6", "unit_qy1"]).select(
        "commodity",
        "unit_qy1",
        "year",
        "specific_rate",
        "import_value",
        "quantity",
        (col("specific_rate") * col("quantity") / col("import_value")).alias(
            "ad_valorem_equivalent"
        ),
    )


def compute_tariff_burden(indicators: DataFrame) -> DataFrame:
    """Compute the import-weighted tariff per reporter, partner and year over the non-overlapping chapter ranges.

    Values and rates are in the same table, so they are paired by conditional aggregation instead of a self-join.
    """
    dataset = col("dataset")
    indicator = col("indicator")
    is_value = (dataset == "trade") & (indicator == VALUE_INDICATORS["import"])
    is_rate = (dataset == "tariff") & (indicator == WEIGHTED_TARIFF_INDICATOR)
    product_metrics = (
        indicators.filter((is_value | is_rate) & is_chapter_range("productcode"))
        .groupBy(
            "reporter", "partner", integer("time_period").alias("year"), "productcode"
        )
        .agg(
            avg(when(is_value, nan_to_null("obs_value"))).alias("value"),
            avg(when(is_rate, nan_to_null("obs_value"))).alias("rate"),
        )
        .filter(col("value").isNotNull())
    )
    partner_totals = product_metrics.groupBy("reporter", "partner", "year").agg(
        F.sum("value").alias("import_value"),
        sum_where(col("rate").isNotNull(), "value").alias("rated_value"),
        null_to_zero(F.sum(col("value") * col("rate") / 100)).alias("implied_duty"),
    )
    return partner_totals.withColumn(
        "weighted_rate_pct", try_divide(100 * col("implied_duty"), "rated_value")
    )


def get_latest_rates(partner_tariffs: DataFrame) -> DataFrame:
    """Return the most recently fetched ``partner_rate`` per partner, product and year."""
    valid_tariffs = partner_tariffs.withColumn("year", integer("time_period")).dropna(
        subset=["productcode", "year", "obs_value"]
    )
    key_columns = ["partner", "productcode", "year"]
    latest = deduplicate_by_rank(
        valid_tariffs, key_columns, ["fetched_at", "response_id", "obs_value"]
    )
    return materialize(
        latest.select(*key_columns, col("obs_value").alias("partner_rate"))
    )


def compute_preference_margins(rates: DataFrame) -> DataFrame:
    """Compare partner rates from ``get_latest_rates`` with the general rate in effect that year (an as-of join)."""
    is_general = col("partner") == GENERAL_RATE_PARTNER
    general_rates = rates.filter(is_general).select(
        col("productcode").alias("general_product"),
        col("year").alias("general_year"),
        col("partner_rate").alias("general_rate"),
        lead("year")
        .over(Window.partitionBy("productcode").orderBy("year"))
        .alias("replaced_in"),
    )
    join_condition = expr(
        "productcode = general_product AND year >= general_year AND (replaced_in IS NULL OR year < replaced_in)"
    )
    joined = (
        rates.filter(~is_general)
        .join(general_rates, join_condition, "left")
        .drop("general_product", "replaced_in")
    )
    return joined.withColumn("margin", col("general_rate") - col("partner_rate"))
