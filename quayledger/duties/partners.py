"""Ordinary duty on imports from all countries, using the per-partner rates from the annual tariff source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    sort_array,
    struct,
    trim,
    upper,
)

from quayledger.functions.aggregates import label_of_largest
from quayledger.operators.lineage import materialize_as_parquet
from quayledger.operators.lookup import join_lookup
from quayledger.sources.schemas import GENERAL_RATE_PARTNER


def compute_partner_duties(
    imports: DataFrame, rates: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute general and applied rates (in percent), duty and preference savings per country, commodity and year.

    ``rates`` is the output of ``yearly.get_latest_rates``, and ``countries`` is the tariff source's ``(code, name)``
    lookup table. A rate stays in effect until the partner's next rate. Each product's rate history is collected
    into a small array, so the as-of lookup needs no range join.
    """
    totals_by_name = materialize_as_parquet(
        imports.groupBy(
            "cty_code",
            "commodity",
            "hts6",
            "year",
            _normalize_name("cty_name").alias("name"),
        ).agg(F.sum("value_mo").alias("import_value"), count("*").alias("rows"))
    )
    totals = totals_by_name.groupBy("cty_code", "commodity", "hts6", "year").agg(
        F.sum("import_value").alias("import_value")
    )
    rate_history = sort_array(collect_list(struct("year", "partner_rate")), asc=False)
    histories = rates.groupBy("partner", col("productcode").alias("hts6")).agg(
        rate_history.alias("own")
    )
    general_histories = histories.filter(
        col("partner") == GENERAL_RATE_PARTNER
    ).selectExpr("hts6", "own AS general")

    enriched = join_lookup(
        totals, _map_partner_codes(totals_by_name, countries), ["cty_code"], "left"
    )
    enriched = join_lookup(enriched, general_histories, ["hts6"], "left").join(
        histories, ["partner", "hts6"], "left"
    )
    value = col("import_value")
    general_rate = _rate_in_force("general")
    applied_rate = coalesce(_rate_in_force("own"), general_rate)
    return enriched.select(
        "cty_code",
        "commodity",
        "year",
        "partner",
        value,
        general_rate.alias("general_rate"),
        applied_rate.alias("applied_rate"),
        (value * applied_rate / 100).alias("duty"),
        (value * (general_rate - applied_rate) / 100).alias("preference_saving"),
    )


def _map_partner_codes(totals_by_name: DataFrame, countries: DataFrame) -> DataFrame:
    """Map each partner to the most frequent country code for its name, since the two sources share no code."""
    counts = totals_by_name.groupBy("name", "cty_code").agg(F.sum("rows").alias("rows"))
    code_by_name = counts.groupBy("name").agg(
        label_of_largest("cty_code", "rows").alias("cty_code")
    )
    partners = countries.filter(col("code") != GENERAL_RATE_PARTNER).select(
        "code", _normalize_name("name").alias("name")
    )
    return (
        partners.join(code_by_name, "name")
        .groupBy("cty_code")
        .agg(F.min("code").alias("partner"))
    )


def _rate_in_force(history_col: str) -> Column:
    return get(F.filter(history_col, lambda entry: entry.year <= col("year")), 0)[
        "partner_rate"
    ]


def _normalize_name(name_col: str) -> Column:
    return upper(trim(name_col))
