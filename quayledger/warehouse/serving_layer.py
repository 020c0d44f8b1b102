"""Derived tables that let the warehouse serve queries without reading source files or parsing strings.

facts_<table>     the six monthly tables with typed columns, used by all reports
months_<table>    row counts per country, state and month, for pagination
country_totals    trade totals per flow, month and country name, for the map
import_totals     import totals per country name, commodity and month, for time series and duties
country_iso3      the ISO country code lookup
tariff_terms, corrected_timeline
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from quayledger.operators.frames import union_all
from quayledger.sources.schemas import FLOWS
from quayledger.tariffs.release import Release
from quayledger.tariffs.terms import Tariff
from quayledger.tariffs.timeline import build_timeline_from_terms
from quayledger.warehouse.facts import is_trade, typed_facts
from quayledger.warehouse.raw import (
    CORRECTED_TIMELINE,
    MONTHLY,
    TERMS,
    TableBuilders,
    Warehouse,
)


def write_serving_layer(
    warehouse: Warehouse, build_id: str, release: Release, iso_codes: DataFrame
) -> None:
    """Add the serving tables to a build. Raw strings are parsed once, and aggregates read the typed facts."""
    draft = warehouse.draft(build_id)
    builders = {
        "country_iso3": lambda: iso_codes,
        **tariff_table_builders(warehouse.spark, release),
    }
    for name, table in MONTHLY.items():
        builders[f"facts_{name}"] = partial(typed_facts, draft.raw(name), table)
        if table.level != "hs":
            builders[f"months_{name}"] = partial(month_counts, draft.raw(name))
    warehouse.write(builders, build_id)

    facts = {flow: warehouse.table(f"facts_{flow}_hs").read() for flow in FLOWS}
    aggregate_builders = {
        "country_totals": partial(country_totals, union_all(facts.values())),
        "import_totals": partial(import_totals, facts["import"]),
        CORRECTED_TIMELINE: partial(
            corrected_timeline, warehouse.table(TERMS).read(), release
        ),
    }
    warehouse.write(aggregate_builders, build_id)


def tariff_table_builders(spark: SparkSession, release: Release) -> TableBuilders:
    def build_terms() -> DataFrame:
        versions = {
            corrected: release.tariff(spark, corrected).open_terms
            for corrected in (False, True)
        }
        return union_all(
            df.withColumn("corrected", lit(corrected))
            for corrected, df in versions.items()
        )

    return {TERMS: build_terms}


def corrected_timeline(stored_terms: DataFrame, release: Release) -> DataFrame:
    """Build corrected monthly rates from the stored terms, to avoid merging the release files again."""
    tariff = Tariff(stored_terms.filter("corrected"), release.events, release.cutoff)
    return build_timeline_from_terms(tariff.terms, tariff.events, corrected=True)


def country_totals(facts: DataFrame) -> DataFrame:
    detail_df = facts.filter("is_detail")
    return detail_df.groupBy("flow", "year", "month", "cty_name").agg(
        F.sum("value_mo").alias("total_value")
    )


def import_totals(facts: DataFrame) -> DataFrame:
    """Aggregate imports: ``total_val_mo`` sums all district-level rows, ``value_mo`` only the trade rows among them."""
    return (
        facts.filter("has_place")
        .groupBy("cty_name", "commodity", "hts6", "month_start", "month_no")
        .agg(
            F.sum("value_mo").alias("total_val_mo"),
            F.sum(when(is_trade(), col("value_mo"))).alias("value_mo"),
        )
    )


def month_counts(raw: DataFrame) -> DataFrame:
    return raw.groupBy(
        *(
            name
            for name in ("year", "month", "cty_name", "state")
            if name in raw.columns
        )
    ).count()
