"""Load a newly published tariff into a warehouse, and list the monthly rates that it changes."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from quayledger.tariffs.release import Release
from quayledger.tariffs.timeline import RATE_TOLERANCE, build_timeline
from quayledger.warehouse.metastore import register_views
from quayledger.warehouse.raw import (
    CORRECTED_TIMELINE,
    RATE_CHANGES,
    TERMS,
    TIMELINE,
    Warehouse,
)
from quayledger.warehouse.serving_layer import corrected_timeline, tariff_table_builders
from quayledger.warehouse.staging import VIEWS


def load_release(warehouse: Warehouse, release: Release) -> DataFrame:
    """Replace the stored terms and timelines, and return the stored ``rate_changes`` against the previous release.

    No other table is modified. The release is published only after all writes succeed, so a failed load leaves readers
    on the previous one. Once published, duties and charts use the new release, including its events and cutoff.
    """
    spark = warehouse.spark
    build_id = uuid.uuid4().hex
    timeline_builder = partial(
        build_timeline, *release.tables(spark), release.events, release.cutoff
    )
    warehouse.write(
        {TIMELINE: timeline_builder, **tariff_table_builders(spark, release)}, build_id
    )
    terms = warehouse.table(TERMS).read()
    warehouse.write(
        {CORRECTED_TIMELINE: partial(corrected_timeline, terms, release)}, build_id
    )
    old = warehouse.stored(CORRECTED_TIMELINE)
    new = warehouse.table(CORRECTED_TIMELINE).read()
    warehouse.write(
        {
            RATE_CHANGES: partial(
                rate_changes, new.limit(0) if old is None else old, new
            )
        },
        build_id,
    )

    warehouse.publish(build_id, release)
    VIEWS[TIMELINE].publish(warehouse.raw(TIMELINE))
    register_views(warehouse)
    return warehouse.stored(RATE_CHANGES)


def rate_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two timelines' effective rates, marking each code and month 'added', 'removed', 'same' or 'changed'."""
    before_df, after_df = (
        df.selectExpr(
            "hts6",
            "month",
            f"effective_ad_val_rate AS {side}_rate",
            f"true AS in_{side}",
        )
        for side, df in (("old", old), ("new", new))
    )
    old_rate = col("old_rate")
    new_rate = col("new_rate")
    action = (
        when(col("in_old").isNull(), "added")
        .when(col("in_new").isNull(), "removed")
        .when(
            old_rate.eqNullSafe(new_rate)
            | (F.abs(new_rate - old_rate) <= RATE_TOLERANCE),
            "same",
        )
        .otherwise("changed")
    )
    joined_df = before_df.join(after_df, ["hts6", "month"], "full")
    return joined_df.select("hts6", "month", old_rate, new_rate, action.alias("action"))
