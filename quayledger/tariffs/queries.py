"""Tariff jobs that run on the schedule and crosswalk tables in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayledger.sources.tables import read_table
from quayledger.storage.workspace import output_folder
from quayledger.tariffs import families, merge, timeline
from quayledger.tariffs.blanket import BLANKET_EVENTS, Events
from quayledger.tariffs.release import Release
from quayledger.tariffs.schedule import (
    prepare_schedule,
    read_tariff_tables,
    surcharge_lines,
)


def tariff_timeline_build(
    spark: SparkSession,
    data_dir: str,
    schedule_path: str | None = None,
    crosswalk_path: str | None = None,
    events: Events = BLANKET_EVENTS,
    cutoff: date | str = merge.CUTOFF,
    corrected: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute and write the monthly tariff rates for each six-digit code.

    Returns one row per ``hts6`` and ``month``. The effective rate is the sum of the base MFN rate, any active
    surcharge and the blanket rate from ``events``. ``schedule_path`` and ``crosswalk_path`` override the landed
    tables, for example with the published Latin-1 CSV files.
    """
    release = Release.landed(data_dir, schedule_path, crosswalk_path, events, cutoff)
    return timeline.write_timeline(
        spark, release, output_folder(spark, output_dir), corrected
    )


def tariff_timeline_corrected(
    spark: SparkSession,
    data_dir: str,
    events: Events = BLANKET_EVENTS,
    cutoff: date | str = merge.CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the corrected timeline: zero-pad codes, keep open-ended lines and report only active surcharges.

    Includes the monthly ``blanket_rate``, so the three components sum to the effective rate.
    """
    return tariff_timeline_build(
        spark,
        data_dir,
        events=events,
        cutoff=cutoff,
        corrected=True,
        output_dir=output_dir,
    )


def chapter99_surcharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schedule's surcharge lines with numeric rates, parsed from the rate text where necessary."""
    return surcharge_lines(
        prepare_schedule(read_table(spark, data_dir, "tariff_schedule"))
    )


def tariff_line_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join tariff lines to their surcharges through the crosswalk.

    Returns one row per schedule row, crosswalk entry and surcharge validity period. Useful for tracing the
    inputs to a commodity's mean rate.
    """
    return merge.merge_lines(*read_tariff_tables(spark, data_dir))


def tariff_hs6_rollup(
    spark: SparkSession, data_dir: str, cutoff: date | str = merge.CUTOFF
) -> DataFrame:
    """Return mean rates and the overall validity period per six-digit code, the grain of the trade data."""
    return merge.roll_up(*read_tariff_tables(spark, data_dir), cutoff)


def tariff_rate_periods(
    spark: SparkSession,
    data_dir: str,
    events: Events = BLANKET_EVENTS,
    cutoff: date | str = merge.CUTOFF,
) -> DataFrame:
    """Return the corrected timeline as a change log, with one row per code and constant-rate period."""
    return timeline.rate_periods(
        Release.landed(data_dir, events=events, cutoff=cutoff).tariff(spark)
    )


def tariff_crosswalk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the join outcome for each crosswalk pair, since the merge silently drops and fans out rows.

    ``status`` is 'unknown_line', 'dropped_line', 'unknown_surcharge', 'multiplied' or 'ok'.
    """
    return merge.audit_crosswalk(*read_tariff_tables(spark, data_dir))


def surcharge_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of commodities linked by shared surcharges, to scope the impact of a review.

    Returns one row per ``hts6``, with its family and the family's commodity and surcharge counts.
    """
    return families.find_families(*read_tariff_tables(spark, data_dir))
