"""Monthly effective tariff rates for each six-digit code.

By default the timeline is built *as published*, so that results match previously released figures. That version
has three known defects, which ``corrected=True`` fixes:

* a line that lost its leading zero is assigned to a shifted six-digit code;
* a line that ends on 12/31/9999 gets a null end date and may be dropped;
* ``surcharge_rate`` is forward-filled from the last active surcharge, even across codes.
  ``effective_ad_val_rate`` is not affected by this.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    last_day,
    lit,
    min_by,
    when,
)

from quayledger.functions.dates import month_start, utc_midnight
from quayledger.operators.ordered import run_number, with_preceding_value
from quayledger.storage import files
from quayledger.storage.parquet import write_dataset
from quayledger.tariffs.blanket import BLANKET_EVENTS, Events
from quayledger.tariffs.merge import CUTOFF, roll_up
from quayledger.tariffs.release import Release
from quayledger.tariffs.terms import Rates, Tariff, explode_months, tariff_terms

TIMELINE_SCHEMA = """hts6 string, month timestamp, base_mfn_rate double, surcharge_rate double,
    effective_ad_val_rate double"""
RATE_TOLERANCE = 1e-9


def write_timeline(
    spark: SparkSession, release: Release, landing_dir: str, corrected: bool = False
) -> DataFrame:
    """Overwrite ``tariff_timeline`` in ``landing_dir``, or ``tariff_timeline_corrected`` if ``corrected`` is set."""
    timeline = build_timeline(
        *release.tables(spark), release.events, release.cutoff, corrected
    )
    table_name = "tariff_timeline_corrected" if corrected else "tariff_timeline"
    return write_dataset(timeline, files.join(landing_dir, table_name))


def read_landed_timeline(spark: SparkSession, landing_dir: str) -> DataFrame:
    return spark.read.schema(TIMELINE_SCHEMA).parquet(
        files.join(landing_dir, "tariff_timeline")
    )


def build_timeline(
    schedule: DataFrame,
    crosswalk: DataFrame,
    events: Events = BLANKET_EVENTS,
    cutoff: date | str = CUTOFF,
    corrected: bool = False,
) -> DataFrame:
    """Compute rates per ``hts6`` and ``month`` (UTC midnight). Includes ``blanket_rate`` only if ``corrected``."""
    return build_timeline_from_terms(
        tariff_terms(roll_up(schedule, crosswalk, cutoff, corrected)), events, corrected
    )


def build_timeline_from_terms(
    terms: DataFrame, events: Events, corrected: bool
) -> DataFrame:
    """Build the timeline from terms that are already rolled up and capped at the cutoff."""
    month_no = col("month_no")
    rates = Rates(month_no, events)
    if corrected:
        rate_columns = [
            rates.surcharge.alias("surcharge_rate"),
            rates.blanket.alias("blanket_rate"),
        ]
    else:
        terms = _with_inherited_surcharge(terms)
        own_surcharge = when(month_no >= col("surcharge_first"), col("own"))
        rate_columns = [
            coalesce(own_surcharge, "inherited", lit(0.0)).alias("surcharge_rate")
        ]
    return explode_months(terms).select(
        "hts6",
        utc_midnight(month_start(month_no)).alias("month"),
        "base_mfn_rate",
        *rate_columns,
        rates.effective.alias("effective_ad_val_rate"),
    )


def rate_periods(tariff: Tariff) -> DataFrame:
    """Collapse each code's consecutive months into periods of constant effective rate, adding the previous rate."""
    rate = col("rate")
    window = Window.partitionBy("hts6").orderBy("month_no")
    periods = (
        explode_months(tariff.known_terms)
        .withColumn("rate", tariff.rates(col("month_no")).effective)
        .withColumn(
            "period",
            run_number(F.abs(rate - lag(rate).over(window)) <= RATE_TOLERANCE, window),
        )
        .groupBy("hts6", "period")
        .agg(
            month_start(F.min("month_no")).alias("valid_from"),
            last_day(month_start(F.max("month_no"))).alias("valid_to"),
            count("*").cast("int").alias("months"),
            min_by(rate, "month_no").alias("rate"),
        )
    )
    previous_rate = lag(rate).over(Window.partitionBy("hts6").orderBy("period"))
    return periods.withColumn("previous_rate", previous_rate).drop("period")


def _with_inherited_surcharge(terms: DataFrame) -> DataFrame:
    """Add ``own`` (the code's surcharge, if ever active) and ``inherited`` (forward-filled from preceding codes).

    Runs on one row per code, before exploding by month increases the row count.
    """
    ever_active = "surcharge_first <= surcharge_last AND surcharge_first <= base_last AND base_first <= surcharge_last"
    own_surcharge = when(expr(ever_active), col("surcharge"))
    return with_preceding_value(
        terms.withColumn("own", own_surcharge), "hts6", "own", "inherited"
    )
