"""Read and prepare the published tariff schedule and the crosswalk from tariff lines to surcharges."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, regexp_extract, when

from quayledger.functions.aggregates import null_to_zero
from quayledger.functions.codes import commodity_of, pad_tariff_line, remove_dots
from quayledger.functions.parsing import (
    empty_to_null,
    parse_month_day_year,
    nan_to_null,
)
from quayledger.operators.frames import require_columns
from quayledger.sources.csv_files import LATIN_1, read_csv, read_csv_by_position
from quayledger.sources.schemas import SCHEMAS, column_types
from quayledger.sources.tables import read_table

log = logging.getLogger(__name__)

SCHEDULE_SCHEMA = """hts8 string, brief_description string, mfn_text_rate string, mfn_ad_val_rate double,
    mfn_specific_rate double, mfn_other_rate double, begin_effect_date string, end_effective_date string,
    additional_duty string"""
RATES = ("mfn_ad_val_rate", "mfn_specific_rate", "mfn_other_rate")
DATES = ("begin_effect_date", "end_effective_date")

# Schedule conventions: the surcharge chapter, the sentinel values that mean "see the rate text", and the
# format of percentages in that text.
SURCHARGE_CHAPTER = "99"
SENTINEL_RATE_THRESHOLD = 9999
SENTINEL_RATE = 9999.999999
PERCENTAGE_PATTERN = r"([0-9]+(?:\.[0-9]+)?)\s*%"

# Date range of a nanosecond timestamp. The published timeline treats out-of-range dates as null.
PUBLISHED_DATE_RANGE = (date(1677, 9, 22), date(2262, 4, 11))


def read_tariff_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the landed schedule and crosswalk tables."""
    return read_table(spark, data_dir, "tariff_schedule"), read_table(
        spark, data_dir, "tariff_crosswalk"
    )


def read_schedule(spark: SparkSession, path: str) -> DataFrame:
    """Read the schedule from a ``.parquet`` path or Latin-1 CSV files, raising an error if a column is missing."""
    if not _is_parquet(path):
        return read_csv(spark, path, SCHEDULE_SCHEMA, LATIN_1)
    _require_schedule_columns(spark.read.parquet(path))
    return spark.read.schema(SCHEDULE_SCHEMA).parquet(path)


def read_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    """Read the crosswalk from a ``.parquet`` path or Latin-1 CSV files."""
    if _is_parquet(path):
        return spark.read.parquet(path)
    return read_csv_by_position(spark, path, SCHEMAS["tariff_crosswalk"], LATIN_1)


def load_schedule(spark: SparkSession, path: str) -> DataFrame:
    """Read and prepare the published schedule, logging the number of unparseable dates."""
    schedule = read_schedule(spark, path)
    for column, count in count_unparseable_dates(schedule).items():
        log.log(
            logging.WARNING if count else logging.INFO,
            "%s: %d unreadable date(s)",
            column,
            count,
        )
    return prepare_schedule(schedule)


def count_unparseable_dates(schedule: DataFrame) -> dict[str, int]:
    """Count the non-null values in each date column that are malformed or out of range."""
    counts = [
        count_if(col(name).isNotNull() & _parse_date(name, False).isNull()).alias(name)
        for name in DATES
    ]
    return schedule.agg(*counts).first().asDict()


def prepare_schedule(schedule: DataFrame, corrected: bool = False) -> DataFrame:
    """Select the required columns, derive the six-digit code ``hts6`` and parse the dates.

    The default matches the published timeline: ``hts6`` comes from the unpadded code, so it shifts if a leading
    zero was lost, and the open-ended date 12/31/9999 becomes null. ``corrected`` zero-pads the code first and
    skips the date range check.
    """
    _require_schedule_columns(schedule)
    hts8 = pad_tariff_line("hts8") if corrected else col("hts8")
    return schedule.select(
        hts8.alias("hts8"),
        commodity_of(hts8).alias("hts6"),
        "brief_description",
        "mfn_text_rate",
        *(nan_to_null(name).alias(name) for name in RATES),
        *(_parse_date(name, corrected).alias(name) for name in DATES),
        "additional_duty",
    )


def prepare_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """Return ``(hts8, mapped_99_code)`` without dots. Columns map by position because published headers vary."""
    if len(crosswalk.columns) != 2:
        raise ValueError(
            f"The crosswalk needs two columns, line and surcharge, not {crosswalk.columns}"
        )
    column_names = ("hts8", "mapped_99_code")
    return crosswalk.toDF(*column_names).select(
        *(remove_dots(name).alias(name) for name in column_names)
    )


def surcharge_lines(prepared_schedule: DataFrame) -> DataFrame:
    """Return the surcharge lines with numeric rates.

    Sentinel rates are replaced by the first percentage in the rate text. Missing rates default to 0.
    """
    numeric_rate = col("mfn_ad_val_rate")
    parsed_rate = (
        empty_to_null(regexp_extract("mfn_text_rate", PERCENTAGE_PATTERN, 1)).cast(
            "double"
        )
        / 100
    )
    rate = null_to_zero(
        when(numeric_rate >= SENTINEL_RATE_THRESHOLD, parsed_rate).otherwise(
            numeric_rate
        )
    )
    return prepared_schedule.filter(is_surcharge()).select(
        "hts8", rate.alias("surcharge_rate"), *DATES
    )


def is_surcharge() -> Column:
    return col("hts8").startswith(SURCHARGE_CHAPTER)


def is_usable() -> Column:
    """Return false for lines with a text-only duty. Lines with a null ``mfn_other_rate`` are usable."""
    return ~col("mfn_other_rate").eqNullSafe(SENTINEL_RATE)


def _parse_date(column: str, corrected: bool) -> Column:
    parsed_date = parse_month_day_year(column)
    return (
        parsed_date
        if corrected
        else when(parsed_date.between(*PUBLISHED_DATE_RANGE), parsed_date)
    )


def _require_schedule_columns(schedule: DataFrame) -> None:
    require_columns(
        schedule.columns, column_types(SCHEDULE_SCHEMA), "The tariff schedule"
    )


def _is_parquet(path: str) -> bool:
    return str(path).rstrip("/").endswith(".parquet")
