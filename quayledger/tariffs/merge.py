"""Join surcharges to tariff lines through the crosswalk and aggregate the result by commodity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
)

from quayledger.functions.aggregates import null_to_zero
from quayledger.functions.codes import pad_tariff_line
from quayledger.functions.dates import as_date
from quayledger.operators.frames import ensure_min_partitions
from quayledger.operators.lookup import join_by_size
from quayledger.tariffs.schedule import (
    DATES,
    RATES,
    is_surcharge,
    is_usable,
    prepare_crosswalk,
    prepare_schedule,
    surcharge_lines,
)

CUTOFF = date(2025, 12, 31)
SURCHARGE_DATES = ("begin_effect_date_99", "end_effective_date_99")


def merge_lines(
    schedule_df: DataFrame, crosswalk_df: DataFrame, corrected: bool = False
) -> DataFrame:
    """Return one row per schedule row, crosswalk entry and validity period of the entry's surcharge.

    Lines without a crosswalk entry are dropped. Entries whose surcharge is not in the schedule are kept with nulls.
    """
    lines_df, surcharges_df = _split_lines_and_surcharges(schedule_df, corrected)
    entries_df = join_by_size(
        prepare_crosswalk(ensure_min_partitions(crosswalk_df)),
        surcharges_df,
        ["mapped_99_code"],
        "left",
    )
    return join_by_size(entries_df, lines_df, ["hts8"]).select(
        "hts8",
        "hts6",
        "mapped_99_code",
        *RATES,
        *DATES,
        "surcharge_rate",
        *SURCHARGE_DATES,
        (col("mfn_ad_val_rate") + null_to_zero("surcharge_rate")).alias(
            "effective_ad_val_rate"
        ),
    )


def roll_up(
    schedule_df: DataFrame,
    crosswalk_df: DataFrame,
    cutoff: date | str = CUTOFF,
    corrected: bool = False,
) -> DataFrame:
    """Return the mean rates and overall date ranges of ``merge_lines`` per ``hts6``, capping end dates at ``cutoff``.

    To avoid materializing the many-to-many join, each side is pre-aggregated to sums and counts per tariff
    line, and each row is weighted by the number of rows it would have matched.
    """
    lines_df, surcharges_df = _split_lines_and_surcharges(schedule_df, corrected)
    line_totals_df = lines_df.groupBy("hts8", "hts6").agg(
        count("*").alias("line_rows"),
        *(F.sum(rate).alias(f"{rate}_sum") for rate in RATES),
        *(count(rate).alias(f"{rate}_rows") for rate in RATES),
        *_widest_period(*DATES),
    )

    def mean(total: Column, row_count: Column) -> Column:
        return try_divide(F.sum(total), F.sum(row_count))

    def apply_weight(column: str) -> Column:
        return col(column) * col("partners")

    mean_rates = {
        rate: mean(apply_weight(f"{rate}_sum"), apply_weight(f"{rate}_rows")).alias(
            rate
        )
        for rate in RATES
    }
    effective_rate_sum = apply_weight("mfn_ad_val_rate_sum") + col(
        "mfn_ad_val_rate_rows"
    ) * null_to_zero("rate_sum")
    line_rows = col("line_rows")
    rollup_df = (
        line_totals_df.join(
            _surcharges_per_line(prepare_crosswalk(crosswalk_df), surcharges_df), "hts8"
        )
        .groupBy("hts6")
        .agg(
            mean_rates["mfn_ad_val_rate"],
            mean(effective_rate_sum, apply_weight("mfn_ad_val_rate_rows")).alias(
                "effective_ad_val_rate"
            ),
            mean_rates["mfn_specific_rate"],
            mean_rates["mfn_other_rate"],
            mean(line_rows * col("rate_sum"), line_rows * col("periods")).alias(
                "surcharge_rate"
            ),
            *_widest_period(*DATES),
            *_widest_period(*SURCHARGE_DATES),
        )
    )
    return rollup_df.withColumns(
        {end: _cap_at_cutoff(end, cutoff) for _, end in (DATES, SURCHARGE_DATES)}
    )


def audit_crosswalk(schedule_df: DataFrame, crosswalk_df: DataFrame) -> DataFrame:
    """Report the number of matching rows on each side and the merge outcome for each distinct crosswalk pair."""
    pairs_df = (
        prepare_crosswalk(crosswalk_df)
        .groupBy("hts8", "mapped_99_code")
        .agg(count("*").alias("entries"))
    )
    line_counts_df = schedule_df.groupBy(pad_tariff_line("hts8").alias("hts8")).agg(
        count("*").alias("schedule_rows"), count_if(is_usable()).alias("usable_rows")
    )
    surcharge_counts_df = (
        schedule_df.filter(is_surcharge())
        .groupBy(col("hts8").alias("mapped_99_code"))
        .agg(count("*").alias("surcharge_rows"))
    )
    match_counts_df = join_by_size(
        pairs_df.join(line_counts_df, "hts8", "left"),
        surcharge_counts_df,
        ["mapped_99_code"],
        "left",
    ).select(
        "hts8",
        "mapped_99_code",
        "entries",
        *(
            null_to_zero(name).alias(name)
            for name in ("schedule_rows", "usable_rows", "surcharge_rows")
        ),
    )
    status = (
        when(col("schedule_rows") == 0, "unknown_line")
        .when(col("usable_rows") == 0, "dropped_line")
        .when(col("surcharge_rows") == 0, "unknown_surcharge")
        .when(greatest("entries", "usable_rows", "surcharge_rows") > 1, "multiplied")
        .otherwise("ok")
    )
    return match_counts_df.withColumn("status", status)


def _split_lines_and_surcharges(
    schedule_df: DataFrame, corrected: bool
) -> tuple[DataFrame, DataFrame]:
    prepared_df = prepare_schedule(schedule_df, corrected)
    lines_df = prepared_df.filter(is_usable()).select(
        pad_tariff_line("hts8").alias("hts8"), "hts6", *RATES, *DATES
    )
    return lines_df, surcharge_lines(prepared_df).toDF(
        "mapped_99_code", "surcharge_rate", *SURCHARGE_DATES
    )


def _surcharges_per_line(crosswalk_df: DataFrame, surcharges: DataFrame) -> DataFrame:
    """Return each line's join fan-out (``partners``), its number of surcharge ``periods`` and their ``rate_sum``."""
    code_totals_df = surcharges.groupBy("mapped_99_code").agg(
        count("*").alias("periods"),
        F.sum("surcharge_rate").alias("rate_sum"),
        *_widest_period(*SURCHARGE_DATES),
    )
    return (
        join_by_size(crosswalk_df, code_totals_df, ["mapped_99_code"], "left")
        .groupBy("hts8")
        .agg(
            F.sum(coalesce("periods", lit(1))).alias("partners"),
            F.sum("periods").alias("periods"),
            F.sum("rate_sum").alias("rate_sum"),
            *_widest_period(*SURCHARGE_DATES),
        )
    )


def _widest_period(begin: str, end: str) -> tuple[Column, Column]:
    return F.min(begin).alias(begin), F.max(end).alias(end)


def _cap_at_cutoff(column: str, cutoff: date | str) -> Column:
    """Cap a date at ``cutoff``, preserving nulls. ``least`` would replace a null end date with the cutoff."""
    cutoff_date = lit(as_date(cutoff))
    return when(col(column) > cutoff_date, cutoff_date).otherwise(col(column))
