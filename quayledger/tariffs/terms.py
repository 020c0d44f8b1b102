"""Tariff *terms*: one row of rates and validity periods per commodity, from which monthly rates are computed.

Trade data is joined to the terms rather than the monthly timeline. The timeline is about 100 times larger, but
because it is produced by ``explode``, Spark would estimate it at the size of the terms and broadcast it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, when

from quayledger.functions.aggregates import null_to_zero
from quayledger.functions.dates import first_whole_month, month_number, month_number_of
from quayledger.tariffs.blanket import BLANKET_EVENTS, Events, blanket_level


def tariff_terms(rollup: DataFrame) -> DataFrame:
    """Return the base and surcharge rates per ``hts6``, each with its first and last month number.

    A rate applies to a month if it is in effect on the first day of that month.
    """
    return rollup.select(
        "hts6",
        col("mfn_ad_val_rate").alias("base_mfn_rate"),
        null_to_zero("surcharge_rate").alias("surcharge"),
        first_whole_month("begin_effect_date").alias("base_first"),
        month_number("end_effective_date").alias("base_last"),
        first_whole_month("begin_effect_date_99").alias("surcharge_first"),
        month_number("end_effective_date_99").alias("surcharge_last"),
    ).filter("base_first <= base_last")


def explode_months(terms: DataFrame) -> DataFrame:
    """Explode each code's validity period into one row per ``month_no``, avoiding a calendar table join."""
    return terms.withColumn("month_no", explode(sequence("base_first", "base_last")))


@dataclass(frozen=True)
class Tariff:
    """Tariff terms with their full validity periods, plus blanket duty ``events`` and an inclusive cutoff date."""

    open_terms: DataFrame
    events: Events
    cutoff: date | str

    @property
    def terms(self) -> DataFrame:
        last_month = least("base_last", lit(month_number_of(self.cutoff)))
        return self.open_terms.withColumn("base_last", last_month).filter(
            "base_first <= base_last"
        )

    @property
    def known_terms(self) -> DataFrame:
        """Terms with a non-null base MFN rate, used as the input to all duty estimates."""
        return self.terms.filter(col("base_mfn_rate").isNotNull())

    def rates(self, month_no: Column) -> Rates:
        return Rates(month_no, self.events)

    def under(
        self, events: Events | None = None, cutoff: date | str | None = None
    ) -> Tariff:
        """Return a copy with ``events``, ``cutoff`` or both overridden."""
        return Tariff(
            self.open_terms,
            self.events if events is None else events,
            cutoff or self.cutoff,
        )


@dataclass(frozen=True)
class Rates:
    """Rate expressions for a terms row at month number ``month``; null outside the base validity period."""

    month: Column
    events: Events = BLANKET_EVENTS

    @property
    def base(self) -> Column:
        return self._if_in_force(col("base_mfn_rate"))

    @property
    def surcharge(self) -> Column:
        is_active = self.month.between(col("surcharge_first"), col("surcharge_last"))
        return self._if_in_force(when(is_active, col("surcharge")).otherwise(0.0))

    @property
    def blanket(self) -> Column:
        return self._if_in_force(blanket_level(self.month, self.events))

    @property
    def effective(self) -> Column:
        return self.base + self.surcharge + self.blanket

    def _if_in_force(self, rate: Column) -> Column:
        return when(self.month.between(col("base_first"), col("base_last")), rate)
