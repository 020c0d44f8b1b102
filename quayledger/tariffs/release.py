"""A tariff release: the schedule and crosswalk files, the blanket duties announced so far, and a cutoff date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayledger.sources.tables import table_path
from quayledger.tariffs.blanket import BLANKET_EVENTS, Events
from quayledger.tariffs.merge import CUTOFF, roll_up
from quayledger.tariffs.schedule import (
    is_surcharge,
    prepare_crosswalk,
    read_crosswalk,
    read_schedule,
)
from quayledger.tariffs.terms import Tariff, tariff_terms


@dataclass(frozen=True)
class Release:
    """Inputs for a tariff release. Paths ending in ``.parquet`` are read as Parquet, all others as Latin-1 CSV."""

    schedule_path: str
    crosswalk_path: str
    events: Events = BLANKET_EVENTS
    cutoff: date | str = CUTOFF

    @classmethod
    def landed(
        cls,
        data_dir: str,
        schedule_path: str | None = None,
        crosswalk_path: str | None = None,
        events: Events = BLANKET_EVENTS,
        cutoff: date | str = CUTOFF,
    ) -> Release:
        """Create a release from the tariff tables in ``data_dir``, with optional path overrides."""
        schedule = table_path(data_dir, "tariff_schedule")
        crosswalk = table_path(data_dir, "tariff_crosswalk")
        return cls(
            str(schedule_path or schedule),
            str(crosswalk_path or crosswalk),
            events,
            cutoff,
        )

    def tables(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Read the schedule and crosswalk, raising an error if a required column is missing."""
        return read_schedule(spark, self.schedule_path), read_crosswalk(
            spark, self.crosswalk_path
        )

    def tariff(
        self, spark: SparkSession, corrected: bool = True, hts6: str | None = None
    ) -> Tariff:
        """Build the tariff for all codes, or for one ``hts6`` by filtering to candidate lines before the join."""
        schedule, crosswalk = self.tables(spark)
        if hts6:
            matches = col("hts8").contains(hts6.lstrip("0"))
            schedule = schedule.filter(matches | is_surcharge())
            crosswalk = prepare_crosswalk(crosswalk).filter(matches)
        terms = tariff_terms(roll_up(schedule, crosswalk, date.max, corrected))
        return Tariff(
            terms.filter(col("hts6") == hts6) if hts6 else terms,
            self.events,
            self.cutoff,
        )
