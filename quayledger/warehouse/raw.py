"""Sources and warehouse storage layouts for the nine raw tables.

Raw tables preserve every landed row and column unchanged. They can be read from three sources, which are
interchangeable for downstream code:

* ``LandedTables``: one Parquet table per source, as delivered;
* ``IngestedFiles``: the output of the ingest jobs and the timeline job;
* ``Warehouse``: copies of either, partitioned by year and clustered by partner and product.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, year

from quayledger.functions.dates import utc_date
from quayledger.functions.parsing import integer
from quayledger.ingest.annual import read_landed_annual
from quayledger.ingest.monthly import read_landed_monthly
from quayledger.operators.frames import union_all, apply_optional_filters
from quayledger.session import run_concurrently
from quayledger.sources.schemas import ANNUAL_DATASETS, MONTHLY_TABLES, require_one_of
from quayledger.sources.tables import read_table
from quayledger.storage import files
from quayledger.storage.versioned import VersionedTable
from quayledger.tariffs.blanket import Events
from quayledger.tariffs.release import Release
from quayledger.tariffs.terms import Tariff
from quayledger.tariffs.timeline import build_timeline, read_landed_timeline

TIMELINE = "tariff_timeline"
MONTHLY = {table.name: table for table in MONTHLY_TABLES}
ANNUAL = {f"annual_{dataset}": dataset for dataset in ANNUAL_DATASETS}


@dataclass(frozen=True)
class Layout:
    """Partitioning, clustering, and product and partner column names for a raw table."""

    partition_by: tuple[str, ...]
    cluster_by: tuple[str, ...]
    product: str
    partner: str | None


LAYOUTS = {
    **{
        name: Layout(
            partition_by=("year", "month") if name == "export_hs" else ("year",),
            cluster_by=("cty_name", table.own.commodity),
            product=table.own.commodity,
            partner="cty_name",
        )
        for name, table in MONTHLY.items()
    },
    **dict.fromkeys(
        ANNUAL,
        Layout(("time_period",), ("partner", "indicator"), "productcode", "partner"),
    ),
    TIMELINE: Layout((), ("hts6",), "hts6", None),
}

TERMS = "tariff_terms"
CORRECTED_TIMELINE = "corrected_timeline"
RATE_CHANGES = "rate_changes"
# Fact tables are read from already clustered raw files, so they need no additional shuffle.
SERVING_LAYOUTS = {
    **{
        f"facts_{name}": {"partition_by": ["year"], "keep_order": True}
        for name in MONTHLY
    },
    **{name: {"cluster_by": ["hts6"]} for name in (TERMS, CORRECTED_TIMELINE)},
    "import_totals": {"cluster_by": ["cty_name", "hts6"]},
}

TableBuilders = Mapping[str, Callable[[], DataFrame]]


class RawSource:
    """Base class for sources that provide raw tables and, optionally, serving tables."""

    spark: SparkSession
    release: Release

    def raw(self, name: str) -> DataFrame:
        """Read the raw table ``name``, which must be a key of ``LAYOUTS``."""
        raise NotImplementedError

    def stored(self, name: str) -> DataFrame | None:
        """Read a serving table, or return None if it must be derived from the raw tables."""
        return None

    def tariff(self, corrected: bool = True, hts6: str | None = None) -> Tariff:
        """Return the corrected or published tariff, optionally filtered to one HTS6 code."""
        terms = self.stored(TERMS)
        if terms is None:
            return self.release.tariff(self.spark, corrected, hts6)
        selected_terms = terms.filter(col("corrected") == corrected).drop("corrected")
        return Tariff(
            apply_optional_filters(selected_terms, hts6=hts6),
            self.release.events,
            self.release.cutoff,
        )


@dataclass(frozen=True)
class LandedTables(RawSource):
    """Landed tables in ``data_dir``. If set, ``other_release`` overrides the landed tariff release."""

    spark: SparkSession
    data_dir: str
    other_release: Release | None = None

    @property
    def release(self) -> Release:
        return self.other_release or Release.landed(self.data_dir)

    def raw(self, name: str) -> DataFrame:
        if require_one_of(name, LAYOUTS, "table") in MONTHLY:
            return read_table(self.spark, self.data_dir, name)
        if name in ANNUAL:
            indicators = read_table(self.spark, self.data_dir, "annual_indicators")
            return indicators.filter(col("dataset") == ANNUAL[name])
        return build_timeline(
            *self.release.tables(self.spark), self.release.events, self.release.cutoff
        )


@dataclass(frozen=True)
class IngestedFiles(RawSource):
    spark: SparkSession
    landing_dir: str
    release: Release

    def raw(self, name: str) -> DataFrame:
        if require_one_of(name, LAYOUTS, "table") in MONTHLY:
            table = MONTHLY[name]
            landed = read_landed_monthly(self.spark, self.landing_dir)
            partition_filter = (col("flow") == table.flow) & (
                col("geo_level") == table.level
            )
            return landed.filter(partition_filter).selectExpr(*table.columns)
        if name in ANNUAL:
            landed = read_landed_annual(self.spark, self.landing_dir)
            return landed.filter(col("dataset") == ANNUAL[name])
        return read_landed_timeline(self.spark, self.landing_dir)


@dataclass(frozen=True)
class Build:
    """Build manifest: the table versions visible to readers, their tariff release, and the database for views."""

    number: int = 0
    versions: dict[str, int] = field(default_factory=dict)
    release: dict = field(default_factory=dict)
    database: str | None = None


@dataclass(frozen=True)
class Warehouse(RawSource):
    """Versioned tables under ``root``. If ``database`` is set, loads also publish permanent views there.

    A load writes new table versions, then commits them by writing a manifest to ``<root>/builds``.
    Reads use the latest manifest, or the ``pinned`` one, so they never see a partial load.
    """

    spark: SparkSession
    root: str
    database: str | None = None
    pinned: Build | None = None

    @property
    def release(self) -> Release:
        if not self.current().number:
            raise FileNotFoundError(f"No build has finished in {self.root}")
        return Release(**self.current().release)

    def current(self) -> Build:
        if self.pinned:
            return self.pinned
        builds_dir = files.join(self.root, "builds")
        manifests = files.list_names(self.spark, builds_dir)
        return (
            Build(**files.read_json(self.spark, files.join(builds_dir, manifests[-1])))
            if manifests
            else Build()
        )

    def snapshot(self) -> Warehouse:
        """Return a warehouse pinned to the current build, unaffected by later loads."""
        return replace(self, pinned=self.current())

    def table(self, name: str) -> VersionedTable:
        if name not in LAYOUTS:
            return VersionedTable(
                self.spark,
                files.join(self.root, "serving", name),
                **SERVING_LAYOUTS.get(name, {}),
            )
        table_dir = files.join(self.root, "raw", f"raw_{name}")
        return VersionedTable(
            self.spark, table_dir, LAYOUTS[name].partition_by, LAYOUTS[name].cluster_by
        )

    def stored(self, name: str) -> DataFrame | None:
        version = self.current().versions.get(name)
        return self.table(name).read(version) if version else None

    def raw(self, name: str) -> DataFrame:
        df = self.stored(require_one_of(name, LAYOUTS, "table"))
        if df is None:
            raise FileNotFoundError(
                f"No finished build in {self.root} has the table raw_{name}"
            )
        return df

    def complete_build(self) -> dict[str, DataFrame]:
        """Read all nine raw tables from one snapshot, keyed by name."""
        return dict(
            zip(
                LAYOUTS,
                run_concurrently(self.spark, self.snapshot().raw, LAYOUTS),
                strict=True,
            )
        )

    def build(self, source: RawSource, build_id: str) -> None:
        """Replace all nine raw tables atomically. If any write fails, readers still see the previous build."""
        self.write_raw(source, build_id)
        self.publish(build_id, source.release)

    def write_raw(self, source: RawSource, build_id: str) -> None:
        self.write({name: partial(source.raw, name) for name in LAYOUTS}, build_id)

    def write(self, builders: TableBuilders, build_id: str) -> None:
        """Write tables concurrently without publishing them, skipping any already written under ``build_id``."""

        def write_table(name: str) -> None:
            table = self.table(name)
            if build_id not in table.version().labels:
                table.replace(builders[name](), label=build_id)

        run_concurrently(self.spark, write_table, builders)

    def draft(self, build_id: str) -> Warehouse:
        """Preview the result of ``publish``. Writing a monthly trade table invalidates all tables of earlier builds."""
        current = self.current()
        names = [
            *LAYOUTS,
            *files.list_names(self.spark, files.join(self.root, "serving")),
        ]
        latest = {name: self.table(name).version() for name in names}
        written = {
            name: version.number
            for name, version in latest.items()
            if build_id in version.labels
        }
        inherited = {} if written.keys() & MONTHLY else current.versions
        return replace(
            self,
            pinned=replace(
                current, number=current.number + 1, versions=inherited | written
            ),
        )

    def publish(self, build_id: str, release: Release) -> None:
        """Atomically publish all table versions written under ``build_id``."""
        build = self.draft(build_id).current()
        build = replace(
            build, release=asdict(release), database=self.database or build.database
        )
        files.create_json(
            self.spark,
            files.join(self.root, "builds", f"{build.number:08d}.json"),
            asdict(build),
        )

    def inventory(self) -> DataFrame:
        """Count rows, distinct products and distinct partners per table and year in the stored files."""
        combined_df = union_all(
            self.raw(name).select(
                lit(f"raw_{name}").alias("table_name"),
                _year(name).alias("year"),
                col(layout.product).alias("product"),
                (
                    col(layout.partner) if layout.partner else lit(None).cast("string")
                ).alias("partner"),
            )
            for name, layout in LAYOUTS.items()
        )
        return combined_df.groupBy("table_name", "year").agg(
            count("*").alias("row_count"),
            count_distinct("product").alias("products"),
            count_distinct("partner").alias("partners"),
        )


def open_raw(spark: SparkSession, data_dir: str) -> RawSource:
    """Open the current warehouse build in ``data_dir``, falling back to the landed tables."""
    warehouse = Warehouse(spark, data_dir).snapshot()
    return warehouse if warehouse.current().number else LandedTables(spark, data_dir)


def open_tariff(
    spark: SparkSession,
    data_dir: str,
    events: Events | None = None,
    cutoff: date | str | None = None,
) -> Tariff:
    """Load the corrected tariff from ``data_dir``. ``events`` and ``cutoff`` default to those of its release."""
    return open_raw(spark, data_dir).tariff().under(events, cutoff)


def _year(name: str) -> Column:
    return (
        year(utc_date("month"))
        if name == TIMELINE
        else integer(LAYOUTS[name].partition_by[0])
    )
