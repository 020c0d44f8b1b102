"""Warehouse jobs that run on the tables in ``data_dir``.

Jobs that write a table do so under ``output_dir`` (default: a new directory).
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, month

from quayledger.functions.dates import as_date
from quayledger.sources.csv_files import read_csv, write_csv
from quayledger.sources.schemas import LEVELS, SCHEMAS, require_one_of
from quayledger.sources.tables import read_table
from quayledger.storage import files
from quayledger.storage.parquet import write_dataset
from quayledger.storage.workspace import output_folder
from quayledger.tariffs.queries import tariff_timeline_build
from quayledger.warehouse import dimensions, port_deliveries, revisions, summary
from quayledger.warehouse.facts import read_detail, read_facts
from quayledger.warehouse.raw import (
    MONTHLY,
    TIMELINE,
    IngestedFiles,
    LandedTables,
    RawSource,
    Warehouse,
    open_raw,
)
from quayledger.warehouse.staging import VIEWS

log = logging.getLogger(__name__)

YEAR_ENDS = tuple(date(year, 12, 31) for year in range(2023, 2027))


def raw_tables_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the landed data unchanged into nine raw tables optimized for reads by year, partner and product.

    Returns row, product and partner counts per table and year, computed from the written data.
    """
    warehouse = Warehouse(spark, output_folder(spark, output_dir))
    warehouse.build(LandedTables(spark, data_dir), build_id=uuid.uuid4().hex)
    return warehouse.inventory()


def staged_import_hs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly imports by customs district with numeric codes and amounts."""
    return _publish(open_raw(spark, data_dir), "import_hs", output_dir)


def staged_export_hs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly exports by customs district with numeric codes, amounts and quantities."""
    return _publish(open_raw(spark, data_dir), "export_hs", output_dir)


def staged_import_port(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly imports by port with numeric codes and amounts."""
    return _publish(open_raw(spark, data_dir), "import_port", output_dir)


def staged_export_port(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly exports by port with numeric codes and amounts."""
    return _publish(open_raw(spark, data_dir), "export_port", output_dir)


def staged_import_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly imports by state with numeric codes and amounts."""
    return _publish(open_raw(spark, data_dir), "import_state", output_dir)


def staged_export_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly exports by state with numeric codes and amounts."""
    return _publish(open_raw(spark, data_dir), "export_state", output_dir)


def staged_annual_trade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the annual trade indicators with a numeric year."""
    return _publish(open_raw(spark, data_dir), "annual_trade", output_dir)


def staged_annual_tariff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the annual tariff indicators with a numeric year."""
    return _publish(open_raw(spark, data_dir), "annual_tariff", output_dir)


def staged_tariff_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the timeline with ``hts6`` as an integer join key for the staged trade views.

    A warehouse already contains the timeline; for landed tables it is built and written first.
    """
    source = open_raw(spark, data_dir)
    if isinstance(source, LandedTables):
        source = IngestedFiles(spark, output_folder(spark, output_dir), source.release)
        tariff_timeline_build(spark, data_dir, output_dir=source.landing_dir)
    return _publish(source, TIMELINE, output_dir)


def monthly_facts_union(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both flows at all three geographic levels to one typed fact table so they can be queried together.

    All rows are kept. ``is_detail`` flags those that are safe to sum within one ``geo_level``.
    """
    facts = read_facts(spark, data_dir, LEVELS).select(
        "flow",
        "geo_level",
        "year",
        "month_start",
        "cty_code",
        "district",
        "port",
        "state_id",
        "commodity",
        "value_mo",
        "air_val_mo",
        "ves_val_mo",
        "cnt_val_mo",
        "quantity_mo",
        "is_detail",
    )
    path = files.join(output_folder(spark, output_dir), "monthly_facts")
    return write_dataset(facts, path, ["flow", "geo_level", "year"]).drop("year")


def monthly_summary_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate detail rows across districts and write a compact summary table for dashboards.

    Returns one row per flow, country, commodity and month.
    """
    return summary.write_summary(
        read_detail(spark, data_dir), output_folder(spark, output_dir)
    )


def summary_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    since: date | str = date(2024, 12, 31),
    output_dir: str | None = None,
) -> DataFrame:
    """Summarize imports released up to ``since``, then merge later releases as one incremental batch.

    Returns each country, commodity and month affected by the batch, with row counts and values before and after.
    For routine incremental loads, call ``summary.merge_into_summary`` on the stored table.
    """
    imports = read_detail(spark, data_dir, flows=["import"])
    is_new = coalesce(col("released") > as_date(since), lit(False))
    table = summary.running_summary(spark, output_folder(spark, output_dir))
    table.replace(summary.summarize(imports.filter(~is_new)))
    return summary.merge_into_summary(
        table, imports.filter(is_new), f"released-after-{since}"
    ).drop("flow")


def import_revision_upsert(
    spark: SparkSession,
    data_dir: str,
    base_year: int = 2023,
    output_dir: str | None = None,
) -> DataFrame:
    """Build a table of the latest released value for each import key, upserting one release year at a time.

    Returns one row per country, district, commodity and month. For routine incremental loads, call
    ``revisions.merge_releases`` on the stored table.
    """
    table = revisions.current_imports(spark, output_folder(spark, output_dir))
    history = revisions.select_releases(read_facts(spark, data_dir, flows=["import"]))
    revisions.load_by_release_year(table, history, base_year)
    period_cols = F.year("month_start").alias("year"), month("month_start").alias(
        "month"
    )
    return table.read().select(
        "cty_code", "district", "commodity", *period_cols, "released", "gen_val_mo"
    )


def import_vintage_totals(
    spark: SparkSession, data_dir: str, as_of_dates: Iterable[date | str] = YEAR_ENDS
) -> DataFrame:
    """Return point-in-time import totals per country and month for each of the ``as_of_dates``."""
    history = revisions.select_releases(read_facts(spark, data_dir, flows=["import"]))
    return revisions.vintage_totals(history, as_of_dates)


def import_revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each month's revisions since its first release, to gauge the reliability of newly released data."""
    return revisions.revision_sizes(
        revisions.select_releases(read_facts(spark, data_dir, flows=["import"]))
    )


def port_delivery_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest values from complete pulls into the port exports table.

    The table is created from ``export_port`` on first use. Returns one row per port, country, commodity and month,
    with its old value, new value and merge action.
    """
    table = port_deliveries.port_exports(spark, output_folder(spark, output_dir))
    if not table.exists():
        table.replace(
            port_deliveries.deduplicate_by_max_value(
                read_detail(spark, data_dir, ["port"], ["export"])
            )
        )
    batch = port_deliveries.get_latest_fetched_values(
        read_table(spark, data_dir, "monthly_responses")
    )
    return port_deliveries.merge_delivery(table, batch)


def commodity_description_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each commodity's description history with validity dates (SCD Type 2)."""
    history = dimensions.description_history(read_facts(spark, data_dir))
    return write_dataset(
        history, files.join(output_folder(spark, output_dir), "commodity_descriptions")
    )


def country_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a lookup from country code to current name and ISO code, handling renames and spelling variants."""
    monthly_totals = dimensions.country_months(read_facts(spark, data_dir))
    countries = dimensions.countries(
        monthly_totals, read_table(spark, data_dir, "country_iso3")
    )
    return write_dataset(
        countries, files.join(output_folder(spark, output_dir), "countries")
    )


def trade_csv_export(
    spark: SparkSession,
    data_dir: str,
    table: str = "export_port",
    output_dir: str | None = None,
) -> DataFrame:
    """Export a monthly table as UTF-8 CSV for use outside Spark, and return the rows read back from the export."""
    path = files.join(
        output_folder(spark, output_dir),
        f"{require_one_of(table, MONTHLY, 'monthly table')}_csv",
    )
    write_csv(open_raw(spark, data_dir).raw(table), path)
    return read_csv(spark, path, SCHEMAS[table])


def _publish(source: RawSource, table: str, output_dir: str | None) -> DataFrame:
    """Publish a staged view, report its unparseable values in ``<output_dir>/reports``, and warn if there are any."""
    view, raw = VIEWS[table], source.raw(table)
    path = files.join(
        output_folder(source.spark, output_dir), "reports", f"{view.name}_unreadable"
    )
    if (
        unparseable_count := write_dataset(view.unreadable_cells(raw), path)
        .agg(F.sum("cells"))
        .first()[0]
    ):
        log.warning(
            "%s: %d unreadable cell(s) became null; see %s",
            view.name,
            unparseable_count,
            path,
        )
    return view.publish(raw)
