"""Staged views: the raw tables with typed and renamed columns.

Staging never drops rows. Unparsable values become null and are reported, so a malformed amount neither
breaks a dashboard nor goes unnoticed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, map_concat

from quayledger.functions.dates import utc_date
from quayledger.functions.parsing import parse_sql, is_unparsable_sql
from quayledger.operators.frames import union_all
from quayledger.operators.lineage import prevent_pushdown
from quayledger.sources.schemas import NO_CODE, SCHEMAS, column_types
from quayledger.tariffs.timeline import TIMELINE_SCHEMA
from quayledger.warehouse.raw import ANNUAL, MONTHLY, TIMELINE
from quayledger.warehouse.staged_schemas import RAW_NAMES, STAGED_SCHEMAS

# Code columns where '-' marks a subtotal. It parses to null and is not reported as an error.
SUBTOTAL_CODES = ("cty_code", "district", "port")


@dataclass(frozen=True)
class StagedColumn:
    """Mapping from a raw column to a staged column. Strings are parsed when the staged type is numeric."""

    name: str
    sql_type: str
    source: str
    source_type: str

    @property
    def is_parsed(self) -> bool:
        return self.sql_type != self.source_type

    @property
    def value_sql(self) -> str:
        if self.is_parsed:
            return parse_sql(self.source, self.sql_type)
        return (
            f"nanvl({self.source}, NULL)" if self.sql_type == "double" else self.source
        )

    @property
    def checked_sql(self) -> str:
        """SQL expression for the raw value to validate, with subtotal markers replaced by null."""
        return (
            f"nullif({self.source}, '{NO_CODE}')"
            if self.source in SUBTOTAL_CODES
            else self.source
        )


@dataclass(frozen=True)
class StagedView:
    """Typed view of the raw ``table``. ``year`` and ``measure`` name its period and primary measure columns."""

    table: str
    year: str
    measure: str
    columns: list[StagedColumn]

    @property
    def name(self) -> str:
        return f"staged_{self.table}"

    @property
    def select_list(self) -> list[str]:
        return [f"{column.value_sql} AS {column.name}" for column in self.columns]

    def apply(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.selectExpr(*self.select_list)

    def bad_rows(self, raw_df: DataFrame) -> DataFrame:
        """Return raw rows with unparsable values, adding a ``bad_cells`` map from column name to raw value.

        Nearly all rows contain only digits, so a cheap prefilter on the concatenated values excludes them.
        Only the remaining rows are validated column by column.
        """
        parsed_cols = [column for column in self.columns if column.is_parsed]
        values_sql = ", ".join(column.checked_sql for column in parsed_cols)
        filters = [
            f"ltrim('0123456789', concat_ws('', {values_sql})) != ''",
            f"array_contains(array({values_sql}), '')",
        ]
        filters += [
            f"octet_length({column.source}) > 9"
            for column in parsed_cols
            if column.sql_type == "int"
        ]

        def find_bad_cells(sql_type: str) -> Column:
            entries = ", ".join(
                f"'{c.source}', {c.checked_sql}"
                for c in parsed_cols
                if c.sql_type == sql_type
            )
            return expr(
                f"map_filter(map({entries}), (name, text) -> {is_unparsable_sql('text', sql_type)})"
            )

        bad_cells = map_concat(
            *map(find_bad_cells, sorted({column.sql_type for column in parsed_cols}))
        )
        candidates_df = raw_df.filter(" OR ".join(filters)).withColumn(
            "bad_cells", prevent_pushdown(bad_cells)
        )
        return candidates_df.filter("size(bad_cells) > 0")

    def unreadable_cells(self, raw_df: DataFrame) -> DataFrame:
        """Count the occurrences of each unparsable value per column."""
        cells_df = self.bad_rows(raw_df).select(
            explode("bad_cells").alias("column_name", "bad_text")
        )
        return cells_df.groupBy(
            lit(self.name).alias("view_name"), "column_name", "bad_text"
        ).agg(count("*").alias("cells"))

    def publish(self, raw_df: DataFrame) -> DataFrame:
        """Register the staged data as temp view ``<name>`` and its parse error report as ``<name>_unreadable``."""
        staged_df = self.apply(raw_df)
        staged_df.createOrReplaceTempView(self.name)
        self.unreadable_cells(raw_df).createOrReplaceTempView(f"{self.name}_unreadable")
        return staged_df


def summarize_views(staged_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and null measures, and sum the measure, per view and year. ``staged_dfs`` is keyed by raw table."""

    def select_measure(view: StagedView, df: DataFrame) -> DataFrame:
        year = (
            F.year(utc_date(view.year))
            if view.year == "date_tariff"
            else col(view.year)
        )
        return df.select(lit(view.name), year, view.measure).toDF(
            "view_name", "year", "measure"
        )

    return (
        union_all(select_measure(VIEWS[table], df) for table, df in staged_dfs.items())
        .groupBy("view_name", "year")
        .agg(
            count("*").alias("row_count"),
            (count("*") - count("measure")).alias("null_measures"),
            F.sum("measure").alias("measure_sum"),
        )
    )


def _build_view(table: str, raw_schema: str, year: str, measure: str) -> StagedView:
    raw_types, columns = column_types(raw_schema), []
    for name, sql_type in column_types(STAGED_SCHEMAS[table]).items():
        source = RAW_NAMES.get(name, name)
        columns.append(StagedColumn(name, sql_type, source, raw_types[source]))
    return StagedView(table, year, measure, columns)


VIEWS = {
    **{
        name: _build_view(name, SCHEMAS[name], f"{table.flow}_year", table.own.value_mo)
        for name, table in MONTHLY.items()
    },
    **{
        name: _build_view(
            name, SCHEMAS["annual_indicators"], "time_period", "obs_value"
        )
        for name in ANNUAL
    },
    TIMELINE: _build_view(
        TIMELINE, TIMELINE_SCHEMA, "date_tariff", "effective_ad_val_rate"
    ),
}
