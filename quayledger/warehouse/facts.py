"""Project the six monthly tables onto a common typed schema, the input to most reports.

The projection is wide but lazy: with column pruning, Spark reads and parses only the columns a report uses.

The tables include country, district, port and state subtotals, so sums must use the *detail* rows to avoid
double counting. *Trade* rows are the detail rows with a positive value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from quayledger.functions.parsing import parse_sql
from quayledger.operators.frames import union_all
from quayledger.sources.schemas import (
    ALL_DISTRICTS,
    COUNTRY_LEVEL,
    FLOWS,
    MISSING_QUANTITY,
    NO_CODE,
    LOCATION_COLUMNS,
    SURCHARGED_COUNTRY,
    MonthlyTable,
)
from quayledger.warehouse.raw import RawSource, open_raw

MONTH_START_SQL = "try_cast(concat(year, '-', month) AS date)"
VALID_LOCATION_SQL = {
    "hs": f"dist_name IS NOT NULL AND dist_name != '{ALL_DISTRICTS}'",
    "port": f"{parse_sql('port', 'int')} IS NOT NULL",
    "state": f"state IS NOT NULL AND state != '{NO_CODE}'",
}
VALID_COUNTRY_SQL = (
    f"summary_lvl <=> '{COUNTRY_LEVEL}' AND {parse_sql('cty_code', 'int')} IS NOT NULL"
)


def typed_facts(
    raw: DataFrame, table: MonthlyTable, keep: Iterable[str] = ()
) -> DataFrame:
    """Cast each raw row to the fact schema. Missing columns are null; ``keep`` lists extra pass-through columns."""
    source_cols = table.own

    def column_sql(column: str, sql_type: str = "string") -> str:
        if column not in table.columns:
            return f"cast(NULL AS {sql_type})"
        return column if sql_type == "string" else parse_sql(column, sql_type)

    # Year, month and commodity come from the request parameters, so they need no format validation.
    projection = {
        "flow": f"'{table.flow}'",
        "geo_level": f"'{table.level}'",
        "year": "try_cast(year AS int)",
        "month": "try_cast(month AS int)",
        "month_start": MONTH_START_SQL,
        "month_no": "try_cast(year AS int) * 12 + try_cast(month AS int) - 1",
        "commodity": f"try_cast({source_cols.commodity} AS int)",
        "hts6": source_cols.commodity,
        "chapter": f"substring({source_cols.commodity}, 1, 2)",
        "description": source_cols.description,
        "cty_code": column_sql("cty_code", "int"),
        "cty_name": "cty_name",
        "place": LOCATION_COLUMNS[table.level],
        "district": column_sql("district", "int"),
        "dist_name": column_sql("dist_name"),
        "port": column_sql("port", "int"),
        "state_id": column_sql("state"),
        "value_mo": column_sql(source_cols.value_mo, "double"),
        "value_yr": column_sql(source_cols.value_yr, "double"),
        "air_val_mo": column_sql("air_val_mo", "double"),
        "air_wgt_mo": column_sql("air_wgt_mo", "double"),
        "ves_val_mo": column_sql("ves_val_mo", "double"),
        "ves_wgt_mo": column_sql("ves_wgt_mo", "double"),
        "cnt_val_mo": column_sql("cnt_val_mo", "double"),
        "quantity_mo": column_sql(source_cols.quantity_mo, "double"),
        "quantity_flag": column_sql(f"{source_cols.quantity_mo}_flag"),
        "unit_qy1": column_sql("unit_qy1"),
        "released": column_sql("last_update", "date"),
        "has_place": VALID_LOCATION_SQL[table.level],
        "has_country": VALID_COUNTRY_SQL,
        "is_detail": f"{VALID_LOCATION_SQL[table.level]} AND {VALID_COUNTRY_SQL}",
    }
    return raw.selectExpr(
        *(f"{sql} AS {name}" for name, sql in projection.items()), *keep
    )


def read_table_facts(source: RawSource, table: MonthlyTable) -> DataFrame:
    """Read a table's typed facts from the serving layer if available, otherwise parse the raw rows on read."""
    stored_facts = source.stored(f"facts_{table.name}")
    return (
        typed_facts(source.raw(table.name), table)
        if stored_facts is None
        else stored_facts
    )


def read_facts(
    spark: SparkSession,
    data_dir: str,
    levels: Iterable[str] = ("hs",),
    flows: Iterable[str] = FLOWS,
) -> DataFrame:
    """Union all rows of the selected tables, including subtotals and duplicates."""
    source = open_raw(spark, data_dir)
    tables = [MonthlyTable(flow, level) for level in levels for flow in flows]
    return union_all(read_table_facts(source, table) for table in tables)


def read_detail(
    spark: SparkSession,
    data_dir: str,
    levels: Iterable[str] = ("hs",),
    flows: Iterable[str] = FLOWS,
) -> DataFrame:
    return read_facts(spark, data_dir, levels, flows).filter("is_detail")


def read_trade(
    spark: SparkSession,
    data_dir: str,
    levels: Iterable[str] = ("hs",),
    flows: Iterable[str] = FLOWS,
) -> DataFrame:
    return read_facts(spark, data_dir, levels, flows).filter(is_trade())


def read_imports(spark: SparkSession, data_dir: str, level: str = "hs") -> DataFrame:
    """Read the trade rows of one import table."""
    return read_trade(spark, data_dir, [level], ["import"])


def is_trade() -> Column:
    return col("is_detail") & (col("value_mo") > 0)


def is_surcharged() -> Column:
    """Return true for rows from the surcharged country and false otherwise, including for null country names."""
    return col("cty_name").eqNullSafe(SURCHARGED_COUNTRY)


def has_unit() -> Column:
    return col("unit_qy1") != NO_CODE


def quantity_is_missing() -> Column:
    return col("quantity_flag").eqNullSafe(MISSING_QUANTITY)


def has_quantity() -> Column:
    """Return true for rows where a unit price can be computed."""
    return has_unit() & ~quantity_is_missing() & (col("quantity_mo") > 0)
