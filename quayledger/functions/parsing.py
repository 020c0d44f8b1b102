"""Strict parsers for string columns. Unparsable values become null and never fail a job.

Spark's casts are more permissive than the source formats: they accept '1d', 'Infinity' or '2024' (as a
date). Each parser therefore validates the format first, which also avoids a cast exception per '-' placeholder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, nanvl, nullif, regexp_replace, when

# Accepted string format for each SQL type.
TYPE_PATTERNS = {
    "int": r"\A *[+-]?[0-9]+ *\z",
    "double": r"\A *[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)? *\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}
MONTH_DAY_YEAR_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"


def parse_sql(column: str, sql_type: str) -> str:
    """Build SQL that parses ``column`` as an int, double or date, for wide projections and view definitions."""
    return f"CASE WHEN {column} RLIKE r'{TYPE_PATTERNS[sql_type]}' THEN try_cast({column} AS {sql_type}) END"


def is_unparsable_sql(column: str, sql_type: str) -> str:
    """Build a SQL predicate that flags invalid int or double strings in ``column``; cheaper than parsing them."""
    is_malformed = f"{column} NOT RLIKE r'{TYPE_PATTERNS[sql_type]}'"
    overflows = f"octet_length({column}) > 9 AND try_cast({column} AS int) IS NULL"
    return f"({is_malformed} OR {overflows})" if sql_type == "int" else is_malformed


def integer(column: str) -> Column:
    """Parse a signed 32-bit integer, allowing surrounding spaces and leading zeros."""
    return expr(parse_sql(column, "int"))


def number(column: str) -> Column:
    """Parse a double with an optional sign, fraction and exponent, allowing surrounding spaces."""
    return expr(parse_sql(column, "double"))


def parse_month_day_year(column: str) -> Column:
    """Parse a month/day/year date such as 7/1/2021 or 07/01/2021."""
    text = col(column)
    reordered = regexp_replace(text, MONTH_DAY_YEAR_PATTERN, "$3-$1-$2")
    return when(text.rlike(MONTH_DAY_YEAR_PATTERN), reordered.try_cast("date"))


def nan_to_null(column: str) -> Column:
    """Replace NaN, the sources' missing value, with null; NaN propagates through sums and sorts above all numbers."""
    return nanvl(col(column), lit(None).cast("double"))


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))
