"""Column expressions for tariff-line, commodity and annual product codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    lpad,
    replace,
    split_part,
    substring,
    when,
)

from quayledger.sources.schemas import VALUE_INDICATORS

# Product code formats used by the annual service: a named chapter range or a processing stage.
CHAPTER_RANGE_PATTERN = r"\A[0-9]{2}-[0-9]{2}_"
PROCESSING_STAGE_PATTERN = r"\AUNCTAD-SoP[0-9]\z"


def pad_tariff_line(column: str) -> Column:
    """Restore the leading zeros of an eight-digit tariff line. Longer codes are not truncated."""
    return lpad(column, greatest(length(column), lit(8)), "0")


def remove_dots(column: str) -> Column:
    """Remove the dots from a code, e.g. '9403.50.23' -> '94035023'."""
    return replace(col(column), lit("."))


def commodity_of(tariff_line: Column | str) -> Column:
    return substring(tariff_line, 1, 6)


def chapter_of(code: Column | str) -> Column:
    return substring(code, 1, 2)


def is_chapter_range(column: str) -> Column:
    return col(column).rlike(CHAPTER_RANGE_PATTERN)


def product_class(column: str) -> Column:
    """Classify a product code as 'HS', 'SoP' or 'Broad'. Classes overlap, so only sum values within one class."""
    return (
        when(is_chapter_range(column), "HS")
        .when(col(column).rlike(PROCESSING_STAGE_PATTERN), "SoP")
        .otherwise("Broad")
    )


def product_label(column: str) -> Column:
    """The name inside a chapter range ('01-05_Animal' gives 'Animal'); other codes are their own label."""
    name = split_part(col(column), lit("_"), lit(2))
    return when(is_chapter_range(column), name).otherwise(col(column))


def flow_of_indicator(column: str) -> Column:
    """Map the two trade value indicators to 'import' or 'export', and all others to null."""
    return coalesce(
        *(when(col(column) == code, flow) for flow, code in VALUE_INDICATORS.items())
    )
