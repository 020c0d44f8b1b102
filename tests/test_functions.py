"""Tests for string parsing, date arithmetic and product code functions. Malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import concat_ws, expr, lit, to_date

from quayledger.functions import codes, dates, parsing
from tests.support.compare import assert_same_rows, collect_sorted_tuples

INVALID_NUMBERS = [
    "",
    " ",
    "-",
    "N/A",
    "12,480",
    "9XXX",
    "1d",
    "0x1F",
    "NaN",
    "Infinity",
    ".5",
    "5.",
    "7\n",
    "\t7",
    "٢٧",
]


def evaluate_expression(spark, inputs, expression) -> dict:
    input_df = spark.createDataFrame([(text,) for text in inputs], "cell string")
    return dict(
        collect_sorted_tuples(input_df.select("cell", expression.alias("value")))
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_numbers_and_flags_invalid_values(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    invalid_cases = dict.fromkeys([*INVALID_NUMBERS, None])
    integer_cases = {
        "07": 7,
        " +12 ": 12,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
        "0" * 20 + "5": 5,
    }
    double_cases = {
        "007": 7.0,
        " -1.50 ": -1.5,
        "1.5E+3": 1500.0,
        "2e-1": 0.2,
        "2147483648": 2147483648.0,
    }
    for sql_type, parser, expected in (
        ("int", parsing.integer, integer_cases),
        ("double", parsing.number, double_cases),
    ):
        expected |= invalid_cases
        assert evaluate_expression(spark, expected, parser("cell")) == expected
        unparsable_flags = evaluate_expression(
            spark, expected, expr(parsing.is_unparsable_sql("cell", sql_type))
        )
        assert unparsable_flags == {
            text: None if text is None else value is None
            for text, value in expected.items()
        }


def test_date_parsing_requires_valid_date_and_format(spark):
    us_cases = {
        "7/1/2021": date(2021, 7, 1),
        "02/29/2024": date(2024, 2, 29),
        "12/31/9999": date(9999, 12, 31),
    }
    us_cases |= dict.fromkeys(
        [
            "2/29/2023",
            "13/1/2020",
            "1/1/20",
            "2021-07-01",
            "1/1/2020 x",
            "1/1/0000",
            None,
        ]
    )
    assert (
        evaluate_expression(spark, us_cases, parsing.parse_month_day_year("cell"))
        == us_cases
    )
    iso_cases = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(
        ["2023-02-29", "2024", "2024-2-9", "0", "127"]
    )
    assert (
        evaluate_expression(spark, iso_cases, expr(parsing.parse_sql("cell", "date")))
        == iso_cases
    )


def test_first_whole_month(spark):
    expected = {
        "2024-12-01": date(2024, 12, 1),
        "2024-12-02": date(2025, 1, 1),
        None: None,
    }
    assert (
        evaluate_expression(
            spark, expected, dates.month_start(dates.first_whole_month(to_date("cell")))
        )
        == expected
    )


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Honolulu", "Asia/Kolkata"])
def test_utc_midnight_ignores_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    midnight = dates.utc_midnight(lit(date(2050, 1, 1)))
    result_df = spark.range(1).select(
        midnight.alias("instant"), dates.utc_date(midnight).alias("day")
    )
    assert collect_sorted_tuples(result_df) == [
        (datetime(2050, 1, 1, tzinfo=timezone.utc), date(2050, 1, 1))
    ]


def test_padding_does_not_truncate_codes(spark):
    expected = {
        "1012100": "01012100",
        "94035023": "94035023",
        "9403502310": "9403502310",
        None: None,
    }
    assert (
        evaluate_expression(spark, expected, codes.pad_tariff_line("cell")) == expected
    )


def test_product_classes_and_labels(spark):
    expected = {
        "01-05_Animal": "HS Animal",
        "06-15_Veg_Extra": "HS Veg",
        "UNCTAD-SoP1": "SoP UNCTAD-SoP1",
        "UNCTAD-SoP12": "Broad UNCTAD-SoP12",
        "1-05_Animal": "Broad 1-05_Animal",
    }
    class_and_label = concat_ws(
        " ", codes.product_class("cell"), codes.product_label("cell")
    )
    assert evaluate_expression(spark, expected, class_and_label) == expected


@pytest.mark.parametrize(
    "other",
    [[], [{"a": 1, "b": 0.5}] * 2, [{"a": 1, "b": 0.5001}], [{"a": 1, "b": None}]],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"a": 1, "b": 0.5}], other)
