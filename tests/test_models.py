"""Tests for the models using held-out data and synthetic data with known ground truth."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date
from itertools import product
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from quayledger.analytics.series import compute_monthly_totals
from quayledger.models import (
    chapters,
    counterfactual,
    elasticity,
    quantities,
    queries,
    seasonality,
)
from quayledger.warehouse.facts import read_imports
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.support.tables import make_fact_row, append_to_tables, make_tariff_line


@pytest.fixture(params=["sample_dir", "large_dir", "rough_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_forecast_does_not_leak_future_data(spark, sample_dir):
    totals_df = compute_monthly_totals(read_imports(spark, sample_dir), "commodity")
    with_future_df, without_future_df = (
        seasonality.forecast_year(df, 2025).drop("actual_value")
        for df in (totals_df, totals_df.filter("month_start < '2025-01-01'"))
    )
    assert_same_rows(with_future_df, without_future_df)


def test_forecast_is_flat_for_constant_imports_and_zero_for_discontinued_imports(
    spark, tmp_path
):
    constant_rows = [
        make_fact_row(500, f"2024-{month:02d}", "010101") for month in range(1, 13)
    ]
    discontinued_rows = [
        make_fact_row(500, f"2022-{month:02d}", "020202") for month in range(1, 13)
    ]
    forecast_df = queries.import_forecast(
        spark, append_to_tables(tmp_path, import_hs=constant_rows + discontinued_rows)
    )
    levels_df = forecast_df.select("commodity", F.round("forecast_value", 6)).distinct()
    assert collect_sorted_tuples(levels_df) == [(10101, 500.0), (20202, 0.0)]


def test_held_out_quantities_are_excluded_from_training(spark, sample_dir):
    imports_df = read_imports(spark, sample_dir)
    perturbed_df = imports_df.withColumn(
        "quantity_mo", expr("if(month = 6, quantity_mo * 50, quantity_mo)")
    )
    assert_same_rows(
        *(
            quantities.estimate_quantities(df).drop("actual_quantity")
            for df in (imports_df, perturbed_df)
        )
    )


def test_unseen_commodity_estimate_uses_global_price_or_is_null_without_training_data(
    spark, tmp_path
):
    missing_quantity_row = make_fact_row(
        300, commodity="010101", unit_qy1="DOZ", gen_qy1_mo=0, gen_qy1_mo_flag="M"
    )
    append_to_tables(tmp_path, import_hs=[missing_quantity_row])
    assert collect_sorted_tuples(
        queries.missing_quantity_estimates(spark, tmp_path), "estimated_quantity"
    ) == [(None,)]
    append_to_tables(
        tmp_path, import_hs=[make_fact_row(100, unit_qy1="KG", gen_qy1_mo=10)]
    )
    assert queries.missing_quantity_estimates(
        spark, tmp_path
    ).first().estimated_quantity == pytest.approx(30)


def test_fewer_distinct_commodities_than_segments(spark, tmp_path):
    rows = [
        make_fact_row(commodity="010101"),
        make_fact_row(commodity="020202"),
        make_fact_row(commodity="030303", cty_name=None),
    ]
    segments_df = queries.commodity_segments(
        spark, append_to_tables(tmp_path, import_hs=rows)
    )
    assert collect_sorted_tuples(segments_df, "commodity", "segment") == [
        (10101, 1),
        (20202, 1),
        (30303, 0),
    ]


def test_chapter_model_meets_minimum_held_out_accuracy(spark, data_dir):
    rows = collect_rows(queries.chapter_from_description(spark, data_dir))
    assert len({(row["hts8"], row["brief_description"]) for row in rows}) == len(rows)
    assert all(
        row["hts8"][-1] in "05" and row["chapter"] == row["hts8"][:2] != "99"
        for row in rows
    )
    assert fmean(row["chapter"] == row["predicted_chapter"] for row in rows) >= 0.7


def test_chapter_model_handles_edge_case_descriptions(spark):
    training_rows = [("94", "Oak table"), ("94", "Pine chair"), ("01", "Live horses")]
    model = chapters.ChapterModel.fit(
        spark.createDataFrame(training_rows, "chapter string, brief_description string")
    )
    expected = {
        "LIVE Horses": "01",
        "filler " * 5_000 + "horses": "01",
        "unheard of": "94",
        "": "94",
        None: "94",
    }
    descriptions_df = spark.createDataFrame(
        [(text,) for text in expected], "brief_description string"
    )
    assert dict(collect_sorted_tuples(model.predict(descriptions_df))) == expected


def test_held_out_tariff_lines_are_excluded_from_training(spark, tmp_path):
    append_to_tables(
        tmp_path,
        tariff_schedule=[
            make_tariff_line("1012100", 0, None, None, brief_description="horses")
        ],
    )
    assert collect_sorted_tuples(queries.chapter_from_description(spark, tmp_path)) == [
        ("01012100", "horses", "01", None)
    ]
    append_to_tables(
        tmp_path,
        tariff_schedule=[
            make_tariff_line("94035011", 0, None, None, brief_description="")
        ],
    )
    assert collect_sorted_tuples(queries.chapter_from_description(spark, tmp_path)) == [
        ("01012100", "horses", "01", "94")
    ]


def test_counterfactual_recovers_ground_truth_despite_growth_trend(spark):
    rng = random.Random(3)
    true_elasticities = {("10", True): -0.5, ("20", True): -2.0, ("30", True): -3.5}
    true_elasticities |= {("10", False): 0.0, ("20", False): 0.4, ("30", False): 0.8}
    blanket_rates = [0] * 13 + [0.1, 0.2, 1.25, 1.25] + [0.1] * 7
    rows = [(True, "40", 400_000, date(2025, 4, 1), 100.0, None)]
    expected_by_commodity = defaultdict(float)
    for ((chapter, surcharged), slope), commodity_index, month_index in product(
        true_elasticities.items(), range(20), range(24)
    ):
        commodity = int(chapter) * 10_000 + commodity_index
        month_start = date(2024 + month_index // 12, month_index % 12 + 1, 1)
        demand = (
            1e4 * (1 + commodity_index) * 1.03**month_index * rng.lognormvariate(0, 0.1)
        )
        rate = 0.05 + blanket_rates[month_index]
        rows.append(
            (
                surcharged,
                chapter,
                commodity,
                month_start,
                demand * (1 + rate) ** slope,
                rate,
            )
        )
        expected_by_commodity[commodity] += (
            demand * 1.05**slope if month_start.year == 2025 else 0
        )
    monthly_df = spark.createDataFrame(
        rows,
        [
            "surcharged",
            "chapter",
            "commodity",
            "month_start",
            "import_value",
            "effective_rate",
        ],
    )

    estimates = {
        row["commodity"]: row
        for row in collect_rows(
            counterfactual.estimate_without_blanket_duties(monthly_df, 2025, 0.999)
        )
    }
    for commodity, expected in expected_by_commodity.items():
        assert estimates[commodity]["counterfactual_value"] == pytest.approx(
            expected, rel=0.02
        )
        assert (
            estimates[commodity]["counterfactual_low"]
            <= expected
            <= estimates[commodity]["counterfactual_high"]
        )
    null_rate_estimate = estimates[400_000]
    assert null_rate_estimate["counterfactual_value"] == pytest.approx(
        100 * 2.25**2, rel=0.08
    )
    assert (
        null_rate_estimate["counterfactual_high"]
        > 10 * null_rate_estimate["counterfactual_low"]
    )


def test_elasticity_handles_constant_rate_and_zero_degrees_of_freedom(spark):
    rows = [
        (1, "01", 10.0, 0.1),
        (1, "01", 20.0, 0.1),
        (2, "02", 100.0, 0.0),
        (2, "02", 25.0, 1.0),
    ]
    rows.append((3, "03", 5.0, -1.0))
    duties_df = spark.createDataFrame(
        rows,
        "commodity int, chapter string, import_value double, effective_rate double",
    )
    constant_rate_fit, exact_fit, pooled_fit = collect_sorted_tuples(
        elasticity.fit_elasticities(duties_df)
    )
    assert constant_rate_fit == ("01", 2, 1, None, None)
    assert exact_fit == ("02", 2, 1, pytest.approx(-2), None)
    assert pooled_fit == ("ALL", 4, 2, pytest.approx(-2), pytest.approx(1))
