"""Query entry points that fit the models on the tables in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayledger.analytics.series import compute_monthly_totals
from quayledger.duties.monthly import read_duties
from quayledger.models import (
    allocation,
    chapters,
    counterfactual,
    elasticity,
    quantities,
    seasonality,
    segments,
)
from quayledger.operators.lineage import materialize
from quayledger.sources.tables import read_table
from quayledger.tariffs.blanket import Events
from quayledger.warehouse.facts import read_imports
from quayledger.warehouse.raw import open_tariff


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seasonally adjusted imports per commodity and month."""
    return seasonality.adjust_seasonally(
        compute_monthly_totals(read_imports(spark, data_dir), "commodity")
    )


def import_forecast(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Forecast monthly imports per commodity for ``year``, training only on earlier years.

    Each row includes the actual and prior-year values, so a past year can be used to backtest the model.
    """
    return seasonality.forecast_year(
        compute_monthly_totals(read_imports(spark, data_dir), "commodity"), year
    )


def state_port_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual import value by state and port, a breakdown that the source does not publish."""
    return allocation.allocate(
        read_imports(spark, data_dir, "port"), read_imports(spark, data_dir, "state")
    )


def tariff_elasticity(
    spark: SparkSession,
    data_dir: str,
    events: Events | None = None,
    cutoff: date | str | None = None,
) -> DataFrame:
    """Estimate the percent change in imports from the surcharged country per 1% rise in duty-inclusive price.

    Returns one row per chapter and one for 'ALL', each with its standard error.
    """
    return elasticity.fit_elasticities(read_duties(spark, data_dir, events, cutoff))


def tariff_counterfactual_imports(
    spark: SparkSession,
    data_dir: str,
    year: int = 2025,
    confidence: float = 0.95,
    events: Events | None = None,
    cutoff: date | str | None = None,
) -> DataFrame:
    """Estimate each commodity's imports in ``year`` without the blanket duties.

    ``counterfactual_low`` and ``counterfactual_high`` bound the estimate at the given ``confidence`` level. The
    ``surcharged_`` columns hold the surcharged country's portion of the actual and estimated values.
    """
    tariff = open_tariff(spark, data_dir, events, cutoff)
    monthly = counterfactual.aggregate_imports_by_origin(
        read_imports(spark, data_dir), tariff
    )
    return counterfactual.estimate_without_blanket_duties(
        monthly, year, confidence, tariff.events
    )


def missing_quantity_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing import quantities from the unit prices of comparable shipments.

    June rows with known quantities are held out and also estimated (``kind`` 'holdout') to measure accuracy.
    """
    return quantities.estimate_quantities(read_imports(spark, data_dir))


def commodity_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster imported commodities into ``count`` segments with similar suppliers and modes of transport."""
    return segments.assign_segments(
        segments.build_sourcing_features(read_imports(spark, data_dir)), count
    )


def chapter_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the chapter classifier on the tariff schedule and return its predictions for the held-out lines.

    A prediction that differs from ``chapter`` indicates a model error or a possibly miscoded line. To classify
    new goods, use ``ChapterModel.predict``.
    """
    examples = materialize(
        chapters.build_labelled_examples(read_table(spark, data_dir, "tariff_schedule"))
    )
    model = chapters.ChapterModel.fit(examples.filter("NOT held_out"))
    return model.predict(examples.filter("held_out").drop("held_out"))
