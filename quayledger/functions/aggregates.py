"""Aggregation helpers shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when


def null_to_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return null_to_zero(
        F.sum(when(condition, col(value) if isinstance(value, str) else value))
    )


def label_of_largest(label: str, value: str) -> Column:
    """Return the ``label`` of the row with the largest ``value``. Unlike ``max_by``, break ties by smallest label."""
    return min_by(label, struct(-col(value), label))
