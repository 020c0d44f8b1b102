"""Blanket duties: effective-dated rates that apply to every commodity on top of its own rates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column

from quayledger.functions.dates import as_date, month_number_of
from quayledger.operators.ordered import step_function

Events = Sequence[tuple[date | str, float]]

# 2025 blanket duties on goods from the surcharged country, as (effective date, total rate).
BLANKET_EVENTS = (
    (date(2025, 2, 4), 0.10),
    (date(2025, 3, 4), 0.20),
    (date(2025, 4, 10), 1.25),
    (date(2025, 6, 1), 0.10),
)


def blanket_level(month_no: Column, events: Events) -> Column:
    """Return the rate of the latest event in or before ``month_no``, or 0 before the first event.

    An event applies to its whole month and replaces the previous rate. Rates are not cumulative.
    """
    sorted_events = sorted(
        (as_date(effective_date), rate) for effective_date, rate in events
    )
    return step_function(
        month_no,
        [
            (month_number_of(effective_date), rate)
            for effective_date, rate in sorted_events
        ],
    )
