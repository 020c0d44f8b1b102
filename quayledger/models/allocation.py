"""Estimate which ports serve which states, by iterative proportional fitting.

The statistics break down each cell (country, commodity, year, month) by port and by state, but never by both.
The seed matrix counts the cells in which each state and port co-occur, and is then scaled until it matches
both published marginals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    size,
    struct,
    try_divide,
)

CELL_KEY = ["cty_code", "commodity", "year", "month"]
FITTING_PASSES = 10


def allocate(
    port_imports: DataFrame, state_imports: DataFrame, iterations: int = FITTING_PASSES
) -> DataFrame:
    """Return ``shared_cells``, the fitted ``share`` and its ``estimated_value`` per year, state and port.

    Each year's matrix has at most one entry per state and port, regardless of trade volume. It is repartitioned
    once by year, so the iterations need no further shuffle.
    """
    matrix = _count_co_occurrences(port_imports, state_imports).repartition("year")
    year_window = Window.partitionBy("year")
    marginal_windows = {
        "state": Window.partitionBy("year", "state_id"),
        "port": Window.partitionBy("year", "port"),
    }
    matrix = matrix.withColumns(
        {
            "share": col("shared_cells").cast("double"),
            "year_value": F.sum("port_value").over(year_window),
            **{
                f"{axis}_target": F.sum(f"{axis}_value").over(window)
                / F.sum(f"{axis}_value").over(year_window)
                for axis, window in marginal_windows.items()
            },
        }
    )
    for _ in range(iterations):
        for axis, window in marginal_windows.items():
            scale = try_divide(f"{axis}_target", F.sum("share").over(window))
            matrix = matrix.withColumn("share", col("share") * scale)
    estimate = (col("share") * col("year_value")).alias("estimated_value")
    return matrix.select("year", "state_id", "port", "shared_cells", "share", estimate)


def _count_co_occurrences(
    port_imports: DataFrame, state_imports: DataFrame
) -> DataFrame:
    """Count the cells that each state and port share.

    Duplicate keys are aggregated first, so each cell is one row with an array of ports and an array of states,
    bounded by the number of ports and states nationwide. Counts are partially aggregated before the shuffle.

    Each location's value is also split equally among its counterparts in the cell. The matrix's marginals then
    equal the location totals over the shared cells, which avoids a second scan of the fact tables.
    """
    cells = _collect_locations(port_imports, "port").join(
        _collect_locations(state_imports, "state_id"), CELL_KEY
    )
    state_port_pairs = cells.select(
        "*", explode("all_state_id").alias("in_state")
    ).select("*", explode("all_port").alias("at_port"))
    return state_port_pairs.groupBy("year", "in_state.state_id", "at_port.port").agg(
        count("*").alias("shared_cells"),
        F.sum(col("in_state.value") / size("all_port")).alias("state_value"),
        F.sum(col("at_port.value") / size("all_state_id")).alias("port_value"),
    )


def _collect_locations(imports: DataFrame, location_col: str) -> DataFrame:
    totals = imports.groupBy(*CELL_KEY, location_col).agg(
        F.sum("value_mo").alias("value")
    )
    return totals.groupBy(CELL_KEY).agg(
        collect_list(struct(location_col, "value")).alias(f"all_{location_col}")
    )
