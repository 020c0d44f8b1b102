"""Find the expected entries that are missing from each group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
)

from quayledger.operators.lineage import materialize
from quayledger.operators.lookup import join_lookup

BLOCK_SIZE = 1_000
CELLS_PER_TASK = 2_000_000


def find_missing_entries(
    groups: DataFrame,
    expected: DataFrame,
    observed: DataFrame | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each pair of a ``groups`` row and an ``expected`` entry that is missing from ``observed``.

    The expected entries are hashed into blocks of about ``block_size``. Each group's observed entries are
    subtracted from each block and only the difference is exploded, so the cost scales with input and output size.
    ``expected`` must have a single column. It is read several times and should come from a materialized table.
    """
    keys, (entry_col,) = groups.columns, expected.columns
    num_entries = expected.count()
    num_blocks = max(1, math.ceil(num_entries / block_size))
    block_id = pmod(F.hash(entry_col), lit(num_blocks)).alias("_block")

    # These few rows expand a thousandfold when exploded, so their partitions must not be coalesced by size.
    groups = materialize(groups)
    num_tasks = max(
        groups.count() * num_entries // CELLS_PER_TASK,
        groups.sparkSession.sparkContext.defaultParallelism,
    )
    group_blocks = groups.withColumn(
        "_block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    group_blocks = group_blocks.repartition(num_tasks, *keys, "_block")
    missing = col("_expected")
    if observed is not None:
        matched = (
            observed.select(*keys, entry_col)
            .distinct()
            .join(expected, entry_col, "left_semi")
        )
        observed_blocks = matched.groupBy(*keys, block_id).agg(
            collect_set(entry_col).alias("_found")
        )
        group_blocks = group_blocks.join(observed_blocks, [*keys, "_block"], "left")
        missing = coalesce(array_except("_expected", "_found"), "_expected")

    expected_blocks = expected.groupBy(block_id).agg(
        collect_set(entry_col).alias("_expected")
    )
    return join_lookup(group_blocks, expected_blocks, ["_block"]).select(
        *keys, explode(missing).alias(entry_col)
    )
