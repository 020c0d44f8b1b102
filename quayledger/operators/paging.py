"""Limit/offset pagination over a totally ordered result."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import groupby
from operator import and_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    isnull,
    lit,
    rand,
    row_number,
    struct,
    when,
)

MAX_OFFSET_ROWS = 10_000
NUM_PIVOTS = 63


def page(
    df: DataFrame,
    order_by: Sequence[str],
    limit: int,
    offset: int,
    max_offset: int = MAX_OFFSET_ROWS,
) -> DataFrame:
    """Return rows ``offset + 1`` to ``offset + limit`` by ``order_by`` (ascending, nulls last), with ``row_no``.

    This avoids a full sort and materialization. Rows far before the page are counted and filtered out until about
    ``max_offset`` remain ahead of it. Each task then keeps its top N rows in a heap, and only those are numbered.
    """
    _validate_page_bounds(limit, offset)
    candidates, relative_offset = _seek_to_page(
        df, order_by, limit, offset, max(max_offset, limit)
    )
    sort_exprs = [asc_nulls_last(column) for column in order_by]
    row_no = row_number().over(Window.orderBy(*sort_exprs)).cast("long") + (
        offset - relative_offset
    )
    numbered = (
        candidates.orderBy(*sort_exprs)
        .limit(relative_offset + limit)
        .withColumn("row_no", row_no)
    )
    return numbered.filter(col("row_no") > offset).select("row_no", *df.columns)


def prune_to_page_sections(
    df: DataFrame,
    sections: Mapping[str, Column],
    limit: int,
    offset: int,
    row_counts: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Filter ``df`` to the sections that a page overlaps; also return the number of rows preceding them.

    ``sections`` maps the stored columns that lead the sort order, such as year and month, to their sort
    expressions. They must have low cardinality, because one count per combination is collected to the driver.
    Counting reads only these columns, and the page itself then needs a section or two, regardless of the offset.
    Pass precomputed ``row_counts`` for the same rows, with these columns and a ``count``, to skip the counting scan.
    """
    _validate_page_bounds(limit, offset)
    row_counts = df.withColumn("count", lit(1)) if row_counts is None else row_counts
    totals = row_counts.groupBy(*sections).agg(F.sum("count").alias("count"))
    section_counts = totals.withColumn("rank", array(*sections.values())).collect()

    def nulls_last_key(section: Row) -> list[tuple]:
        return [(value is None, value) for value in section["rank"]]

    predicate = lit(False)
    skipped_rows = 0
    cumulative_rows = 0
    for _, group in groupby(
        sorted(section_counts, key=nulls_last_key), key=nulls_last_key
    ):
        tied_sections, start = list(group), cumulative_rows
        cumulative_rows += sum(section["count"] for section in tied_sections)
        if cumulative_rows <= offset:
            skipped_rows = cumulative_rows
        elif start < offset + limit:
            for section in tied_sections:
                predicate |= reduce(
                    and_, (col(name).eqNullSafe(section[name]) for name in sections)
                )
    return df.filter(predicate), skipped_rows


def _validate_page_bounds(limit: int, offset: int) -> None:
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")


def _seek_to_page(
    df: DataFrame, order_by: Sequence[str], limit: int, offset: int, max_offset: int
) -> tuple[DataFrame, int]:
    """Return a subset of rows that contains the page, and the page's offset within that subset.

    Each iteration samples a few rows as pivots, counts the rows in the slots between and equal to the pivots, and
    keeps the slots that the page overlaps. This retains about 1/30 of the rows.
    """
    keyed, seed = (
        df.withColumn(
            "_key",
            struct(*(field for name in order_by for field in (isnull(name), name))),
        ),
        0,
    )
    while offset > max_offset:
        pivots = (
            keyed.select("_key")
            .orderBy(rand(seed))
            .limit(NUM_PIVOTS)
            .distinct()
            .orderBy("_key")
            .collect()
        )
        slot = _pivot_slot(
            [
                struct(*map(lit, pivot)).cast(keyed.schema["_key"].dataType)
                for (pivot,) in pivots
            ]
        )
        overlapping, cumulative_rows = [], 0
        for slot_id, count in sorted(
            keyed.groupBy(slot.alias("slot")).count().collect()
        ):
            if cumulative_rows < offset + limit and offset < cumulative_rows + count:
                overlapping.append((slot_id, offset - cumulative_rows, count))
            cumulative_rows += count
        if not overlapping:
            return df.limit(0), 0
        (first_slot, offset, count), last_slot, seed = (
            overlapping[0],
            overlapping[-1][0],
            seed + 1,
        )
        if first_slot % 2:
            # The page starts among rows tied with a pivot, which are interchangeable.
            tied = keyed.filter(slot == first_slot).limit(min(count - offset, limit))
            return (
                tied.union(keyed.filter(slot.between(first_slot + 1, last_slot))).drop(
                    "_key"
                ),
                0,
            )
        keyed = keyed.filter(slot.between(first_slot, last_slot))
    return keyed.drop("_key"), offset


def _pivot_slot(pivots: Sequence[Column], start_index: int = 0) -> Column:
    """Find the slot of ``_key`` by binary search over the sorted ``pivots``.

    The slot is twice the number of pivots below ``_key``, plus one if ``_key`` equals the next pivot.
    """
    if not pivots:
        return lit(2 * start_index)
    middle, key = len(pivots) // 2, col("_key")
    return (
        when(key < pivots[middle], _pivot_slot(pivots[:middle], start_index))
        .when(
            key > pivots[middle],
            _pivot_slot(pivots[middle + 1 :], start_index + middle + 1),
        )
        .otherwise(2 * (start_index + middle) + 1)
    )
