"""Tests that compare the generic operators with brute-force results, forcing the large-input code paths."""

from __future__ import annotations

import itertools
import random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, spark_partition_id

from quayledger.operators.components import connected_components
from quayledger.operators.frames import deduplicate_by_rank
from quayledger.operators.gaps import find_missing_entries
from quayledger.operators.lookup import BROADCAST_SETTING, join_lookup
from quayledger.operators.median import grouped_median
from quayledger.operators.ordered import with_preceding_value
from quayledger.operators.paging import page
from tests.support.compare import collect_sorted_tuples
from tests.support.plain_loops import group_by
from tests.support.plans import get_final_plan


@pytest.mark.parametrize("limit_bytes, broadcast", [(10**6, True), (10**4, False)])
def test_lookup_is_broadcast_only_below_size_threshold(
    spark, settings, limit_bytes, broadcast
):
    settings(
        {BROADCAST_SETTING: limit_bytes, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 7), (4, None)], "id int, key long")
    lookup_df = spark.range(3).selectExpr("id AS key", "repeat('x', 5000) AS text")
    joined_df = join_lookup(df, lookup_df, ["key"], "left")
    assert collect_sorted_tuples(joined_df, "id", length("text")) == [
        (1, 5000),
        (2, 5000),
        (3, None),
        (4, None),
    ]
    assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == broadcast


@pytest.mark.parametrize("splits", [1, 32])
def test_large_lookup_join_distributes_skewed_key_across_partitions(
    spark, settings, splits
):
    settings({BROADCAST_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    settings({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 64})
    skewed_df = spark.range(32_000, numPartitions=splits).selectExpr(
        "id div 1000000 AS key"
    )
    joined_df = join_lookup(skewed_df, spark.range(100).toDF("key"), ["key"])
    partition_sizes = [
        size
        for (size,) in collect_sorted_tuples(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 32_000
    assert max(partition_sizes) <= 32_000 / 4


@pytest.mark.parametrize("sortable_values", [10**6, 3])
def test_medians_are_exact(spark, sortable_values):
    rng = random.Random(1)
    groups = {
        f"size {n}": [rng.lognormvariate(0, 3) for _ in range(n)]
        for n in (1, 2, 3, 4, 50, 501)
    }
    groups["crowded"] = [1 + rng.random() * 1e-7 for _ in range(2_000)]
    groups["two values"] = [2.0] * 300 + [9.0] * 300
    groups["one value"] = [0.1] * 100
    df = spark.createDataFrame(
        [(k, v) for k, values in groups.items() for v in values], "key string, x double"
    )
    actual = collect_sorted_tuples(grouped_median(df, ["key"], "x", sortable_values))
    assert actual == sorted(
        (key, median(values), len(values)) for key, values in groups.items()
    )


def test_connected_components_of_chain_and_star_graphs(spark, settings):
    settings({BROADCAST_SETTING: 50_000})
    chain_df = spark.range(5_000).selectExpr("id AS source", "id + 1 AS target")
    star_df = spark.range(10_001, 13_000).selectExpr("id AS source", "10000L AS target")
    special_cases_df = spark.createDataFrame(
        [(-1, -2), (-2, -1), (-3, -3), (-4, None)], "source long, target long"
    )
    components_df = connected_components(
        chain_df.union(star_df).union(special_cases_df)
    )
    component_stats_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert collect_sorted_tuples(component_stats_df) == [
        (-2, -1, 2),
        (0, 5_000, 5_001),
        (10_000, 12_999, 3_000),
    ]


@pytest.mark.parametrize("lead_rows", [10_000, 0])
def test_pagination_returns_all_rows_in_order_without_overlap(
    spark, settings, lead_rows
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(2)
    rows = [
        (rng.choice([None, 1, 2, 3]), rng.choice([None, "a", "Z", "é"]))
        for _ in range(100)
    ]
    df = spark.createDataFrame(rows, "number int, text string")
    pages = [
        collect_sorted_tuples(page(df, df.columns, 45, offset, lead_rows))
        for offset in (0, 45, 90, 135)
    ]
    assert [len(page_rows) for page_rows in pages] == [45, 45, 10, 0]
    assert sum(pages, []) == [
        (row_no, *row) for row_no, row in enumerate(collect_sorted_tuples(df), start=1)
    ]


@pytest.mark.parametrize("offset", [9_990, 9_991, 10_001, 299_995, 899_995])
def test_pagination_does_not_materialize_input_at_any_offset(spark, offset):
    df = spark.range(900_000).selectExpr("greatest(id * 7 % 900000, 299999) AS number")
    page_df = page(df, ["number"], 10, offset)
    assert collect_sorted_tuples(page_df) == [
        (i + 1, max(i, 299_999)) for i in range(offset, min(offset + 10, 900_000))
    ]
    assert "ExistingRDD" not in get_final_plan(page_df)


def test_preceding_value_forward_fills_across_all_null_blocks(spark):
    values = {
        "010101": None,
        "010102": 1.0,
        "010103": None,
        "500000": None,
        "77": 2.0,
        "770001": 3.0,
        "990000": None,
    }
    df = spark.createDataFrame(list(values.items()), "code string, own double")
    actual = collect_sorted_tuples(
        with_preceding_value(df, "code", "own", "before"), "code", "before"
    )
    assert [preceding_value for _, preceding_value in actual] == [
        None,
        None,
        1.0,
        1.0,
        1.0,
        2.0,
        3.0,
    ]


@pytest.mark.parametrize("block_size", [1_000, 2])
def test_finds_missing_entries(spark, block_size):
    rng = random.Random(3)
    existing_pairs = [(rng.randrange(6), rng.randrange(25)) for _ in range(120)] + [
        (0, entry) for entry in range(20)
    ]
    groups_df = spark.range(-1, 5).toDF("owner")
    required_entries_df = spark.range(20).toDF("entry")
    missing_df = find_missing_entries(
        groups_df,
        required_entries_df,
        spark.createDataFrame(existing_pairs, "owner long, entry long"),
        block_size,
    )
    assert collect_sorted_tuples(missing_df) == sorted(
        set(itertools.product(range(-1, 5), range(20))) - set(existing_pairs)
    )


def test_deduplication_ranks_nulls_lowest(spark):
    rng = random.Random(4)
    rows = [
        (rng.randrange(30), rng.choice([None, 0, 1]), rng.choice([None, 0, 1]))
        for _ in range(60)
    ]
    deduplicated_df = deduplicate_by_rank(
        spark.createDataFrame(rows, "key int, a int, b int"), ["key"], ["a", "b"]
    )
    groups = group_by(rows, lambda row: row[0]).values()
    expected = [
        max(group, key=lambda row: [-1 if value is None else value for value in row])
        for group in groups
    ]
    assert collect_sorted_tuples(deduplicated_df) == sorted(expected)
