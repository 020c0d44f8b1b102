from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from quayledger.llm import spread
from tests.support.compare import collect_sorted_tuples


def test_salted_join_distributes_skewed_key_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": False})
    df = spark.range(30_000, numPartitions=2).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    joined_df = spread.salted_join(
        df, df.groupBy("key").agg(F.count("*").alias("members")), ["key"], "id"
    )
    partition_sizes = [
        count
        for _, count in collect_sorted_tuples(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 6_000


def test_id_ranges_are_balanced_for_skewed_ids(spark):
    docs = spark.range(-3_000, 7_000).select(
        (col("id") * col("id") * col("id")).alias("doc_id")
    )
    boundaries = spread.compute_id_boundaries(docs, 7)
    assignments = collect_sorted_tuples(
        docs.select("doc_id", spread.range_number(col("doc_id"), boundaries))
    )
    assert all(
        range_id == bisect_left(boundaries, doc_id) for doc_id, range_id in assignments
    )
    assert all(
        900 < sum(range_id == i for _, range_id in assignments) < 2_000
        for i in range(7)
    )


def test_prefix_sums_continue_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(500).withColumn("group", col("id") < 20)
    expected = [(i, sum(range(0 if i < 20 else 20, i))) for i in range(500)]
    assert (
        collect_sorted_tuples(
            spread.with_exclusive_prefix_sums(df, ["group"], ["id"], ["id"]),
            "id",
            "id_before",
        )
        == expected
    )
