"""Tests for versioned tables, the shared working directory and CSV I/O."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from quayledger.operators.frames import deduplicate_by_rank
from quayledger.operators.lineage import materialize
from quayledger.sources.csv_files import read_csv, write_csv
from quayledger.storage import files
from quayledger.storage.bucketed import BucketedTable
from quayledger.storage.parquet import write_dataset
from quayledger.storage.versioned import VersionedTable
from quayledger.storage.workspace import (
    OUTPUT_SETTING,
    output_folder,
    scratch_folder,
    shared_folder,
)
from tests.support.compare import collect_sorted_tuples


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    table = VersionedTable(spark, str(tmp_path), ["month"])
    table.replace(rows(spark, ("01", "a", 1), ("02", "b", 2)))
    return table


def rows(spark, *data):
    return spark.createDataFrame(list(data), "month string, key string, value int")


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = rows(spark, ("01", "a", 5)).withColumn(
        "value", raise_error("lost the source").cast("int")
    )
    with pytest.raises(Exception, match="lost the source"):
        table.replace(failing_df)
    with pytest.raises(Exception, match="lost the source"):
        table.merge(
            rows(spark, ("01", "a", 5)), lambda target_df, source_df: failing_df
        )
    assert collect_sorted_tuples(table.read()) == [("01", "a", 1), ("02", "b", 2)]


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unchanged_files = [path for path in table.read().inputFiles() if "month=02" in path]
    table.upsert(
        rows(spark, ("01", "a", 5), ("01", "c", None), ("03", "d", 4)), ["month", "key"]
    )
    assert collect_sorted_tuples(table.read()) == [
        ("01", "a", 5),
        ("01", "c", None),
        ("02", "b", 2),
        ("03", "d", 4),
    ]
    assert set(unchanged_files) < set(table.read().inputFiles())
    assert collect_sorted_tuples(table.read(version=1)) == [
        ("01", "a", 1),
        ("02", "b", 2),
    ]
    assert [
        Path(folder).name for folder in table.superseded_folders(keep_versions=1)
    ] == ["month=01"]
    assert table.superseded_folders(keep_versions=2) == []


def test_replace_drops_old_partitions_and_accepts_empty_input(spark, table):
    table.replace(rows(spark, ("[3]*", "odd folder name", 3), (None, "no month", 4)))
    assert collect_sorted_tuples(table.read()) == [
        ("[3]*", "odd folder name", 3),
        (None, "no month", 4),
    ]
    table.replace(rows(spark))
    assert (table.read().columns, table.read().count()) == (
        ["month", "key", "value"],
        0,
    )


def test_existing_version_cannot_be_overwritten(spark, table):
    with pytest.raises(FileExistsError):
        files.create_json(
            spark, files.join(table.root, "versions", "0000000001.json"), {}
        )


@pytest.mark.parametrize("write", [write_dataset, write_csv])
def test_write_does_not_overwrite_unmanaged_directory(spark, tmp_path, write):
    (tmp_path / "countries").mkdir()
    (tmp_path / "countries/notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="not written by this library"):
        write(spark.range(1), str(tmp_path / "countries"))
    assert (tmp_path / "countries/notes.txt").read_text() == "keep me"


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in scratch_folder(spark)
    assert checkpoint_dir not in output_folder(spark)
    assert output_folder(spark) != output_folder(spark)
    checkpointed_df = materialize(spark.range(3))
    assert list(Path(checkpoint_dir).glob("*/rdd-*/part-*"))
    assert checkpointed_df.count() == 3


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster)


def test_csv_round_trips_special_characters_and_overwrites_previous_export(
    spark, tmp_path
):
    # Synthetic edge cases that CSV dialects handle inconsistently.
    texts = [
        "007",
        " a ",
        '"',
        '""',
        'x"',
        "\\",
        '\\"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "é😀",
        "x" * 100_000,
    ]
    path = str(tmp_path / "export")
    schema = "first string, second string"
    write_csv(spark.createDataFrame([("earlier", "export")], schema), path)
    write_csv(
        spark.createDataFrame([(text, text) for text in [*texts, "", None]], schema),
        path,
    )
    assert collect_sorted_tuples(read_csv(spark, path, schema)) == [
        (text, text) for text in [*sorted(texts), None, None]
    ]


def test_read_csv_preserves_embedded_newlines_in_crlf_files(spark, tmp_path):
    (tmp_path / "a file.csv").write_bytes(
        b'first,second\r\n"x\r\ny",plain\r\n"x\ny","quoted"\r\n'
    )
    df = read_csv(spark, str(tmp_path / "a file.csv"), "first string, second string")
    assert collect_sorted_tuples(df) == [("x\ny", "quoted"), ("x\r\ny", "plain")]


def test_output_folder_uses_configured_output_dir(spark, settings, tmp_path):
    settings({OUTPUT_SETTING: str(tmp_path)})
    assert Path(output_folder(spark)).parent == tmp_path


def test_output_folder_falls_back_to_checkpoint_dir_on_cluster(cluster):
    output_dir = Path(output_folder(cluster).removeprefix("file:"))
    assert output_dir.parent == Path(
        cluster.conf.get("spark.checkpoint.dir"), "quayledger-outputs"
    )
    assert output_folder(cluster) != output_folder(cluster)


def test_output_folder_raises_on_cluster_without_shared_storage():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/app/spark-warehouse"},
        sparkContext=spark_context,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        output_folder(cluster)


def test_upsert_preserves_rows_in_null_partition(spark, table):
    table.replace(rows(spark, (None, "a", 1), (None, "b", 2)))
    table.upsert(rows(spark, (None, "b", 3), (None, "c", 4)), ["month", "key"])
    assert collect_sorted_tuples(table.read()) == [
        (None, "a", 1),
        (None, "b", 3),
        (None, "c", 4),
    ]


def test_write_is_not_published_on_row_count_mismatch(spark, table):
    with pytest.raises(RuntimeError, match="not published"):
        table.replace_folders(
            rows(spark, ("01", "a", 5)), ["month=01"], expected_rows=2
        )
    assert table.version().number == 1


def test_single_row_update_rewrites_small_fraction_after_partition_growth(
    spark, tmp_path
):
    table = BucketedTable(spark, str(tmp_path), "year", ["id"])
    for start, end, value in ((0, 10, 0), (5, 100_000, 1), (7, 8, 2)):
        batch_df = spark.range(start, end).select(
            "id", lit(2024).alias("year"), lit(value).alias("value")
        )
        table.merge(
            batch_df,
            lambda target_df, source_df: deduplicate_by_rank(
                target_df.unionByName(source_df), ["id", "year"], ["value"]
            ),
        )
    assert collect_sorted_tuples(table.read().groupBy("value").count()) == [
        (0, 5),
        (1, 99_994),
        (2, 1),
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/data/{table.versions.version().write}").count()
        < 100_000 / 7
    )
