"""Shared folders for intermediate results and default output locations."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from functools import cache

from pyspark.sql import SparkSession

from quayledger.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.quayledger.outputDir"
OUTPUTS_FOLDER_NAME = "quayledger-outputs"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(
            CHECKPOINT_SETTING, None
        ) or _local_fallback_folder(sc.master, CHECKPOINT_SETTING)
        if not checkpoint_dir:
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result that can be deleted once the application has ended."""
    return files.join(shared_folder(spark), f"scratch-{uuid.uuid4().hex}")


def output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path that outlives the application's checkpoints.

    The path is under ``spark.quayledger.outputDir``, or else the catalog's warehouse folder if one is configured.
    A cluster with neither uses ``quayledger-outputs`` in ``spark.checkpoint.dir``, next to the application folders.
    """
    if output_dir:
        return str(output_dir)
    root = (
        spark.conf.get(OUTPUT_SETTING, None)
        or _catalog_folder(spark)
        or _local_fallback_folder(spark.sparkContext.master, OUTPUT_SETTING)
        or files.join(posixpath.dirname(shared_folder(spark)), OUTPUTS_FOLDER_NAME)
    )
    return files.join(root, f"output-{uuid.uuid4().hex}")


def _catalog_folder(spark: SparkSession) -> str | None:
    """Return the output root in the warehouse, or None for Spark's default warehouse, which is local to the driver."""
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    is_default = warehouse_dir.startswith("file:") and warehouse_dir.endswith(
        "/spark-warehouse"
    )
    return None if is_default else files.join(warehouse_dir, OUTPUTS_FOLDER_NAME)


@cache
def _local_fallback_folder(master: str, setting: str) -> str | None:
    """Return one temporary folder per setting in local mode, or None on a cluster, where executors cannot access it."""
    return (
        tempfile.mkdtemp(prefix="quayledger-")
        if master.partition("[")[0] == "local"
        else None
    )
