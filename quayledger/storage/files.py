"""Helpers for small metadata files on any file system Spark is configured to use (HDFS, S3, local, ...)."""

from __future__ import annotations

import json
import posixpath
import uuid
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return posixpath.join(str(folder), *names)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so that every reader resolves it the same way."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_first_bytes(spark: SparkSession, uri: str, length: int) -> bytes:
    """Read the first ``length`` bytes of a file, given a percent-encoded URI as in ``DataFrame.inputFiles``."""
    fs, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(length))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create a JSON file by renaming a hidden temporary file, so that readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(document, default=str).encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by someone else in the meantime")


def claim_output_dir(spark: SparkSession, folder: str) -> None:
    """Check that ``folder`` is new or owned by this library, and mark it as owned, before overwriting it.

    This prevents data loss from a mistyped ``output_dir``. The marker file is stored next to the folder so
    that it survives overwrites and failed writes.
    """
    parent, name = posixpath.split(folder.rstrip("/"))
    marker_path = join(parent, f"_{name}.quayledger")
    if exists(spark, marker_path):
        return
    if exists(spark, folder):
        raise FileExistsError(
            f"{folder} was not written by this library and will not be replaced"
        )
    create_json(spark, marker_path, {})
