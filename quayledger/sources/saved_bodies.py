"""Readers for response bodies saved one per file, for teams that download responses instead of logging requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayledger.sources.monthly_json import parse_monthly, explode_payload
from quayledger.sources.responses import HTTP_OK
from quayledger.sources.sdmx_xml import (
    explode_codes,
    observations,
    parse_codelists,
    parse_data,
)


def read_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 files at ``path`` as responses (file, fetched_at, http_status, body) for any of the parsers."""
    return spark.read.text(path, wholetext=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(HTTP_OK).alias("http_status"),
        col("value").alias("body"),
    )


def read_monthly_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the data rows from valid JSON files."""
    return explode_payload(parse_monthly(read_bodies(spark, path)), keep=["file"])


def read_observation_files(
    spark: SparkSession, path: str, fields: Sequence[str]
) -> DataFrame:
    """Read the observations from valid SDMX data files, with ``fields`` as columns."""
    return observations(parse_data(read_bodies(spark, path)), fields, keep=["file"])


def read_codelist_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the codes from well-formed SDMX codelist files."""
    return explode_codes(parse_codelists(read_bodies(spark, path)), keep=["file"])
