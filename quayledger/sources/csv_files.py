"""Read and write CSV files with a header (RFC 4180), preserving text exactly on a round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from quayledger.operators.frames import require_columns
from quayledger.storage import files

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"
HEADER_BYTES = 2**14

# Spark's defaults trim spaces when writing and treat a backslash as an escape; both would change the text.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str, encoding: str = UTF_8) -> None:
    """Overwrite the CSV directory at ``path``. Nulls and empty strings are both written as empty fields."""
    files.claim_output_dir(rows.sparkSession, path)
    rows.write.mode("overwrite").options(
        **CSV_OPTIONS, encoding=encoding, emptyValue=""
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str, encoding: str = UTF_8
) -> DataFrame:
    """Read the columns in ``schema`` by header name. Empty fields are read as null.

    Raises immediately if the header is missing a column. Malformed lines and inconsistent column order across
    files fail the read instead of shifting values into the wrong columns.
    """
    expected_fields = {field.name: field for field in StructType.fromDDL(schema)}
    header = read_header(spark, path, encoding)
    require_columns(header, expected_fields, f"The header of {path}")
    file_schema = StructType(
        [expected_fields.get(name, StructField(name, StringType())) for name in header]
    )
    return (
        _crlf_preserving_reader(spark, path, encoding)
        .schema(file_schema)
        .csv(path, enforceSchema=False)
        .select(*expected_fields)
    )


def read_csv_by_position(
    spark: SparkSession, path: str, schema: str, encoding: str = UTF_8
) -> DataFrame:
    """Read columns by position, ignoring header names. The column count must match ``schema``."""
    expected_schema = StructType.fromDDL(schema)
    header = read_header(spark, path, encoding)
    if len(header) != len(expected_schema):
        raise ValueError(
            f"{path} has {len(header)} column(s) instead of {len(expected_schema)}"
        )
    return (
        _crlf_preserving_reader(spark, path, encoding).schema(expected_schema).csv(path)
    )


def read_header(spark: SparkSession, path: str, encoding: str = UTF_8) -> list[str]:
    """Return the column names from the first line of the first file."""
    return _reader(spark, encoding).csv(path).columns


def _crlf_preserving_reader(spark: SparkSession, path: str, encoding: str):
    """Return a reader with ``lineSep`` set to CRLF if every file's header ends in CRLF.

    Without this option, Spark also converts CRLF to LF inside quoted fields.
    """
    reader = _reader(spark, encoding)
    headers = (
        files.read_first_bytes(spark, file, HEADER_BYTES)
        for file in spark.read.text(path).inputFiles()
    )
    all_crlf = all(header.partition(b"\n")[0].endswith(b"\r") for header in headers)
    return reader.option("lineSep", "\r\n") if all_crlf else reader


def _reader(spark: SparkSession, encoding: str):
    return spark.read.options(
        **CSV_OPTIONS, encoding=encoding, multiLine=True, mode="FAILFAST"
    )
