"""Parse monthly service responses: a JSON array of string arrays, the first of which is the header.

The last element of every row only echoes the requested commodity prefix and is dropped. Column order varies
and a column may be missing, so values are looked up by name in each response's own header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    from_json,
    lit,
    regexp_count,
    regexp_extract,
    replace,
    rlike,
    when,
)

from quayledger.operators.lineage import prevent_pushdown
from quayledger.sources.responses import is_valid_response, transport_error
from quayledger.sources.schemas import (
    FLOW_COLUMNS,
    MONTHLY_TABLES,
    LOCATION_COLUMNS,
    string_schema,
)

PAYLOAD_TYPE = "array<array<string>>"
PAYLOAD_COLUMNS = tuple(
    dict.fromkeys(column for table in MONTHLY_TABLES for column in table.columns)
)
PAYLOAD_SCHEMA = (
    f"row_no int, {string_schema(PAYLOAD_COLUMNS)}, other_columns map<string, string>"
)

# from_json coerces numbers and objects to strings and ignores trailing content, so the structure is validated
# against the JSON grammar first. Possessive quantifiers keep matching linear and avoid stack overflows.
_SPACE = r"[ \t\n\r]*+"
_CELL = r'(?:"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"|null)' + _SPACE
_CELLS = rf"(?:{_CELL}(?:,{_SPACE}{_CELL})*+)?+"
_ROW = rf"\[{_SPACE}{_CELLS}\]{_SPACE}"
PAYLOAD_PATTERN = rf"\A{_SPACE}\[{_SPACE}{_ROW}(?:,{_SPACE}{_ROW})*+\]{_SPACE}\z"


def validate_monthly(responses_df: DataFrame) -> DataFrame:
    """Add ``reject_reason``, which is null for a valid response. A header-only response is valid.

    The JSON is not parsed: a valid body needs one pass of a regex that requires each row to match the header's width.
    """
    body = col("body")
    column_count = regexp_count(
        regexp_extract(body, rf"\A{_SPACE}\[{_SPACE}({_ROW})", 1), lit(_CELL)
    )
    cells_pattern = when(
        column_count > 0,
        format_string(f"{_CELL}(?:,{_SPACE}{_CELL}){{%d}}+", column_count - 1),
    ).otherwise("")
    body_pattern = replace(lit(PAYLOAD_PATTERN), lit(_CELLS), cells_pattern)
    content_error = when(
        ~rlike(body, body_pattern),
        when(body.rlike(PAYLOAD_PATTERN), "ragged_rows").otherwise("malformed_json"),
    )
    return responses_df.withColumn(
        "reject_reason", prevent_pushdown(coalesce(transport_error(), content_error))
    )


def decode_monthly(responses_df: DataFrame) -> DataFrame:
    """Parse ``body`` into ``payload`` for responses that have already passed validation."""
    return responses_df.withColumn(
        "payload", prevent_pushdown(from_json("body", PAYLOAD_TYPE))
    )


def parse_monthly(responses_df: DataFrame) -> DataFrame:
    """Add ``payload`` to valid responses and ``reject_reason`` to invalid ones."""
    payload = when(is_valid_response(), from_json("body", PAYLOAD_TYPE))
    return validate_monthly(responses_df).withColumn(
        "payload", prevent_pushdown(payload)
    )


def explode_payload(parsed_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode each ``payload`` into its data rows: the ``keep`` columns, then those of ``PAYLOAD_SCHEMA``.

    Header positions are resolved once per response. Columns that no table declares are kept in the
    ``other_columns`` map, so upstream schema drift does not lose data.
    """
    known_columns_sql = "array({})".format(
        ", ".join(f"'{column.upper()}'" for column in PAYLOAD_COLUMNS)
    )
    indexed_df = (
        parsed_df.filter("size(payload) > 1")
        .selectExpr(
            *keep,
            "payload",
            "slice(payload[0], 1, greatest(size(payload[0]) - 1, 0)) AS header",
        )
        .selectExpr(
            "*",
            f"array_except(array_compact(header), {known_columns_sql}) AS other_names",
        )
        .selectExpr(
            *keep,
            "slice(payload, 2, size(payload) - 1) AS data",
            "other_names",
            f"transform({known_columns_sql}, name -> int(array_position(header, name)) - 1) AS at",
            "transform(other_names, name -> int(array_position(header, name)) - 1) AS others_at",
        )
    )
    return indexed_df.selectExpr(
        "*", "posexplode(data) AS (position, cells)"
    ).selectExpr(
        *keep,
        "position + 1 AS row_no",
        *(
            f"get(cells, at[{index}]) AS {column}"
            for index, column in enumerate(PAYLOAD_COLUMNS)
        ),
        "map_from_arrays(other_names, transform(others_at, index -> get(cells, index))) AS other_columns",
    )


def with_common_columns(df: DataFrame) -> DataFrame:
    """Add ``place``, ``commodity``, ``description`` and ``value_mo`` based on each row's flow and level."""
    location_exprs = [
        when(col("geo_level") == level, col(name))
        for level, name in LOCATION_COLUMNS.items()
    ]
    import_columns = FLOW_COLUMNS["import"]
    export_columns = FLOW_COLUMNS["export"]

    def select_by_flow(import_column: str, export_column: str) -> Column:
        return when(col("flow") == "export", col(export_column)).otherwise(
            col(import_column)
        )

    return df.withColumns(
        {
            "place": coalesce(*location_exprs),
            "commodity": select_by_flow(
                import_columns.commodity, export_columns.commodity
            ),
            "description": select_by_flow(
                import_columns.description, export_columns.description
            ),
            "value_mo": select_by_flow(
                import_columns.value_mo, export_columns.value_mo
            ),
        }
    )
