"""Response validation helpers shared by the parsers for both statistics services."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

HTTP_OK = 200


def transport_error() -> Column:
    """Return the reject reason for a missing response, non-200 status or empty body; null otherwise."""
    status, body = col("http_status"), col("body")
    return (
        when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, concat(lit("http_"), status.cast("string")))
        .when(body.isNull() | (body == ""), "empty_body")
    )


def is_valid_response() -> Column:
    """Return a predicate that is true for parsed responses that passed validation."""
    return col("reject_reason").isNull()


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed responses that failed validation, with their request, body and ``reject_reason``."""
    return parsed_df.filter(~is_valid_response()).drop("payload")


def with_reject_reason(
    parsed_df: DataFrame, content_error: Column, payload: Column
) -> DataFrame:
    """Add ``reject_reason``, keeping ``payload`` only for valid responses and ``body`` only for rejected ones."""
    validated_df = parsed_df.withColumn(
        "reject_reason", coalesce(transport_error(), content_error)
    )
    return validated_df.withColumns(
        {
            "payload": when(is_valid_response(), payload),
            "body": when(~is_valid_response(), col("body")),
        }
    )
