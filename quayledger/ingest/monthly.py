"""Ingest the monthly service's responses into Parquet, partitioned by flow, level and requested year.

A pull fetches one month in nine requests, one per leading digit of the commodity code. A partial month would
look like a drop in trade, so only complete pulls are ingested.

    <landing_dir>/monthly_trade/flow=*/geo_level=*/req_year=*/    data rows, with all columns as strings
    <landing_dir>/rejects/monthly_responses/                       invalid responses and unexpected prefixes
    <landing_dir>/rejects/monthly_pulls/                           discarded pulls
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    forall,
    isnotnull,
    struct,
    when,
)

from quayledger.ingest.rejects import write_rejects
from quayledger.operators.lineage import materialize
from quayledger.operators.lookup import join_lookup
from quayledger.sources.monthly_json import (
    PAYLOAD_SCHEMA,
    decode_monthly,
    validate_monthly,
    explode_payload,
)
from quayledger.sources.responses import is_valid_response, filter_rejected
from quayledger.sources.schemas import FLOWS, LEVELS, require_one_of
from quayledger.storage import files
from quayledger.storage.parquet import overwrite_partitions

PREFIXES = tuple(f"{digit}*" for digit in range(1, 10))
PARTITION_COLUMNS = ("flow", "geo_level", "req_year")
LANDED_SCHEMA = (
    f"response_id bigint, flow string, geo_level string, req_year int, {PAYLOAD_SCHEMA}"
)


def ingest_monthly(
    responses: DataFrame,
    landing_dir: str,
    flows: Iterable[str] | None = None,
    levels: Iterable[str] | None = None,
    years: Iterable[int] | None = None,
    prefixes: Sequence[str] = PREFIXES,
) -> DataFrame:
    """Ingest complete pulls for the given flows, levels and years (default: all); return all landed rows.

    Only partitions that receive rows are overwritten, so one year can be reloaded without affecting the others.
    Likewise, the reject datasets are updated only for the flows, levels and years that have responses.
    """
    if flows is not None:
        responses = responses.filter(
            col("flow").isin([require_one_of(flow, FLOWS, "flow") for flow in flows])
        )
    if levels is not None:
        responses = responses.filter(
            col("geo_level").isin(
                [require_one_of(level, LEVELS, "level") for level in levels]
            )
        )
    if years is not None:
        responses = responses.filter(col("req_year").isin(list(years)))

    validated = materialize(validate(responses))
    pulls = summarize_pulls(validated, prefixes=prefixes)
    scope = validated.select(*PARTITION_COLUMNS).distinct()
    prefix_error = when(~col("commodity_prefix").isin(*prefixes), "unexpected_prefix")
    rejected = filter_rejected(
        validated.withColumn("reject_reason", coalesce("reject_reason", prefix_error))
    )
    write_rejects(rejected, landing_dir, "monthly_responses", scope)
    write_rejects(
        get_incomplete_pulls(pulls, prefixes), landing_dir, "monthly_pulls", scope
    )
    rows = extract_accepted_rows(
        responses, pulls, keep=["response_id", *PARTITION_COLUMNS]
    )
    overwrite_partitions(
        rows, files.join(landing_dir, "monthly_trade"), PARTITION_COLUMNS
    )
    return read_landed_monthly(responses.sparkSession, landing_dir)


def read_landed_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).parquet(
        files.join(landing_dir, "monthly_trade")
    )


def validate(responses: DataFrame) -> DataFrame:
    """Add ``reject_reason`` to each response and null out valid bodies to keep the rows small."""
    return validate_monthly(responses).withColumn(
        "body", when(~is_valid_response(), col("body"))
    )


def is_valid_response_for(prefix: str) -> Column:
    """Return a predicate matching valid responses to the request for ``prefix``."""
    return is_valid_response() & (col("commodity_prefix") == prefix)


def summarize_pulls(
    validated: DataFrame,
    keys: Iterable[str] = ("pull_id",),
    prefixes: Sequence[str] = PREFIXES,
) -> DataFrame:
    """Return one row per pull with its request, ``bad_responses`` count, ``complete`` flag and selected responses.

    ``chosen`` holds the ID of the latest valid response for each prefix, so the row size does not grow with
    the number of retries.
    """
    sort_key = struct("fetched_at", "response_id")
    latest_ids = [
        F.max(when(is_valid_response_for(prefix), sort_key))["response_id"]
        for prefix in prefixes
    ]
    pulls = validated.groupBy(*keys).agg(
        array(*latest_ids).alias("chosen"),
        count_if(~is_valid_response()).alias("bad_responses"),
        F.min(struct("flow", "geo_level", "req_year", "req_month")).alias("request"),
    )
    return pulls.withColumn("complete", forall("chosen", isnotnull))


def get_incomplete_pulls(
    pulls: DataFrame, prefixes: Sequence[str] = PREFIXES
) -> DataFrame:
    """Return the incomplete pulls with their missing prefixes and failure reason."""
    missing_prefixes = [
        when(col("chosen")[index].isNull(), prefix)
        for index, prefix in enumerate(prefixes)
    ]
    return pulls.filter(~col("complete")).select(
        "pull_id",
        "request.*",
        "bad_responses",
        concat_ws(" ", *missing_prefixes).alias("missing_prefixes"),
        when(col("bad_responses") > 0, "failed_request")
        .otherwise("unfinished")
        .alias("reason"),
    )


def extract_accepted_rows(
    responses: DataFrame, pulls: DataFrame, keep: list[str]
) -> DataFrame:
    """Extract data rows from the selected responses of complete pulls. Response IDs are unique and need no salting."""
    accepted_ids = pulls.filter("complete").select(
        explode("chosen").alias("response_id")
    )
    accepted_responses = join_lookup(responses, accepted_ids, ["response_id"], salts=1)
    return explode_payload(decode_monthly(accepted_responses), keep)
