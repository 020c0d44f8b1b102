"""Stream processing of fetched responses: row ingestion, pull tracking and service health monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    count,
    count_if,
    floor,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    unhex,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from quayledger.functions.aggregates import null_to_zero
from quayledger.functions.dates import month_number, utc_date
from quayledger.ingest.monthly import (
    PARTITION_COLUMNS,
    PREFIXES,
    is_valid_response_for,
    validate,
)
from quayledger.operators.lineage import cached
from quayledger.sources.monthly_json import (
    PAYLOAD_SCHEMA,
    decode_monthly,
    validate_monthly,
    explode_payload,
)
from quayledger.sources.responses import (
    is_valid_response,
    filter_rejected,
    transport_error,
)
from quayledger.storage import files
from quayledger.storage.parquet import overwrite_partitions
from quayledger.storage.versioned import VersionedTable
from quayledger.streaming import runner

DELIVERY_KEY = ("pull_id", "flow", "geo_level", "commodity_prefix")
STREAMED_SCHEMA = f"""pull_id bigint, commodity_prefix string, flow string, geo_level string, req_year int,
    batch_id bigint, {PAYLOAD_SCHEMA}"""

# Pull IDs are assigned sequentially, so in-progress pulls fall into only a few shards of the status table.
PULLS_PER_BLOCK = 10_000
STATUS_SHARDS = 64


def land_monthly(
    responses_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate valid responses and append their rows to ``monthly_trade``. Write invalid ones to ``quarantine``.

    Streaming state stores a SHA-256 digest per response instead of its body. Output is partitioned by batch ID,
    so a replayed micro-batch overwrites its own files. Responses are decoded only after deduplication.
    """
    hashed_df = validate_monthly(
        responses_df.withColumn("digest", unhex(sha2("body", 256)))
    )
    deduplicated_df = (
        hashed_df.withColumn(
            "failed_attempt", when(~is_valid_response(), col("response_id"))
        )
        .dropDuplicates([*DELIVERY_KEY, "digest", "failed_attempt"])
        .drop("digest", "failed_attempt")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.withColumn("batch_id", lit(batch_id))) as validated_df:
            trade_df = explode_payload(
                decode_monthly(validated_df.filter(is_valid_response())),
                keep=[*DELIVERY_KEY, "req_year", "batch_id"],
            )
            overwrite_partitions(
                trade_df,
                files.join(output_dir, "monthly_trade"),
                [*PARTITION_COLUMNS, "batch_id"],
            )
            overwrite_partitions(
                filter_rejected(validated_df),
                files.join(output_dir, "quarantine"),
                ["batch_id"],
            )

    return runner.start(deduplicated_df, write_batch, output_dir, every)


def read_streamed_monthly(spark: SparkSession, output_dir: str) -> DataFrame:
    path = files.join(output_dir, "monthly_trade")
    if not files.exists(spark, path):
        return spark.createDataFrame([], STREAMED_SCHEMA)
    return spark.read.schema(STREAMED_SCHEMA).parquet(path)


def pull_status(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, files.join(output_dir, "pull_status"), ["shard"])


def pull_progress(responses_df: DataFrame) -> DataFrame:
    """Return one row per pull: 'complete' once all nine prefixes have a valid response, else 'failed' or 'open'.

    State per pull is bounded to two counts and ten timestamps, regardless of the number of responses.
    """
    first_valid_timestamps = array_compact(
        array(
            *(
                F.min(when(is_valid_response_for(prefix), col("fetched_at")))
                for prefix in PREFIXES
            )
        )
    )
    pulls_df = (
        validate(responses_df)
        .groupBy("pull_id")
        .agg(
            count("*").alias("responses"),
            count_if(~is_valid_response()).alias("bad_responses"),
            F.min("fetched_at").alias("started_at"),
            first_valid_timestamps.alias("arrivals"),
        )
    )
    is_complete = size("arrivals") == len(PREFIXES)
    return pulls_df.select(
        "pull_id",
        "responses",
        "bad_responses",
        size("arrivals").alias("prefixes_done"),
        when(is_complete, "complete")
        .when(col("bad_responses") > 0, "failed")
        .otherwise("open")
        .alias("status"),
        "started_at",
        when(is_complete, array_max("arrivals")).alias("completed_at"),
        pmod(floor(col("pull_id") / PULLS_PER_BLOCK), lit(STATUS_SHARDS)).alias(
            "shard"
        ),
    )


def fetch_health(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, files.join(output_dir, "fetch_health"), ["month_no"])


def hourly_health(
    monthly_responses_df: DataFrame, sdmx_responses_df: DataFrame
) -> DataFrame:
    """Count requests, failures and bytes per feed and UTC hour, without parsing response bodies."""
    request_cols = ("fetched_at", "http_status", "body")
    requests_df = monthly_responses_df.select(
        lit("monthly").alias("feed"), *request_cols
    ).unionByName(sdmx_responses_df.select(col("dataset").alias("feed"), *request_cols))
    hourly_df = requests_df.groupBy(
        "feed", window("fetched_at", "1 hour").start.alias("hour_start")
    ).agg(
        count("*").alias("requests"),
        count(transport_error()).alias("failures"),
        null_to_zero(F.sum(octet_length("body"))).alias("body_bytes"),
    )
    return hourly_df.withColumn("month_no", month_number(utc_date("hour_start")))
