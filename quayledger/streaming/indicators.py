"""Upsert a stream of XML responses into the annual indicator table.

The target table is the job's only state. Each row stores its fetch timestamp and the latest record per key is kept,
so late and replayed responses need no special handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from quayledger.functions.parsing import nan_to_null
from quayledger.ingest.annual import KEY_FIELDS, parse_indicators
from quayledger.operators.frames import deduplicate_by_rank
from quayledger.operators.lineage import cached
from quayledger.sources.responses import filter_rejected
from quayledger.sources.sdmx_xml import observations
from quayledger.storage import files
from quayledger.storage.bucketed import BucketedTable
from quayledger.storage.parquet import overwrite_partitions
from quayledger.streaming import runner

KEY = ["dataset", *KEY_FIELDS]
RANKING = ["fetched_at", "response_id", "obs_value"]


def current_indicators(spark: SparkSession, output_dir: str) -> BucketedTable:
    return BucketedTable(
        spark, files.join(output_dir, "current_indicators"), "year", KEY
    )


def seed(table: BucketedTable, landed_df: DataFrame) -> None:
    """Create the table from the landed indicators if it does not exist. Any response takes precedence over them."""
    if not table.exists():
        null_fetch_metadata = {
            "fetched_at": lit(None).cast("timestamp"),
            "response_id": lit(None).cast("long"),
        }
        table.replace(
            _get_latest_records(
                landed_df.withColumns(
                    {**null_fetch_metadata, "obs_value": nan_to_null("obs_value")}
                )
            )
        )


def upsert_responses(
    responses_df: DataFrame, table: BucketedTable, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into ``table``, writing invalid responses to ``quarantine`` under the table root."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            parse_indicators(batch_df).withColumn("batch_id", lit(batch_id))
        ) as parsed_df:
            overwrite_partitions(
                filter_rejected(parsed_df),
                files.join(table.root, "quarantine"),
                ["batch_id"],
            )
            observations_df = observations(
                parsed_df, KEY_FIELDS, keep=["dataset", "fetched_at", "response_id"]
            )
            table.merge(
                _get_latest_records(observations_df.dropna(subset=KEY)),
                lambda existing_df, new_df: _get_latest_records(
                    existing_df.unionByName(new_df)
                ),
            )

    return runner.start(responses_df, upsert_batch, table.root, every)


def _get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest record for each key. Periods that are not a four-digit year go to partition 0."""
    year = when(
        col("time_period").rlike(r"\A[0-9]{4}\z"), col("time_period").try_cast("int")
    ).otherwise(0)
    return deduplicate_by_rank(df, KEY, RANKING).withColumn("year", year)
