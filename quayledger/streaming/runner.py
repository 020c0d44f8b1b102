"""Helpers for starting streaming queries and upserting their results into tables.

No job sets a watermark: responses can arrive days late and figures are revised years later, and none may be
dropped. On restart Spark replays the uncommitted micro-batch, so every sink here is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayledger.storage import files
from quayledger.storage.versioned import VersionedTable


def start(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``<output_dir>/checkpoint``.

    If ``every`` is a trigger interval such as '5 minutes', the query keeps running. Otherwise it processes
    the available files and stops.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", files.join(output_dir, "checkpoint")
    ).start()


def last_finished_batch(spark: SparkSession, output_dir: str) -> int:
    """Return the ID of the latest committed micro-batch, which will not be replayed, or -1 if there is none."""
    return max(
        map(
            int,
            files.list_names(spark, files.join(output_dir, "checkpoint", "commits")),
        ),
        default=-1,
    )


def upsert_aggregate(
    aggregated_df: DataFrame,
    table: VersionedTable,
    keys: Sequence[str],
    every: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``table``. Each micro-batch contains the new totals for the changed keys."""
    return start(
        aggregated_df,
        lambda batch_df, _batch_id: table.upsert(batch_df, keys),
        table.root,
        every,
        "update",
    )
