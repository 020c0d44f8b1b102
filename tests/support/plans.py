"""Helpers for inspecting executed Spark plans and stage metrics."""

from __future__ import annotations

import contextlib
import io
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    plan_lines, initial_plan_depth = [], None
    for line in explain_output.getvalue().splitlines():
        depth = len(line) - len(line.lstrip(" :"))
        if initial_plan_depth is None or depth <= initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)


@contextlib.contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield ``rows_read``, ``rows_shuffled`` and ``bytes_shuffled`` totals for the block's jobs, populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def get_job_ids() -> set[int]:
        jvm_context.listenerBus().waitUntilEmpty()
        return set(spark.sparkContext.statusTracker().getJobIdsForGroup())

    previous_job_ids = get_job_ids()
    yield metrics
    tracker = spark.sparkContext.statusTracker()
    for stage_id in {
        stage_id
        for job_id in get_job_ids() - previous_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # Stage info may be missing: Spark evicts skipped stages from the status store first.
        if tracker.getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows_read=stage.inputRecords(),
                rows_shuffled=stage.shuffleWriteRecords(),
                bytes_shuffled=stage.shuffleWriteBytes(),
            )
