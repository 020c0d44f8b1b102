"""Run the stages of a load in order, with retries and support for resuming an interrupted run.

Every attempt is recorded in ``<root>/runs/<run number>/``. Triggering runs is left to an external
scheduler.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from time import sleep, time

from pyspark.sql import DataFrame, SparkSession

from quayledger.storage import files

log = logging.getLogger(__name__)

RETRIES = 3
RETRY_DELAY_SECONDS = 60.0
ATTEMPT_SCHEMA = "run int, stage string, status string, started_at timestamp, seconds double, error string"

# A stage receives the run ID, which is stable across restarts.
Stage = Callable[[str], object]


def run_stages(
    spark: SparkSession,
    root: str,
    stages: Mapping[str, Stage],
    retry_delay: float = RETRY_DELAY_SECONDS,
    resume: bool = True,
) -> None:
    """Run ``stages`` in order; each starts only after the previous one has succeeded.

    If the latest run had the same stages and did not finish, it is resumed (unless ``resume`` is false) and
    its completed stages are skipped. Stages overwrite their output, so rerunning one never duplicates rows.
    """
    run = _Run.latest(spark, root)
    if not (resume and run and run.stages == list(stages) and run.pending()):
        run = _Run.start(spark, root, run.number + 1 if run else 1, list(stages))
    for name in run.pending():
        for retries_left in range(RETRIES, -1, -1):
            start_time = time()
            try:
                stages[name](run.run_id)
            except Exception as error:
                run.record(name, start_time, error)
                if not retries_left:
                    raise
                log.warning(
                    "Stage %s failed (%s); retrying in %g s", name, error, retry_delay
                )
                sleep(retry_delay)
            else:
                run.record(name, start_time, None)
                break


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per stage attempt across all runs."""
    reader = spark.read.schema(ATTEMPT_SCHEMA).options(
        recursiveFileLookup=True, pathGlobFilter="attempt-*"
    )
    return reader.json(files.join(root, "runs"))


@dataclass(frozen=True)
class _Run:
    spark: SparkSession
    folder: str
    number: int
    run_id: str
    stages: list[str]

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> _Run | None:
        for name in reversed(files.list_names(spark, files.join(root, "runs"))):
            run_dir = files.join(root, "runs", name)
            if files.exists(spark, files.join(run_dir, "plan.json")):
                return cls(
                    spark,
                    run_dir,
                    **files.read_json(spark, files.join(run_dir, "plan.json")),
                )
        return None

    @classmethod
    def start(
        cls, spark: SparkSession, root: str, number: int, stages: list[str]
    ) -> _Run:
        run_dir = files.join(root, "runs", f"{number:06d}")
        plan = {"number": number, "run_id": uuid.uuid4().hex, "stages": stages}
        files.create_json(spark, files.join(run_dir, "plan.json"), plan)
        return cls(spark, run_dir, **plan)

    def pending(self) -> list[str]:
        records = [
            files.read_json(self.spark, files.join(self.folder, name))
            for name in self._attempts()
        ]
        completed_stages = {
            record["stage"] for record in records if record["status"] == "succeeded"
        }
        return [stage for stage in self.stages if stage not in completed_stages]

    def record(self, stage: str, start_time: float, error: Exception | None) -> None:
        attempt = {
            "run": self.number,
            "stage": stage,
            "status": "succeeded" if error is None else "failed",
            "started_at": datetime.fromtimestamp(start_time, timezone.utc).isoformat(),
            "seconds": time() - start_time,
            "error": None if error is None else f"{type(error).__name__}: {error}",
        }
        path = files.join(self.folder, f"attempt-{len(self._attempts()) + 1:04d}.json")
        files.create_json(self.spark, path, attempt)
        log.info("Stage %s of run %d %s", stage, self.number, attempt["status"])

    def _attempts(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.folder)
            if name.startswith("attempt-")
        ]
