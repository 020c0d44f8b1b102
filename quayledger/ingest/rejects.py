"""Write the records rejected by ingest jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayledger.operators.lineage import materialize
from quayledger.storage import files
from quayledger.storage.parquet import read_back, write_dataset


def write_rejects(
    rejects: DataFrame, landing_dir: str, name: str, scope: DataFrame | None = None
) -> None:
    """Overwrite ``<landing_dir>/rejects/<name>``, or only its records matching ``scope`` if given.

    Each task produces only a few rejects, so the output is rebalanced to avoid many small files.
    """
    path = files.join(landing_dir, "rejects", name)
    if scope is not None and files.exists(rejects.sparkSession, path):
        out_of_scope_rejects = read_back(rejects, path).join(
            scope, scope.columns, "left_anti"
        )
        rejects = materialize(rejects.unionByName(out_of_scope_rejects))
    write_dataset(rejects.hint("rebalance"), path)
