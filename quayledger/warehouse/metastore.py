"""Register a warehouse in the Spark catalog for other sessions and SQL tools that share the metastore."""

from __future__ import annotations

import re
from threading import Lock

from quayledger.storage import files
from quayledger.warehouse.raw import Warehouse
from quayledger.warehouse.staging import VIEWS

# Spark replaces a view by dropping and recreating it, so serialize catalog updates within an application.
_CATALOG_LOCK = Lock()


def register_views(warehouse: Warehouse) -> None:
    """Point the permanent views ``raw_<table>`` and ``staged_<table>`` at the current build, if it has a database.

    Each build gets its own external tables and only the views are replaced, so names stay resolvable across builds.
    """
    spark = warehouse.spark
    warehouse = warehouse.snapshot()
    database = warehouse.current().database
    if not database:
        return
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"{database!r} is not a plain database name")
    with _CATALOG_LOCK:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for name in VIEWS.keys() & warehouse.current().versions:
            source, view = _register_build(warehouse, name, database), VIEWS[name]
            raw, staged = f"{database}.raw_{name}", f"{database}.{view.name}"
            spark.sql(
                f"CREATE OR REPLACE VIEW {raw} AS SELECT {', '.join(warehouse.raw(name).columns)} FROM {source}"
            )
            spark.sql(
                f"CREATE OR REPLACE VIEW {staged} AS SELECT {', '.join(view.select_list)} FROM {raw}"
            )


def _register_build(warehouse: Warehouse, table_name: str, database: str) -> str:
    """Register a raw table's current build as an external table and return its qualified name."""
    spark = warehouse.spark
    table = warehouse.table(table_name)
    write_id = table.version(warehouse.current().versions[table_name]).write
    external_table = f"{database}.raw_{table_name}_{write_id[-12:]}"
    location = re.sub(
        r"['\\]",
        r"\\\g<0>",
        files.qualify_path(spark, files.join(table.root, "data", write_id)),
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({warehouse.raw(table_name).schema.toDDL()}) "
        f"USING parquet {partition_clause} LOCATION '{location}'"
    )
    if table.partition_by:
        spark.catalog.recoverPartitions(external_table)
    return external_table
