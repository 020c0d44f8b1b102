"""Tests that compare every query with an independently defined expected result."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from quayledger.operators.lookup import BROADCAST_SETTING
from tests.support.compare import Rows, collect_rows
from tests.support.expected import QUERIES
from tests.support.tables import append_to_tables

# The corrupted tables are also read in a session with a non-default time zone and ANSI mode. Broadcast thresholds
# are disabled so that joins use the same strategy as they would on a large cluster.
NON_DEFAULT_SPARK_CONF = {
    BROADCAST_SETTING: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.ansi.enabled": False,
    "spark.sql.shuffle.partitions": 3,
}
EMPTY_INPUT_ROW_COUNTS = {
    "monthly_fetch_coverage": 2 * 3 * 72,
    "raw_column_profile": 138,
    "commodity_name_search": 3,
}


@pytest.fixture(scope="module")
def folders(sample_dir, rough_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = append_to_tables(tmp_path_factory.mktemp("empty"))
    return {
        "sample": sample_dir,
        "corrupted": rough_dir,
        "unusual": rough_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently in separate Spark sessions, since a serial run leaves most cores idle."""

    def run_query(tables: str, name: str) -> Rows:
        session = spark.newSession()
        for key, value in NON_DEFAULT_SPARK_CONF.items() if tables == "unusual" else []:
            session.conf.set(key, value)
        retry_kwargs = (
            {"retry_delay": 0}
            if QUERIES[name].__module__.endswith("plans.queries")
            else {}
        )
        return collect_rows(QUERIES[name](session, folders[tables], **retry_kwargs))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_expected_row_count(results, tables, name):
    assert len(results[tables, name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
