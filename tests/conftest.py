from __future__ import annotations

import os
from pathlib import Path

import pytest

from quayledger.session import build_session
from quayledger.warehouse.raw import LandedTables, Warehouse
from tests.support.rough_data import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.driver.memory": "6g",
        "spark.sql.maxMetadataStringLength": "5000",
    }
    session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def rough_dir(sample_dir, tmp_path_factory) -> str:
    """A copy of the sample tables with more frequent and more severe data quality issues."""
    return write_dirty_copy(sample_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def warehouse(spark, sample_dir, tmp_path_factory) -> Warehouse:
    """A warehouse with raw tables built from the sample data."""
    sample_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    sample_warehouse.build(LandedTables(spark, sample_dir), "first")
    return sample_warehouse


@pytest.fixture
def cluster(spark, monkeypatch):
    """The session as it looks on a cluster where only ``spark.checkpoint.dir`` was set."""
    get = type(spark.conf).get
    defaults = {"spark.sql.warehouse.dir": f"file:{Path.cwd()}/spark-warehouse"}
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda conf, key, *args: defaults.get(key) or get(conf, key, *args),
    )
    return spark


@pytest.fixture
def settings(spark):
    """Override session settings for one test and restore them on teardown."""
    original_values = {}

    def apply_overrides(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
