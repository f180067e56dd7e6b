"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from lapsewatch.session import start_session
from lapsewatch.sources.warehouse import Warehouse
from tests import awkward_rows
from tests.skewed_rows import write_skewed_tables
from tests.support import CallRecorder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[4, 2]",
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
    }
    session = start_session("lapsewatch tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_rows.TABLES)


@pytest.fixture(scope="session")
def skewed_dir(sample_dir, tmp_path_factory) -> str:
    return write_skewed_tables(sample_dir, tmp_path_factory.mktemp("skewed"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward_rows.TABLES, [])
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def calls(tmp_path) -> CallRecorder:
    return CallRecorder(tmp_path / "calls.jsonl")
