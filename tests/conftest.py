import os
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest

from matchflow.session import build_session, session_setting
from matchflow.sources.tables import Table
from matchflow.sources.warehouse import Warehouse
from tests.builders import write_tables
from tests.oddities import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            # Thousands of tiny jobs run faster with small memory pages and C1-only JIT compilation.
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a time zone with daylight saving to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "the warehouse"))


@pytest.fixture
def narrow_warehouse(warehouse) -> Warehouse:
    """Return a warehouse with ten IDs per partition."""
    return replace(warehouse, ids_per_partition=10)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that every lookup uses the large-table code path."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a context manager that fails a job just before it publishes a change to the named table."""

    @contextmanager
    def inject_failure(table_name: str):
        original_publish = Table._publish

        def publish_or_fail(table, version):
            if table.path.endswith(table_name):
                raise RuntimeError("stopped for the test")
            original_publish(table, version)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Table, "_publish", publish_or_fail)
            yield

    return inject_failure
