from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from flatlake.models import month_equations
from flatlake.operators import neighbours, skew
from flatlake.session import create_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[4, 2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
    }
    session = create_session(4, spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample input tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small input tables that include invalid values in every column."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of input tables that are all empty except for the town rules."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def large_data_paths(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the size thresholds so that small inputs exercise the hot-key and large-lookup code paths."""
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 3)
    monkeypatch.setattr(skew, "SMALL_GROUP_ROWS", 20)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(neighbours, "BROADCAST_SITES", 10)
    monkeypatch.setattr(month_equations, "LOCAL_CELLS", 0)
