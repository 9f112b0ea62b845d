"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tardywing.schemas import INPUT_SCHEMAS
from tardywing.session import get_session
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.simulated import simulate_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        # Use four cores and retry a failed task once to mimic a cluster.
        "spark.master": "local[4,2]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A half-hour UTC offset and daylight saving time expose any time zone dependence.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Skip checksum files, which would double the many small file writes in the tests.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "4g",
    }
    session = get_session("tardywing tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def simulated_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of synthetic tables large enough for the models and sampling statistics."""
    return write_tables(tmp_path_factory.mktemp("simulated"), **simulate_tables())


@pytest.fixture(scope="session")
def awkward_tables(data_root: Path) -> dict[str, list[dict]]:
    """Return the rows of the smallest sample tables with the edge-case rows appended."""
    return {
        name: pq.read_table(data_root / "sf0.001" / f"{name}.parquet").to_pylist()
        + EDGE_CASE_ROWS.get(name, [])
        for name in INPUT_SCHEMAS
    }


@pytest.fixture(scope="session")
def awkward_dir(
    awkward_tables: dict[str, list[dict]], tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)
