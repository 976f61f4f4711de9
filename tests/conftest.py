"""Shared pytest fixtures for the Spark session and test data."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallystream.session import build_session
from tallystream.sources.lakehouse import Lakehouse
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session with a DST time zone and more shuffle partitions than the data needs.

    Results must not depend on either setting, and small inputs must still be split into several
    blocks. Failed tasks are retried, as on a cluster.
    """
    session = build_session(
        {
            "spark.master": "local[8, 2]",
            "spark.driver.memory": "6g",
            # The tests run many small jobs, for which the optimizing JIT compiler never pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return data directories by name: two typical datasets, one of edge cases and an empty one."""
    data_root = os.environ["TEST_DATA_DIR"]
    return {
        "ordinary": f"{data_root}/sf0.01",
        "large": f"{data_root}/sf0.1",
        "awkward": samples.write_data_dir(
            tmp_path_factory.mktemp("awkward"), samples.generate_edge_case_tables()
        ),
        "empty": samples.write_data_dir(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    """Return a new, empty lakehouse."""
    return Lakehouse(spark, str(tmp_path / "lake"))
