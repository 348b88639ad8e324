import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clickloom.operators import joins
from clickloom.workspace import scratch_scope
from tests.awkward_shop import generate_edge_case_tables
from tests.support import settings, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a non-UTC time zone with a DST transition in the test data."""
    base_dir = tmp_path_factory.mktemp("spark")
    options = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The remaining options only reduce the overhead of running many small jobs.
        "spark.driver.extraJavaOptions": (
            f"-XX:ReservedCodeCacheSize=512m -Dderby.stream.error.file={base_dir}/derby.log"
        ),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    session = SparkSession.builder.master("local[*]").config(map=options).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    yield session
    session.stop()


def _sample_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a realistic dataset of about 40,000 actions and 20,000 ad clicks."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Return the path to a 10x larger sample, for behaviour that only appears at scale."""
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small dataset with many ties, duplicates, boundary cases and malformed rows."""
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(params=["awkward", "sample"])
def source(request) -> str:
    """Parametrize a test over the edge-case and sample datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def salting(spark, monkeypatch):
    """Force salted joins on small tables: disable auto-broadcast and treat most keys as hot."""
    monkeypatch.setattr(joins, "HOT_ROWS", 3)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(autouse=True)
def release_scratch_tables():
    with scratch_scope():
        yield
