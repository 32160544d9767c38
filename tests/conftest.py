import os
from contextlib import chdir
from pathlib import Path

import pytest

from hitlake.session import build_session, using_settings
from hitlake.sources.stores import FileSystems
from tests.support.awkward import write_edge_case_dataset
from tests.support.reads import LoggingFileSystems, ReadLog


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault("SPARK_LOCAL_IP", "127.0.0.1")
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # This zone has a DST transition within the test data's date range, which must not affect any result.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Start workers outside the repository so that, as on a cluster, they cannot import the library.
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        return build_session("hitlake-tests", "local[*]", settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample datasets, such as sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return the path to a small edge-case dataset with nulls, ties, adversarial text and skew toward one client."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_scale_plans(spark, monkeypatch):
    """Force large-scale plans on small inputs: no broadcast joins or partition coalescing, and a low skew threshold."""
    monkeypatch.setattr("hitlake.operators.joins.MIN_SHARD_ROWS", 5)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with using_settings(spark, settings):
        yield


@pytest.fixture
def reads(tmp_path, monkeypatch) -> ReadLog:
    """Log every source file read that tasks make outside Spark's built-in readers."""

    def make_logging_file_systems(*args, **kwargs) -> LoggingFileSystems:
        return LoggingFileSystems(FileSystems(*args, **kwargs), read_log.path)

    read_log = ReadLog(tmp_path / "reads.txt")
    monkeypatch.setattr("hitlake.sources.files.FileSystems", make_logging_file_systems)
    return read_log
