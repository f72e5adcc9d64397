import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from gaugebook import build_session, limits, workspace
from tests import awkward
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a small archive with realistic data quality issues."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create an empty archive in both the table and raw delivery layouts."""
    archive_dir = tmp_path_factory.mktemp("empty")
    (archive_dir / "daily").mkdir()
    return write_tables(archive_dir)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def low_limits(configure) -> None:
    """Force large-scale query plans on small inputs: no broadcasts, key splitting, tiling and many blocks."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            limits.BROADCAST_BYTES.key: 0,
            limits.GROUP_ROWS.key: 20,
            limits.TILE_ROWS.key: 8,
            limits.BLOCK_LINKS.key: 150,
            limits.DENSE_CELL_LOCATIONS.key: 2,
            limits.NARROW_RANGE_VALUES.key: 100,
            limits.GZIP_BYTES.key: 0,
            limits.YEAR_BYTES.key: 50,
            limits.BUCKET_ROWS.key: 2000,
            limits.BROADCAST_TILINGS.key: 3,
        }
    )


@pytest.fixture(params=["default_limits", "low_limits"])
def any_limits(request) -> None:
    if request.param == "low_limits":
        request.getfixturevalue("low_limits")


@pytest.fixture
def losing_executors(spark, monkeypatch) -> Callable[[], None]:
    """Simulate executor loss: drop all shuffle output and cached blocks before each materialization and when called."""
    jsc = spark.sparkContext._jsc
    original_shared_folder = workspace.shared_folder

    def simulate_executor_loss() -> None:
        jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
            jsc.sc().env().executorId()
        )
        for cached_rdd in jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)

    def shared_folder_with_executor_loss(session) -> str:
        simulate_executor_loss()
        return original_shared_folder(session)

    monkeypatch.setattr(workspace, "shared_folder", shared_folder_with_executor_loss)
    return simulate_executor_loss
