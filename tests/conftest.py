import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tierlake.session import build_session
from tierlake.tables.lake import Lake

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def shared_session(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Tests run many code paths only a few times, which suits the C1 JIT and parallel GC.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xms2g "
            "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
        ),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("tierlake_tests", "OFF", conf)
    yield session
    session.stop()


@pytest.fixture
def spark(shared_session: SparkSession) -> SparkSession:
    """Return the session in a time zone with a fractional UTC offset to expose time zone bugs."""
    shared_session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return shared_session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def source_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "data"), str(tmp_path / "checkpoints"))
