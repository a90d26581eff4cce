import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from holdshelf.session import build_session
from tests.support.awkward import build_edge_case_library
from tests.support.library import Library
from tests.support.processes import group_tests_by_module, run_in_processes


def pytest_runtestloop(session: pytest.Session) -> bool | None:
    """Run test modules in parallel processes, unless TEST_PROCESSES is 1."""
    max_processes = int(os.environ.get("TEST_PROCESSES", min(os.cpu_count() // 2, 4)))
    num_processes = min(max_processes, len(group_tests_by_module(session)))
    if num_processes < 2 or session.testsfailed or session.config.option.collectonly:
        return None
    session.config._tmp_path_factory.getbasetemp()
    run_in_processes(session, num_processes)
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with DST, which must not affect any result."""
    folder = tmp_path_factory.mktemp("spark")
    java_options = [
        "-Duser.timezone=America/New_York",
        f"-Dderby.system.home={folder}",
        # Thousands of tiny queries run faster without the optimizing JIT compiler.
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
        "-XX:+UseParallelGC",
    ]
    session = build_session(
        "local[*]",
        {
            "spark.buffer.pageSize": "2m",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.driver.extraJavaOptions": " ".join(java_options),
            "spark.driver.memory": "4g",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.log.level": "ERROR",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return a folder of source tables with about 30,000 holds."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a folder of small source tables with many nulls, duplicates and edge cases."""
    return build_edge_case_library(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a folder of empty source tables."""
    return Library().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def source(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def library() -> Library:
    """Return an empty library for the test to populate."""
    return Library()


@pytest.fixture
def written(library, tmp_path_factory) -> Callable[[], str]:
    """Return a function that writes the test library's current contents to a new folder."""
    return lambda: library.write(tmp_path_factory.mktemp("library"))


@pytest.fixture
def run(spark, written) -> Callable[..., DataFrame]:
    """Return a function that runs a report or job on the test library's current contents."""
    return lambda query, *args, **kwargs: query(spark, written(), *args, **kwargs)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
