import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from stowline.jobs.train import TrainResult, train
from stowline.model.forest import ForestSettings
from stowline.session import build_session
from stowline.sources.tables import Tables
from tests import by_hand
from tests.odd_tables import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        # Reduce per-stage overhead, which dominates because the tests run thousands of tiny stages.
        "spark.sql.ui.explainMode": "simple",
        "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    os.environ.setdefault("SPARK_SUBMIT_OPTS", "-XX:+UseParallelGC")
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides the session config for the duration of one test."""
    original_conf = spark.conf.getAll

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            spark.conf.set(name, value)

    yield set_conf
    for name, value in spark.conf.getAll.items():
        if name not in original_conf:
            spark.conf.unset(name)
        elif value != original_conf[name]:
            spark.conf.set(name, original_conf[name])


def sample_data_dir(size: str) -> str:
    if not (base_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the tables {size}",
            pytrace=False,
        )
    return os.path.join(base_dir, size)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd(spark: SparkSession, odd_dir: str) -> Tables:
    return Tables.parquet(spark, odd_dir)


@pytest.fixture(scope="session")
def small_forest() -> ForestSettings:
    """Return small random forest settings for tests that do not depend on model accuracy."""
    return ForestSettings(trees=10, max_depth=4)


@pytest.fixture(scope="session")
def trained(
    odd: Tables, small_forest: ForestSettings, tmp_path_factory: pytest.TempPathFactory
) -> tuple[TrainResult, str]:
    """Train a model on the edge-case tables and return the result and the model directory."""
    model_dir = str(tmp_path_factory.mktemp("model"))
    return train(odd, model_dir, small_forest), model_dir


@pytest.fixture(scope="session")
def odd_scores(
    odd_dir: str, trained: tuple[TrainResult, str]
) -> dict[tuple[int, int], float]:
    return by_hand.expected_scores(odd_dir, trained[0].model)
