"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from contextvars import Context
from functools import cache

import pytest
from pyspark.sql import SparkSession

from panelcast.plans import features
from panelcast.session import build_session
from tests.messy_inputs import make_messy_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    """Return the path to the provided dataset with 20 regions."""
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Return the path to the provided dataset with 200 regions."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset of a few regions with every kind of data quality issue in each table."""
    return write_inputs(tmp_path_factory.mktemp("messy"), **make_messy_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which every table is empty."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request: pytest.FixtureRequest) -> str:
    """Resolve the dataset fixture named by the test parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def remembered_features():
    """Memoize ``fit_features``, running it outside any scratch scope that would free its output."""
    fit = features.fit_features
    return cache(lambda inputs, settings: Context().run(fit, inputs, settings))


@pytest.fixture(scope="module")
def shared_features(remembered_features) -> Iterator[None]:
    """Patch ``fit_features`` so end-to-end jobs build their shared feature table only once."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(features, "fit_features", remembered_features)
        yield


def _get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"
