from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rowtide import Location
from tests.support.awkward_shop import EdgeCaseShopGenerator
from tests.support.spark import (
    LARGE_DATA_SETTINGS,
    NON_UTC_SETTINGS,
    configured,
    sample_data_dir,
    start_session,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def sample_shop() -> Path:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(spark, tmp_path_factory) -> Path:
    return EdgeCaseShopGenerator().write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory) -> Path:
    return EdgeCaseShopGenerator(size=0).write(
        tmp_path_factory.mktemp("empty"), files=1
    )


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with configured(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def far_from_utc(spark) -> Iterator[None]:
    with configured(spark, NON_UTC_SETTINGS):
        yield
