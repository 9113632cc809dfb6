import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session, get_local_mode_settings
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.warehouse import Warehouse
from tests.lakes import generate_edge_case_tables, write_lake


def get_sample_lake_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        **get_local_mode_settings(4),
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A time zone with DST and a half-hour offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.log.level": "ERROR",
    }
    return build_session("tallyhouse tests", settings)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_lake_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_lake_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_lake_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_lake(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def make_lake(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Lake]:
    """Return a factory that builds a lake from rows keyed by table name. Omitted tables are empty."""
    return lambda **tables: Lake(
        spark, write_lake(tmp_path_factory.mktemp("lake"), **tables)
    )


@pytest.fixture
def empty_lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark SQL settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
