import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimtrail.session import build_session
from tests.odd_data import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("claimtrail-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def odd_dir(odd, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd)


@pytest.fixture
def make_sources(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the given source tables to a new directory, leaving all other tables empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("sources"), **tables)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "job output")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so small data stays spread across all shuffle partitions, as large data would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
