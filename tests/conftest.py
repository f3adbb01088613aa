import os
from pathlib import Path

import pytest

from sprintgauge import build_session
from tests.builders import write_tables
from tests.messy import make_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "3g",
        # Clusters often run without a UTF-8 locale, so no result may depend on the default charset.
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII -XX:+UseParallelGC -Xmn400m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables at scale factors 0.001, 0.01 and 0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **make_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Return a function that writes the given rows to a new source directory, leaving other tables empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
