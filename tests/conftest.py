"""Shared Spark session and data directory fixtures."""

import os
from itertools import count
from pathlib import Path

import pytest

from bestiary.session import get_local_session
from tests.support.clean import CLEAN_SOURCES
from tests.support.dirty import generate_dirty_sources
from tests.support.tables import write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
    }
    session = get_local_session(min(8, os.cpu_count()), spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """Return a session that plans as if all tables were large, with a fractional UTC offset."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("dirty"), generate_dirty_sources(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def raw(tmp_path):
    """Return a factory that writes the clean sources to a new directory, with file overrides."""
    counter = count()
    return lambda **overrides: write_sources(
        tmp_path / f"raw-{next(counter)}", CLEAN_SOURCES | overrides
    )


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "the catalogue")
