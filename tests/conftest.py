"""Shared fixtures for Spark sessions, sample datasets and synthetic tables."""

from __future__ import annotations

import os

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.rows import append_parquet_file
from tierscope.operators.joins import BROADCAST_ROWS_SETTING, ROWS_PER_TASK_SETTING
from tierscope.session import build_session
from tierscope.sources.schemas import TABLE_SCHEMAS

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.local.dir": str(tmp_path_factory.mktemp("shuffle")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone. This one has an unusual offset and starts DST in September.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session that forces large-scale code paths on small inputs: no broadcasts, many tasks, hot-key splitting."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, 20)
    session.conf.set(BROADCAST_ROWS_SETTING, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def _get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLE_SCHEMAS:
        append_parquet_file(data_dir, table, [])
    return str(data_dir)
