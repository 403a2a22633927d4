"""Shared fixtures for the Spark session and test data."""

import os

import pytest
from pyspark import TaskContext

from settlebook.operators import joins
from settlebook.session import build_session, session_settings
from tests.support.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-scale code paths on small data: no broadcasts, hot-key handling, many blocks."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 3)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def dying_workers(spark, monkeypatch, tmp_path_factory):
    """Crash the Python worker at the end of the first attempt of every `mapInArrow` task."""
    crash_marker_dir = tmp_path_factory.mktemp("deaths")
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def crashing_map_in_arrow(df, func, schema):
        def run_then_crash(batches):
            yield from func(batches)
            task = TaskContext.get()
            if task.attemptNumber() == 0:
                (crash_marker_dir / str(task.taskAttemptId())).touch()
                os._exit(1)

        return original_map_in_arrow(df, run_then_crash, schema)

    monkeypatch.setattr(df_class, "mapInArrow", crashing_map_in_arrow)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield
    assert any(crash_marker_dir.iterdir())


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a folder of edge-case tables with ties, duplicates, nulls and malformed lines."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
