"""Shared fixtures: a local Spark session and test data folders."""

import json
import os

import pytest

from storetide.session import build_session, default_settings
from tests.builders import write_data_folder
from tests.odd_tables import generate_edge_case_tables
from tests.support import wait_for_event_log_offset

_PLAN_EVENTS = (
    "SQLExecutionStart",
    "SQLAdaptiveExecutionUpdate",
    "SQLAdaptiveSQLMetricUpdates",
)


@pytest.fixture(scope="session")
def event_dir(tmp_path_factory):
    """Return the Spark event log directory, used by tests that check for task skew."""
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory, event_dir):
    session = build_session(
        "storetide-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(event_dir),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(
                f"SparkListener{name}" for name in _PLAN_EVENTS
            ),
            # Results are defined in UTC; a zone with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def unmerged_partitions(spark):
    """Disable AQE partition coalescing so that small inputs are distributed like large ones."""
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def metrics_of(spark, event_dir):
    """Return a function that runs an action and returns its per-task metrics."""
    (event_log,) = event_dir.glob("local-*")

    def collect_task_metrics(action):
        start_offset = wait_for_event_log_offset(spark, event_log)
        action()
        with event_log.open("rb") as events:
            events.seek(start_offset)
            lines = events.read(
                wait_for_event_log_offset(spark, event_log) - start_offset
            ).splitlines()
        task_end_events = [
            json.loads(line)
            for line in lines
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        ]
        return [
            event["Task Metrics"]
            for event in task_end_events
            if "Task Metrics" in event
        ]

    return collect_task_metrics


@pytest.fixture
def wide(spark):
    """Return a session that distributes even small tables across many shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_rows():
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory, odd_rows):
    return write_data_folder(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))
