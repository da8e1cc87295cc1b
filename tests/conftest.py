from __future__ import annotations

import json
import os
from pathlib import Path

import pytest
from hypothesis import settings

from plumewatch.session import build_session
from plumewatch.sizing import SLICE_ROWS_SETTING
from tests.awkward_tables import make_arrow_table, generate_edge_case_rows, write_tables

pytest.register_assert_rewrite("tests.compare")

# Keep max_examples low: each example covers a whole batch of rows and triggers a Spark job.
settings.register_profile(
    "spark", max_examples=6, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    """Create a session with a time zone far from UTC to expose time-zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema (or table name) and rows."""
    return lambda schema, rows: spark.createDataFrame(make_arrow_table(schema, rows))


@pytest.fixture(scope="session")
def sample_tables():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_tables():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def rows_read(spark, tmp_path_factory):
    """Return a function that runs an action and counts its input records from the event log."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")

    def count_input_records(action):
        log_dir = tmp_path_factory.mktemp("events")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "log").read_text().splitlines())
        task_metrics = (
            event["Task Metrics"] for event in events if "Task Metrics" in event
        )
        return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)

    return count_input_records


@pytest.fixture
def small_slices(configure):
    """Lower the slice size so that small tables exercise the code paths for skewed keys."""
    configure(SLICE_ROWS_SETTING, 40)
