import json
import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from flowsift.queries.snapshot import NOW_ENV_VAR
from flowsift.session import build_session
from flowsift.sources.tables import Warehouse
from tests import builders, odd_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "flowsift-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # A half-hour UTC offset and daylight saving time expose any use of local time.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def pinned_clock(monkeypatch):
    """Freeze the current time of the built-in queries at the end of the test snapshots."""
    monkeypatch.setenv(NOW_ENV_VAR, builders.time_at(days=14).isoformat())


@pytest.fixture(scope="session")
def sample_dir():
    """Path to a snapshot with two weeks of realistic telemetry."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Path to a small edge-case snapshot with nulls, duplicates, ties and malformed values."""
    return builders.write_snapshot(
        tmp_path_factory.mktemp("odd"), **odd_snapshot.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a snapshot whose tables are empty."""
    return builders.write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make(spark):
    return builders.DataFrameFactory(spark)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def shuffles(monkeypatch):
    """Capture the `get_shuffle_columns` output of every written DataFrame in a list."""
    shuffle_columns = []
    original_init = DataFrameWriter.__init__

    def record_shuffles(writer, df):
        shuffle_columns.extend(builders.get_shuffle_columns(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_shuffles)
    return shuffle_columns


@pytest.fixture
def rows_read(spark, tmp_path_factory):
    """Provide a function that runs a job and returns its input row count from Spark's event log."""
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )

    def count_rows_read(job):
        log_dir = tmp_path_factory.mktemp("events")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            job()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "log").read_bytes().splitlines())
        task_metrics = (
            event["Task Metrics"] for event in events if "Task Metrics" in event
        )
        return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)

    return count_rows_read


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the realistic snapshot and the edge-case snapshot."""
    return request.getfixturevalue(request.param)
