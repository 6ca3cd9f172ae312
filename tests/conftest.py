import json
import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from ratingflow.filesystem import Location
from ratingflow.plans.collaborative_sql import BASELINE_ERRORS
from ratingflow.scaling.joins import ROWS_PER_SALT_SETTING
from ratingflow.session import build_session
from tests.comparing import fetch_sql_rows
from tests.samples import generate_skewed_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session with whole-stage codegen disabled, since its overhead outweighs the gain on small tables."""
    spark_config = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.wholeStage": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("ratingflow tests", "local[*]", spark_config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def at_scale(spark):
    """Create a session with small-data optimizations disabled, to exercise all salted and sliced query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(ROWS_PER_SALT_SETTING, "1")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def skewed_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("skewed"), **generate_skewed_tables())


@pytest.fixture(scope="session")
def baseline_rmse(small_data) -> float:
    """Return the validation RMSE of always predicting the training mean."""
    return next(
        row[2]
        for row in fetch_sql_rows(BASELINE_ERRORS, small_data)
        if row[0] == "global_mean"
    )


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that simulates a crash just before the ``n``-th subsequent commit becomes visible."""

    def inject_failure(n: int = 1) -> None:
        original_create_text = Location.create_text
        call_counter = count(1)

        def failing_create_text(location: Location, text: str) -> None:
            if next(call_counter) == n:
                raise InterruptedError("stopped for the test")
            original_create_text(location, text)

        monkeypatch.setattr(Location, "create_text", failing_create_text)

    return inject_failure


@pytest.fixture
def task_metrics(spark, tmp_path_factory):
    """Return a context manager that yields a list, populated on exit with task metrics from Spark's event log."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    spark_config = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    @contextmanager
    def capture_metrics():
        log_dir = tmp_path_factory.mktemp("events")
        metrics = []
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks",
            spark_context.applicationAttemptId(),
            jvm.java.net.URI(log_dir.as_uri()),
            spark_config,
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            yield metrics
            spark_context.listenerBus().waitUntilEmpty()
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
        with (log_dir / "tasks").open() as event_log:
            metrics += [
                event["Task Metrics"]
                for event in map(json.loads, event_log)
                if "Task Metrics" in event
            ]

    return capture_metrics
