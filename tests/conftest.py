from __future__ import annotations

import os
from contextlib import suppress
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from staytrace.session import build_session
from tests.builders import write_archive
from tests.messy import write_crowded_archive, write_messy_archive


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g",
        "spark.buffer.pageSize": "2m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with a DST transition on 2024-03-10 exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_messy_archive(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def crowded(tmp_path_factory) -> str:
    return write_crowded_archive(tmp_path_factory.mktemp("crowded"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def shuffled_rows(spark):
    """Return a function that runs an action and counts the shuffle records written by its stages."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        return jvm_context.dagScheduler().nextStageId()

    def count_shuffle_records(action):
        first_stage_id = get_next_stage_id()
        action()
        jvm_context.listenerBus().waitUntilEmpty()
        total = 0
        for stage_id in range(first_stage_id, get_next_stage_id()):
            # Skipped stages may already have been evicted from the status store.
            with suppress(Py4JJavaError):
                total += (
                    jvm_context.statusStore()
                    .lastStageAttempt(stage_id)
                    .shuffleWriteRecords()
                )
        return total

    return count_shuffle_records
