"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from starload.session import build_session

# Collected timestamps are compared in UTC, the session time zone.
os.environ["TZ"] = "UTC"
time.tzset()

@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="starload-tests-")
    session = build_session(
        "local[8]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.sql.warehouse.dir": os.path.join(work, "catalog"),
            "starload.local.work.root": work,
        },
    )
    session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
