"""Shared fixtures: one local Spark session and the test-data folder.

The folder holding the sample scales comes from TEST_DATA_DIR (no default).
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from touchline.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d.rstrip("/")


@pytest.fixture(scope="session")
def scratch():
    d = tempfile.mkdtemp(prefix="touchline-tests-")
    yield d
    shutil.rmtree(d, ignore_errors=True)


@pytest.fixture(scope="session")
def spark(scratch):
    s = build_session(
        "local[4]",
        app_name="touchline-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "4g",
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture
def tmp_folder(scratch):
    return tempfile.mkdtemp(dir=scratch)
