"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from nightload.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").appName("nightload-tests")
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": "8"}.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    conf = session.sparkContext.getConf()
    if not conf.get("spark.checkpoint.dir", None):
        # Only where the cluster names no shared folder (as on a laptop).
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="nightload-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's outputs and stream checkpoints."""
    return tempfile.mkdtemp(prefix="nightload-test-")
