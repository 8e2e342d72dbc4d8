"""Shared fixtures: a local Spark session and folders for what a test writes."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from martkit.session import run_database


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]").appName("martkit-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="martkit-tests-"))
    yield session


@pytest.fixture
def database(spark):
    """A new database for one test's stored tables."""
    return run_database(spark, "test")


@pytest.fixture
def scratch():
    """A new folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
