import os
import tempfile
import uuid

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession


def _checkpoint_dir():
    """A fresh subfolder of the configured shared checkpoint folder, or a temporary one when unset."""
    configured = SparkConf().get("spark.checkpoint.dir", None)
    if configured:
        return f"{configured.rstrip('/')}/test-{uuid.uuid4().hex[:8]}"
    return tempfile.mkdtemp(prefix="funnelkit-test-")


@pytest.fixture(scope="session")
def spark():
    checkpoint = _checkpoint_dir()
    session = (
        SparkSession.builder.master("local[*]")
        .appName("funnelkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoint)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="funnelkit-scratch-")
