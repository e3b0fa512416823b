import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[4]")
        .appName("abode-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="abode-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(data_root(), "odd")
