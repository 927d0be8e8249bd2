import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from feedlake.session import configure


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="feedlake-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("feedlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", shared)
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")
