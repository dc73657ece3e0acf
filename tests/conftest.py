import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.helpers import table_dir
from viewtally.session import ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="viewtally-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("viewtally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return table_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return table_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return table_dir("odd")
