import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="quillstone-test-")
    session = (SparkSession.builder.master("local[8]")
               .appName("quillstone-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", ckpt)
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def sql_settings(spark):
    """Changes ``spark.sql`` settings for one test."""
    before = {}

    def change(settings):
        for name, value in settings.items():
            before.setdefault(name, spark.conf.get(f"spark.sql.{name}", None))
            spark.conf.set(f"spark.sql.{name}", str(value).lower())

    yield change
    for name, value in before.items():
        if value is None:
            spark.conf.unset(f"spark.sql.{name}")
        else:
            spark.conf.set(f"spark.sql.{name}", value)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
