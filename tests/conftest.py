import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="surfrank-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("surfrank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="surfrank-run-", dir="/tmp")


@pytest.fixture(scope="session")
def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "value string")


def adjacency(spark, spec):
    """Adjacency rows from a compact spec like ``["A>B,C", "B>C"]``."""
    return lines_df(spark, [s.replace(">", "\t", 1) for s in spec])
