import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("encore-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def lines_df(spark, values, file_name="landing/plays/dt=2026-09-01/plays-w000-00000.csv", landed_at="2026-09-02 01:00:00"):
    """Play lines as the landed table holds them, numbered from 1."""
    rows = [(file_name, i + 1, v, landed_at) for i, v in enumerate(values)]
    schema = "file_name STRING, line_no BIGINT, value STRING, landed_at STRING"
    return spark.createDataFrame(rows, schema).withColumn("landed_at", F.to_timestamp("landed_at"))
