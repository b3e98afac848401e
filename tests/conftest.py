import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from sensorium.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("sensorium-tests")
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "4"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sensorium-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture()
def work_dir():
    return tempfile.mkdtemp(prefix="sensorium-test-")


def messages_frame(spark, values, start_us=1_770_000_000_000_000, step_us=1_000_000, partition=0):
    """Message rows built by a test: one per JSON text, one second apart."""
    import datetime
    base = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    rows = [(partition, i, None, v, base + datetime.timedelta(microseconds=start_us + i * step_us))
            for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "kafka_partition INT, kafka_offset BIGINT, key STRING, value STRING, arrival_time TIMESTAMP")
