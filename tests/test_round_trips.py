"""Jobs without reference SQL checked by exact round trips."""

import json
import os

import pytest
from pyspark.sql import functions as F

from sensorium.plans import alarms, dn_points, streams


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "odd")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_read_messages_is_the_stored_topic(spark, base):
    got = streams.read_messages(spark, base, segments=3, max_files_per_trigger=1, min_partitions=4)
    stored = spark.read.parquet(f"{base}/dn_messages.parquet").select(
        "kafka_partition", "kafka_offset", F.col("msg_key").alias("key"), "value",
        F.col("arrival_time").cast("timestamp"))
    assert got.columns == ["kafka_partition", "kafka_offset", "key", "value", "arrival_time"]
    assert _rows(got) == _rows(stored)


def test_stream_transform_equals_batch_points(spark, base):
    got = streams.run_stream_transform(spark, base).drop("arrival_time")
    assert _rows(got) == _rows(dn_points.flatten_dn_points(spark, base))


def test_alarm_messages_round_trip(spark, base, work_dir):
    first = streams.write_alarms(spark, base, key="alarm", work_dir=work_dir).count()
    messages = streams.write_alarms(spark, base, key="alarm", work_dir=work_dir)  # resumes: nothing is new
    assert messages.count() == first > 0
    detected = alarms.detect_alarms(spark, base)
    assert messages.filter(F.col("key") != "alarm").count() == 0
    parsed = sorted((tuple(json.loads(r.value)[f] for f in
                           ["rule_id", "tenant_id", "thing_id", "component_id", "dn", "metric", "value", "ts_ms"])
                     for r in messages.collect()), key=repr)
    fields = ["rule_id", "tenant_id", "thing_id", "component_id", "dn", "metric", "value", "ts_ms"]
    expected = sorted((tuple((None if f == "value" and r[f] is not None and abs(r[f]) == float("inf") else r[f])
                            for f in fields) for r in detected.collect()), key=repr)
    assert parsed == expected
