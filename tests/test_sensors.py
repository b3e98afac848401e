"""Sensor reports and evaluators on rows built by the tests."""

import datetime
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorium.operators import  sensors
from sensorium.sources.messages import read_message_files
from sensorium.streaming import jobs
from tests.conftest import messages_frame

READINGS = ("kafka_partition INT, kafka_offset BIGINT, pos INT, tenant_id STRING, thing_id INT, component_id BIGINT, "
            "dn STRING, metric STRING, value DOUBLE, ts_ms BIGINT")
DAY = 86_400_000


def _readings(spark, values, metric="level"):
    """One reading for each pair of time and value, all of one sensor."""
    return spark.createDataFrame([(0, i, 0, "1", 2, 3, "AA", metric, v, t) for i, (t, v) in enumerate(values)], READINGS)


def test_unusual_readings_need_enough_readings_and_spread(spark):
    steady = [(i, float(i % 5)) for i in range(30)]
    found = sensors.unusual_readings(_readings(spark, [*steady, (99, 500.0), (100, float("inf"))], None)).collect()
    assert [(r.ts_ms, r.median) for r in found] == [(99, 2.0)]
    assert sensors.unusual_readings(_readings(spark, [*steady[:10], (99, 500.0)])).count() == 0
    assert sensors.unusual_readings(_readings(spark, [(i, 1.0) for i in range(30)] + [(99, 500.0)])).count() == 0


def test_medians_equal_those_of_a_sorted_list(spark):
    """Made-up values: ties, negative and huge numbers, and middles between two whole numbers."""
    series = [[1.0], [1.0, 2.5], [-0.5, -0.4, 0.3, 7.0], [5.0] * 9 + [1e300, -1e300], [3.2, 3.1, 3.3, 3.9, 3.0],
              [float(i % 7) / 2 for i in range(50)], [1.9, 2.0, 2.0, 3.1], [-1e300, 1e299, 1e300]]
    rows = spark.createDataFrame([((str(i), None), v, n) for i, values in enumerate(series) for v, n in Counter(values).items()],
                                 "series STRUCT<dn: STRING, metric: STRING>, value DOUBLE, n BIGINT")
    found = {int(r.series.dn): (r.middle, r.total) for r in sensors.with_median(rows, "value", "middle").collect()}
    assert found == {i: (statistics.median(values), len(values)) for i, values in enumerate(series)}


def test_latest_point_ignores_late_messages_and_order_of_batches(spark):
    at = datetime.datetime(2026, 2, 3, tzinfo=datetime.timezone.utc)
    rows = [("1", "AA", None, ts, at, 0, i, 0, raw) for i, (ts, raw) in enumerate([(5, "open"), (9, " 1.005 "), (3, "7")])]
    points = spark.createDataFrame(rows, "tenant_id STRING, dn STRING, metric STRING, ts_ms BIGINT, arrival_time TIMESTAMP, "
                                         "kafka_partition INT, kafka_offset BIGINT, pos INT, raw_value STRING")
    parts = sensors.latest_points(points.where("ts_ms < 9")).unionByName(sensors.latest_points(points.where("ts_ms = 9")))
    (row,) = sensors.latest_readings(parts).collect()
    assert (row.ts_ms, row.raw_value, row.value) == (9, " 1.005 ", 1.01)


def test_a_missing_device_number_is_asked_for_once(spark, work_dir):
    """Two batches and a restart; the messages and answers are made up for the test."""
    envelope = '{"tid": "1", "dsn": "A", "ts": 5, "data": [{"k": "a", "v": "1"}, {"k": "b", "v": "2"}, {"k": "c", "v": "3"}]}'
    dn = "AAAAAQAAAAIAAAAAAAAAAw=="
    registry = spark.createDataFrame([("1", "A", "a", dn)], "tenant_id STRING, dsn STRING, metric STRING, dn STRING")
    asked = []

    def resolve(missing):
        asked.extend(r.metric for r in missing.collect())
        found = F.col("metric") == "b"
        return missing.withColumns({"dn": F.when(found, dn).otherwise("0"), "found": found})

    for _ in range(2):
        record = messages_frame(spark, [envelope]).withColumnRenamed("key", "msg_key")
        record.write.mode("append").parquet(f"{work_dir}/topic")
        points = jobs.plain_points_job(read_message_files(spark, f"{work_dir}/topic", 1), registry, resolve, f"{work_dir}/job")
    assert sorted(asked) == ["b", "c"]
    assert sorted((r.metric, r.source) for r in points.collect()) == [("a", "registry")] * 2 + [("b", "lookup")] * 2
    assert jobs.found_answers(spark, f"{work_dir}/job").count() == 1
    assert {r.reason for r in spark.read.parquet(f"{work_dir}/job/rejects").collect()} == {"unresolved"}
