"""The alarm feed through redeliveries, broker failures and restarts, with made-up messages and rules."""

import datetime
import json

import pytest

from sensorium import live
from sensorium.streaming import feed

DN = "00000001000000100000000000036ACE"  # component 223950
RULES = [(1, 223950, "flow", "gt", 10.0), (2, 223950, "flow", "gt", 20.0), (3, 223950, "flow", "gt", 30.0)]
ENTRIES = [("event_1", json.dumps({"component": 223950, "metric": "flow", "expr": "value gt 10", "level": "warning"})),
           ("event_2", json.dumps({"level": 7})), ("other", None)]


def _deliver(spark, folder, offsets_and_values):
    at = datetime.datetime(2026, 2, 3, tzinfo=datetime.timezone.utc)
    rows = [(i, 0, None, json.dumps({"tid": 1, "data": [{"k": "flow", "v": str(v), "ts": 1_770_000_000_000, "dn": DN}]}), at)
            for i, v in offsets_and_values]
    (spark.createDataFrame(rows, "kafka_offset LONG, kafka_partition INT, msg_key STRING, value STRING, arrival_time TIMESTAMP")
     .coalesce(1).write.mode("append").parquet(folder))


def test_an_evaluator_named_on_the_command_line(spark, work_dir):
    _deliver(spark, f"{work_dir}/topic", [(0, 25), (1, 5)])
    spark.createDataFrame(ENTRIES, "entry_key STRING, payload STRING").write.parquet(f"{work_dir}/store")
    live.main(["alarms", f"{work_dir}/job", "--files", f"{work_dir}/topic", "--rule-store", f"{work_dir}/store", "--trigger", "available",
               "--evaluator", "sensorium.operators.evaluators:ThresholdEvaluator"])
    rows = feed.published_alarms(spark, f"{work_dir}/job").collect()
    assert [(r.rule_key, r.rule_id, r.level, r.value) for r in rows] == [("event_1", 1, "warning", 25.0)]
