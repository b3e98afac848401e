import json

from pyspark.sql import functions as F

from sensorium.sources.messages import read_message_files
from sensorium.streaming import jobs
from sensorium.streaming.sinks import export_to_store
from tests.conftest import messages_frame


def test_export_to_store(spark, work_dir):
    class FileStore:
        """A stand-in key-value store that appends each command to a local file."""

        def __init__(self, path):
            self.path = path

        def pipeline(self, commands):
            with open(self.path, "a") as out:
                for command in commands:
                    out.write(json.dumps(command) + "\n")

        def close(self):
            pass

    rows = spark.createDataFrame([(f"k{i}", i) for i in range(25)], "key STRING, value BIGINT").repartition(3)
    path = f"{work_dir}/store.jsonl"
    export_to_store(rows, lambda: FileStore(path), batch_size=4)
    sent = [json.loads(line) for line in open(path)]
    assert sorted(sent) == sorted(["set", f"k{i}", i] for i in range(25))


def _envelope(ts, value, component_hex="00000000000000FA"):
    dn = "00000001" + "00000010" + component_hex
    return json.dumps({"tid": 1, "data": [{"k": "flow", "v": str(value), "ts": ts, "dn": dn}]})


def test_monitor_reloads_rules_and_publishes(spark, work_dir):
    # Made-up messages: readings of 50 and 300 on component 250.
    for i, values in enumerate([[_envelope(1000, 50)], [_envelope(2000, 300)]]):
        frame = messages_frame(spark, values, start_us=1_770_000_000_000_000 + i * 10_000_000)
        (frame.withColumn("kafka_offset", F.col("kafka_offset") + i).withColumnRenamed("key", "msg_key")
         .coalesce(1).write.mode("append").parquet(f"{work_dir}/topic"))
    schema = "rule_id BIGINT, component_id BIGINT, metric STRING, op STRING, threshold DOUBLE"
    loads = []

    def loader():
        loads.append(1)
        return spark.createDataFrame([(len(loads), 250, "flow", "gt", 10.0)], schema)

    published = []
    alarms = jobs.monitor_job(read_message_files(spark, f"{work_dir}/topic", 1),
                              spark.createDataFrame([], schema), work_dir,
                              reload_rules=True, rules_loader=loader,
                              publish=lambda df: published.extend(r.value for r in df.collect()))
    assert sorted((r.rule_id, r.value) for r in alarms.collect()) == [(1, 50.0), (2, 300.0)]
    assert len(loads) == 2 and len(published) == 2
    assert {json.loads(v)["rule_id"] for v in published} == {1, 2}
