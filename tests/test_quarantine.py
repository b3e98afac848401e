"""Quarantined samples over several runs, with made-up messages and registry entries."""

import datetime
import json

from sensorium.operators.registry import known_keys
from sensorium.sources.messages import read_message_files
from sensorium.streaming import quarantine

FIRST, SECOND = "AAAAAQAAABAAAAAAAAAAAQ==", "AAAAAQAAABAAAAAAAAAAAg=="
ENTRY = "load_id LONG, fetched_at TIMESTAMP, position INT, tenant_id STRING, dsn STRING, metric STRING, dn STRING"
ANSWER = "tenant_id STRING, dsn STRING, metric STRING, status INT, body STRING, fetched_at TIMESTAMP"


def _at(minute):
    return datetime.datetime(2026, 2, 3, 10, minute, tzinfo=datetime.timezone.utc)


def test_samples_are_released_once_when_their_key_becomes_known(spark, work_dir):
    def arrive(offset, minute, metric):
        value = json.dumps({"ts": 1_770_000_000_000, "tid": "7", "dsn": "d", "data": [{"k": metric, "v": str(offset)}, None]})
        (spark.createDataFrame([(offset, 0, None, value, _at(minute))],
                               "kafka_offset LONG, kafka_partition INT, msg_key STRING, value STRING, arrival_time TIMESTAMP")
         .write.mode("append").parquet(f"{work_dir}/topic"))

    def run(entries, answers):
        known = known_keys(spark.createDataFrame(entries, ENTRY), spark.createDataFrame(answers, ANSWER))
        quarantine.quarantine_samples(read_message_files(spark, f"{work_dir}/topic", 1), known, work_dir)
        quarantine.release_samples(spark, work_dir, known)
        released = sorted((r.kafka_offset, r.dn[-1], r.released_at.minute) for r in quarantine.released_points(spark, work_dir).collect())
        return released, sorted(r.kafka_offset for r in quarantine.waiting_samples(spark, work_dir).collect())

    for offset, minute, metric in ((0, 0, "a"), (1, 1, "b"), (2, 2, "c")):
        arrive(offset, minute, metric)
    assert run([(1, _at(0), 0, "7", "d", "a", "not a number")], []) == ([], [0, 1, 2])
    entries = [(2, _at(10), 0, "7", "d", "a", FIRST), (2, _at(10), 1, "7", "d", "a", SECOND)]
    assert run(entries, []) == ([(0, "2", 10)], [1, 2])
    arrive(3, 20, "a")  # known on arrival
    arrive(4, 20, "b")
    entries += [(3, _at(30), 0, "7", "d", "a", FIRST)]  # a later change moves nothing
    answers = [("7", "d", "b", 200, json.dumps({"data": {"dn": FIRST}}), _at(40)), ("7", "d", "c", 404, None, _at(40))]
    assert run(entries, answers) == ([(0, "2", 10), (1, "1", 40), (4, "1", 40)], [2])
    assert run(entries, answers) == ([(0, "2", 10), (1, "1", 40), (4, "1", 40)], [2])
