import datetime
import json
import random
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import functions as F

from sensorium.sources.messages import read_message_files
from sensorium.streaming.stateful import DebouncedThresholds, TurnKeeper, run_stateful_evaluator, unordered_readings
from tests.conftest import messages_frame

DN = "00000001000000100000000000036ACE"   # thing 16, component 223950
OTHER = "00000001000000110000000000036ACF"


def _envelope(ts, value, dn=DN):
    return json.dumps({"tid": 1, "data": [{"k": "flow", "v": str(value), "ts": ts, "dn": dn}]})


def test_streak_survives_batches_and_follows_event_time(spark, work_dir):
    # Values in event-time order: 11, 12, 5, 11, 12, 13, 14; the rule fires at the third breach in a row.
    batches = [
        [_envelope(2000, 12), _envelope(1000, 11)],       # out of order inside the batch
        [_envelope(3000, 5), _envelope(4000, 11), _envelope(4000, 99, OTHER)],
        [_envelope(5000, 12), _envelope(6000, 13)],
        [_envelope(7000, 14)],
    ]
    offset = 0
    for i, values in enumerate(batches):
        frame = messages_frame(spark, values, start_us=1_770_000_000_000_000 + i * 10_000_000)
        frame = frame.withColumn("kafka_offset", F.col("kafka_offset") + offset)
        offset += len(values)
        (frame.withColumnRenamed("key", "msg_key").coalesce(1)
         .write.mode("append").parquet(f"{work_dir}/topic"))
    snapshot = spark.createDataFrame(
        [("event_1", json.dumps({"component": 223950, "metric": "flow", "expr": "value gt 10"})),
         ("event_2", json.dumps({"component": 223951, "metric": "flow", "expr": "value gt 10"}))],
        "rule_key STRING, payload STRING")
    out = run_stateful_evaluator(read_message_files(spark, f"{work_dir}/topic", 1), snapshot, work_dir, wait="30000 days", ended=True)
    rows = sorted((r.dn, r.rule_key, r.ts_ms, r.streak) for r in out.collect())
    assert rows == [(DN, "event_1", 6000, 3)]


def test_debounce_unit():
    readings = pd.DataFrame({
        "kafka_partition": [0] * 4, "kafka_offset": [0, 1, 2, 3], "pos": [0] * 4,
        "ts_ms": [1, 2, 3, 4], "value": [20.0, float("nan"), 20.0, 20.0],
        "candidates": [[{"rule_key": "r", "payload": json.dumps({"expr": "value ge 20"})}]] * 4})
    state = {}
    assert DebouncedThresholds(min_streak=2).evaluate("d", readings, state) == [
        {"dn": "d", "rule_key": "r", "kafka_partition": 0, "kafka_offset": 3, "pos": 0, "ts_ms": 4,
         "value": 20.0, "streak": 2}]
    assert state["streaks"] == {"r": 2} and state["last_ts_ms"] == 4


def every_sequence():
    class EverySequence:
        """Returns each reading with its place in the order in which the evaluator saw it."""

        def evaluate(self, dn, readings, state):
            rows = []
            for row in readings.to_dict("records"):
                state["seen"] = state.get("seen", 0) + 1
                rows.append({"dn": dn, "rule_key": ",".join(sorted(c["rule_key"] for c in row["candidates"])), "streak": state["seen"],
                             **{c: row[c] for c in ("kafka_partition", "kafka_offset", "pos", "ts_ms", "value")}})
            return rows
    return EverySequence()


def _topic(spark, folder, arrivals, batches):
    """A topic of readings (event second, arrival second), one file for each list of offsets in ``batches``."""
    start = 1_770_000_000
    for offsets in batches:
        rows = [(i, 0, None, _envelope((start + arrivals[i][0]) * 1000, i, (DN, OTHER)[i % 2]),
                 datetime.datetime.fromtimestamp(start + arrivals[i][1], datetime.timezone.utc)) for i in offsets]
        (spark.createDataFrame(rows, "kafka_offset LONG, kafka_partition INT, msg_key STRING, value STRING, arrival_time TIMESTAMP")
         .coalesce(1).write.mode("append").parquet(folder))
    return read_message_files(spark, folder, 1)


def test_batches_do_not_change_the_order_and_late_readings_are_reported(spark, work_dir):
    rng = random.Random(31)
    arrivals = sorted(((t := rng.randrange(3600), t + rng.randrange(60)) for _ in range(60)), key=lambda a: a[1])
    arrivals += [(100, 3700), (90_000, 3701), (3650, 3702)]  # late; stamped a day ahead; in time
    every = list(range(len(arrivals)))
    shuffled = rng.sample(every, len(every))
    snapshot = spark.createDataFrame([("event_1", json.dumps({"component": 223950, "metric": "flow"})), ("event_2", None)],
                                     "rule_key STRING, payload STRING")
    settings = {"make_evaluator": every_sequence, "wait": "5 minutes", "ahead": "12 hours"}
    results = []
    for name, batches, more in (("whole", [every], {"ended": True}), ("shuffled", [shuffled[i::4] for i in range(4)], {"ended": True, "disorder": "2 hours"}),
                                ("in order", [every[:25], every[25:50], every[50:]], {"ended": True})):
        folder = f"{work_dir}/{name.replace(' ', '-')}"
        out = run_stateful_evaluator(_topic(spark, f"{folder}/topic", arrivals, batches), snapshot, folder, **settings, **more)
        results.append((sorted(map(tuple, out.collect())), sorted(map(tuple, unordered_readings(spark, folder).collect()))))
    rows, unordered = results[0]
    assert results[1] == results[0] and results[2] == results[0]
    assert sorted((r[2], r[6]) for r in unordered) == [(60, "late"), (61, "ahead")]
    assert len(rows) == 61
    for dn, rules in ((DN, "event_1,event_2"), (OTHER, "event_2")):  # a rule that names no sensor comes with all readings
        mine = sorted((r for r in rows if r[0] == dn), key=lambda r: r[7])
        assert [r[5] for r in mine] == sorted(r[5] for r in mine) and {r[1] for r in mine} == {rules}


def test_readings_wait_for_their_turn_over_runs(spark, work_dir):
    snapshot = spark.createDataFrame([], "rule_key STRING, payload STRING")
    run = lambda stream, **more: run_stateful_evaluator(stream, snapshot, work_dir, make_evaluator=every_sequence, wait="1 minute", **more).count()
    arrivals = [(0, 0), (50, 50), (40, 70), (200, 200)]
    assert run(_topic(spark, f"{work_dir}/topic", arrivals, [[0, 1]])) == 0
    assert run(_topic(spark, f"{work_dir}/topic", arrivals, [[2]])) == 1
    assert run(_topic(spark, f"{work_dir}/topic", arrivals, [[3]])) == 3
    assert run(read_message_files(spark, f"{work_dir}/topic", 1), ended=True) == 4


class StoreInMemory:
    """Stands in for the state store of one device number."""

    def __init__(self):
        self.entries, self.value, self.timers = {}, None, []
        self.map = SimpleNamespace(exists=lambda: bool(self.entries), keys=lambda: iter(list(self.entries)), getValue=self.entries.get,
                                   removeKey=self.entries.pop, updateValue=self.entries.__setitem__)
        self.single = SimpleNamespace(exists=lambda: self.value is not None, get=lambda: self.value, update=lambda v: setattr(self, "value", v))

    def getMapState(self, *_):
        return self.map

    def getValueState(self, *_):
        return self.single

    def registerTimer(self, due_ms):
        self.timers.append(due_ms)


def test_readings_of_a_busy_device_come_in_parts_and_in_order():
    calls = []

    class Recorder:
        def usable(self, rules):
            return [r for r in rules if r["payload"]]

        def evaluate(self, dn, readings, state):
            calls.append(readings)
            return []

    times = random.Random(5).sample(range(200_000), 100_000)
    own = json.dumps([{"rule_key": "own", "payload": "p"}, {"rule_key": "empty", "payload": None}])
    frames = [pd.DataFrame({"ts_ms": times[at:at + 5_000], "kafka_partition": 0, "kafka_offset": range(at, at + 5_000), "pos": 0, "value": 1.0,
                            "rules": own, "reason": None}) for at in range(0, 100_000, 5_000)]
    store = StoreInMemory()
    keeper = TurnKeeper(Recorder, [("general", "p"), ("unused", None)], wait_ms=10)
    keeper.init(store)
    list(keeper.handleInputRows((DN,), iter(frames), None))
    for clock in (150_010, 200_010):
        list(keeper.handleExpiredTimer((DN,), SimpleNamespace(getCurrentWatermarkInMs=lambda: clock), None))
        assert [t for c in calls for t in c["ts_ms"]] == sorted(t for t in times if t <= clock - 10)
    assert not store.entries and max(map(len, calls)) < 50_000
    assert {tuple(r["rule_key"] for r in rules) for c in calls for rules in c["candidates"]} == {("own", "general")}
