"""Stateful evaluators: caller code run per device number, in event order,
with a state handle that survives batches and restarts.

Readings arrive out of order, so each waits in Spark's checkpointed state store
until none with an earlier event time can still come: its turn is its event
time plus the wait, by the clock of arrival times.  An event-time timer then
hands it to the evaluator.  Device clocks have no part in the clock, so a device
that runs ahead delays only itself.

Waiting readings are kept in sorted pieces, which are merged when their turn has
come.  So a task holds a small part of a busy device's readings at a time.
"""

from __future__ import annotations

import contextlib
import functools
import json
import sys
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from sensorium.operators.activity import duration_seconds
from sensorium.operators.alarms import OPS, route_by_payload, unrouted
from sensorium.operators.evaluators import Rules, rule_list, rules_for, rules_of_sensors
from sensorium.operators.joins import small_side
from sensorium.operators.readings import to_readings
from sensorium.session import session_settings
from sensorium.streaming import sinks
from sensorium.streaming.jobs import Trigger, dn_points_stream, start

OUTPUT_SCHEMA = ("dn STRING, rule_key STRING, kafka_partition INT, kafka_offset BIGINT, pos INT, "
                 "ts_ms BIGINT, value DOUBLE, streak INT")
ORDER = ["ts_ms", "kafka_partition", "kafka_offset", "pos"]
#: A reading that waits for its turn, with the rules of its sensor as JSON.
HELD_SCHEMA = pa.schema({"ts_ms": pa.int64(), "kafka_partition": pa.int32(), "kafka_offset": pa.int64(), "pos": pa.int32(),
                         "value": pa.float64(), "rules": pa.dictionary(pa.int32(), pa.string())})
#: Waiting readings in one piece at most, and those read before some are handed on.
PIECE_ROWS, MERGED_ROWS = 1_000, 20_000
#: The evaluator's state, the event time up to which readings had their turn, the next timer, and the number of pieces so far.
MEMORY_SCHEMA = "state STRING, done_ms BIGINT, timer_ms BIGINT, pieces BIGINT"
UNORDERED_SCHEMA = "dn STRING, kafka_partition INT, kafka_offset BIGINT, pos INT, ts_ms BIGINT, value DOUBLE, reason STRING"
#: The state store that timers need.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


class StatefulEvaluator(Protocol):
    """Caller code that sees one device number's readings in event order.

    ``evaluate`` receives readings whose turn has come (a pandas frame sorted by
    event time, with a ``candidates`` column of rule entries: those of the sensor,
    and those that name none) and the mutable state dict, and returns output rows
    as dicts.  Many readings come in several calls.  An optional method ``usable``
    gets each list of entries once and returns those that can ever matter; readings
    then come with these only.
    """

    def evaluate(self, dn: str, readings: pd.DataFrame, state: dict) -> list[dict]: ...


class DebouncedThresholds:
    """Raise an alarm when a reading breaches a rule's threshold for
    ``min_streak`` consecutive readings of the same device number; the
    streak per rule is the state."""

    def __init__(self, min_streak: int = 3):
        self.min_streak = min_streak

    @staticmethod
    @functools.lru_cache(maxsize=10_000)
    def _rule(payload: str | None):
        try:
            parts = str(json.loads(payload).get("expr", "")).split()
        except (TypeError, ValueError, AttributeError):
            return None
        if len(parts) == 3 and parts[0] == "value" and parts[1] in OPS:
            try:
                return parts[1], float(parts[2])
            except ValueError:
                return None
        return None

    @staticmethod
    def _breach(value: float, op: str, threshold: float) -> bool:
        return ((op == "gt" and value > threshold) or (op == "ge" and value >= threshold)
                or (op == "lt" and value < threshold) or (op == "le" and value <= threshold)
                or (op == "eq" and value == threshold) or (op == "ne" and value != threshold))

    def usable(self, rules: list[dict]) -> list[dict]:
        return [rule for rule in rules if self._rule(rule["payload"]) is not None]

    def evaluate(self, dn: str, readings: pd.DataFrame, state: dict) -> list[dict]:
        streaks = state.setdefault("streaks", {})
        out = []
        for row in readings.to_dict("records"):
            value = row["value"]
            candidates = row["candidates"]
            for c in ([] if candidates is None else candidates):
                rule = self._rule(c["payload"])
                if rule is None or rule[1] != rule[1]:
                    continue
                key = c["rule_key"]
                if value is not None and value == value and self._breach(value, *rule):
                    streaks[key] = streaks.get(key, 0) + 1
                    if streaks[key] == self.min_streak:
                        out.append({"dn": dn, "rule_key": key, "kafka_partition": row["kafka_partition"],
                                    "kafka_offset": row["kafka_offset"], "pos": row["pos"],
                                    "ts_ms": row["ts_ms"], "value": value, "streak": streaks[key]})
                else:
                    streaks[key] = 0
            state["last_ts_ms"] = int(row["ts_ms"])
        return out


def output(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows of the evaluator, or readings with a ``reason``, in the columns of the stream."""
    return rows.reindex(columns=[c.split(" ")[0] for c in f"{OUTPUT_SCHEMA}, reason STRING".split(", ")]).astype(object)


def packed(readings: pd.DataFrame) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, HELD_SCHEMA) as writer:
        writer.write_table(pa.Table.from_pandas(readings, HELD_SCHEMA, preserve_index=False).replace_schema_metadata())
    return sink.getvalue().to_pybytes()


def unpacked(piece: bytes) -> pd.DataFrame:
    readings = pa.ipc.open_stream(piece).read_pandas().astype({"rules": object})
    return readings.assign(rules=readings["rules"].where(readings["rules"].notna(), None))


class TurnKeeper(StatefulProcessor):
    """Holds the readings of each device number until their turn and hands them to an evaluator.

    Late readings, whose turn had passed when they came, and those stamped too far
    ahead are passed on with a ``reason`` instead.
    """

    def __init__(self, make_evaluator: Callable[[], StatefulEvaluator], general: Rules, wait_ms: int):
        self.make_evaluator, self.wait_ms = make_evaluator, wait_ms
        self.general = [{"rule_key": key, "payload": payload} for key, payload in general]

    def init(self, handle) -> None:
        self.handle = handle
        self.held = handle.getMapState("pieces", "first_ms BIGINT, piece BIGINT", "readings BINARY")
        self.memory = handle.getValueState("memory", MEMORY_SCHEMA)
        self.evaluator = self.make_evaluator()
        self.rules = rules_for(self.evaluator, self.general)

    def _remembered(self) -> tuple:
        return tuple(self.memory.get()) if self.memory.exists() else ("{}", None, None, 0)

    def _wake(self, due_ms: int, timer_ms: int | None) -> int:
        """Makes sure that a timer runs out when ``due_ms`` has come."""
        if timer_ms is not None and timer_ms <= due_ms:
            return timer_ms
        self.handle.registerTimer(due_ms)
        return due_ms

    def _hold(self, readings: pd.DataFrame, pieces: int) -> int:
        """Stores readings in sorted pieces, numbered from ``pieces``; returns the next number."""
        readings = readings[HELD_SCHEMA.names].sort_values("ts_ms")
        for at in range(0, len(readings), PIECE_ROWS):
            piece = readings.iloc[at:at + PIECE_ROWS]
            self.held.updateValue((int(piece["ts_ms"].iloc[0]), pieces), (packed(piece),))
            pieces += 1
        return pieces

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        state, done_ms, timer_ms, pieces = self._remembered()
        for frame in rows:
            if key[0] is None:  # marks the end of a topic
                continue
            late = frame["reason"].isna() & (frame["ts_ms"] < done_ms if done_ms is not None else False)
            frame.loc[late, "reason"] = "late"
            waiting = frame[frame["reason"].isna()]
            if len(waiting):
                pieces = self._hold(waiting, pieces)
                timer_ms = self._wake(int(waiting["ts_ms"].min()) + self.wait_ms, timer_ms)
            yield output(frame[frame["reason"].notna()])
        if key[0] is not None:
            self.memory.update((state, done_ms, timer_ms, pieces))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        state, done_ms, _, pieces = self._remembered()
        up_to = timerValues.getCurrentWatermarkInMs() - self.wait_ms
        held = sorted(tuple(k) for k in self.held.keys()) if self.held.exists() else []
        due = [k for k in held if k[0] <= up_to]
        left_ms = [k[0] for k in held[len(due):]]
        memory, merged, fresh = json.loads(state), [], 0
        for piece, following in zip(due, [*due[1:], None]):
            merged.append(unpacked(self.held.getValue(piece)[0]))
            self.held.removeKey(piece)
            fresh += len(merged[-1])
            if following and fresh < MERGED_ROWS:
                continue
            readings = pd.concat(merged)
            # No later piece holds a reading from before its first one.
            now = readings["ts_ms"] < following[0] if following else readings["ts_ms"] <= up_to
            merged, fresh, readings = [readings[~now]], 0, readings[now].sort_values(ORDER)
            if len(readings):
                readings["candidates"] = [self.rules(text) for text in readings.pop("rules")]
                yield output(pd.DataFrame(self.evaluator.evaluate(key[0], readings, memory)))
                done_ms = int(readings["ts_ms"].iloc[-1])
        if merged and len(merged[0]):
            pieces = self._hold(merged[0], pieces)
            left_ms.append(int(merged[0]["ts_ms"].min()))
        timer_ms = self._wake(min(left_ms) + self.wait_ms, None) if left_ms else None
        self.memory.update((json.dumps(memory), done_ms, timer_ms, pieces))

    def close(self) -> None:
        pass


@contextlib.contextmanager
def pickled_whole(*modules: str | None):
    """Within the block, code of these modules is sent as it is and not by name.

    Spark also runs the code in a process beside its driver, which does not see
    files added to the session.
    """
    sent = [sys.modules[m] for m in dict.fromkeys(modules) if m in sys.modules and m != "__main__"]
    for module in sent:
        cloudpickle.register_pickle_by_value(module)
    try:
        yield
    finally:
        for module in sent:
            cloudpickle.unregister_pickle_by_value(module)


def run_stateful_evaluator(messages: DataFrame, snapshot: DataFrame, folder: str,
                           trigger: Trigger = "available",
                           make_evaluator: Callable[[], StatefulEvaluator] = DebouncedThresholds,
                           route: Callable[[DataFrame], DataFrame] = route_by_payload, wait: str | int = "1 hour",
                           ahead: str | int = "1 day", disorder: str | int = "0 seconds", ended: bool = False) -> DataFrame:
    """Run a stateful evaluator per device number over a DN message stream, in the order of event times.

    Every reading, with or without rules, has its turn ``wait`` after its event
    time.  Readings that arrive later than that, or are stamped more than ``ahead`` of
    their arrival, are reported (see :func:`unordered_readings`).  ``disorder`` is
    how far the arrival times of messages read one after the other may go back, 0
    for a topic read in order; with enough of it, results do not depend on how the
    topic is cut into batches.  Readings whose turn has not come stay in the state for
    the next run; with ``ended`` no more messages are expected, and all have their turn.
    Rule-store entries come with the readings of their sensor, entries without a
    sensor with every reading.  Returns all output written.
    """
    spark = messages.sparkSession
    wait_ms, ahead_ms, disorder_ms = (1000 * duration_seconds(d) for d in (wait, ahead, disorder))
    routed = route(snapshot)
    general = rule_list(unrouted(snapshot, routed))
    readings = to_readings(dn_points_stream(messages)).join(small_side(rules_of_sensors(routed)), ["component_id", "metric"], "left")
    late_by = F.unix_millis("arrival_time") - F.col("ts_ms")
    reason = F.when(late_by > wait_ms, "late").when(late_by < -ahead_ms, "ahead")
    names = ["dn", "kafka_partition", "kafka_offset", "pos", "ts_ms", "value", "rules", "reason", "arrival_time"]
    readings = readings.withColumn("reason", reason).select(*names)

    ends = f"{folder}/ends"
    if trigger == "available":  # a row from this folder moves the clock on when the topic has ended
        nobody = spark.createDataFrame([], readings.schema)
        nobody.write.mode("append").parquet(ends)
        readings = readings.unionByName(spark.readStream.schema(readings.schema).parquet(ends))
    # The clock's column goes no further, or Spark would drop readings older than the clock.
    timed = readings.withWatermark("arrival_time", f"{disorder_ms} milliseconds").drop("arrival_time")
    with pickled_whole(TurnKeeper.__module__, rules_for.__module__, getattr(make_evaluator, "__module__", None)):
        evaluated = timed.groupBy("dn").transformWithStateInPandas(
            TurnKeeper(make_evaluator, general, wait_ms), f"{OUTPUT_SCHEMA}, reason STRING", "Append", "EventTime")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sinks.write_batch(batch.where("reason IS NULL").drop("reason"), f"{folder}/output", batch_id)
            unordered = batch.where("reason IS NOT NULL").select(*[c.split(" ")[0] for c in UNORDERED_SCHEMA.split(", ")])
            sinks.write_batch(unordered, f"{folder}/unordered", batch_id)
        finally:
            batch.unpersist()

    with session_settings(spark, STATE_STORE):
        query = start(evaluated, on_batch, f"{folder}/checkpoint", trigger)
        if trigger == "available" and ended and query.lastProgress:
            clock = F.timestamp_add("MILLISECOND", F.lit(2 * disorder_ms + wait_ms + ahead_ms + 1),
                                    F.lit(query.lastProgress["eventTime"]["watermark"]).cast("timestamp"))
            end = spark.range(1).select(*[(clock if f.name == "arrival_time" else F.lit(None).cast(f.dataType)).alias(f.name)
                                          for f in readings.schema])
            end.write.mode("append").parquet(ends)
            start(evaluated, on_batch, f"{folder}/checkpoint", trigger)
    return sinks.read_batches(spark, f"{folder}/output", OUTPUT_SCHEMA).drop("batch_id")


def unordered_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that a job did not evaluate because they came late or were stamped too far ahead."""
    return sinks.read_batches(spark, f"{folder}/unordered", UNORDERED_SCHEMA).drop("batch_id")
