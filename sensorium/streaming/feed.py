"""An alarm feed that publishes every alarm once, however often its message is delivered.

One stream stores alarms with lasting ids, another publishes what is stored.  A
broker failure so holds up only the second, which goes on where it stopped; what it
sends again has the same ids, by which consumers recognise it.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators import alarms as alarm_ops
from sensorium.operators import envelopes as env
from sensorium.operators import evaluators
from sensorium.operators.joins import small_side
from sensorium.operators.readings import to_readings
from sensorium.streaming import sinks
from sensorium.streaming.jobs import Trigger, start

FEED_SCHEMA = ("alarm_id STRING, rule_key STRING, rule_id BIGINT, level STRING, pos INT, tenant_id STRING, thing_id INT, "
               "component_id BIGINT, dn STRING, metric STRING, value DOUBLE, ts_ms BIGINT")
FEED_COLUMNS = [c.split(" ")[0] for c in FEED_SCHEMA.split(", ")]
#: Stored files that the publishing stream reads in one batch at most.
MAX_FILES = 10_000


def rule_levels(entries: DataFrame) -> DataFrame:
    """``rule_key`` and ``level`` of each rule-store entry: the text field ``level`` of a JSON object, else NULL."""
    payload = F.try_parse_json("payload")
    level = F.try_variant_get(payload, "$.level", "variant")
    return entries.select("rule_key", F.when(F.schema_of_variant(level) == "STRING", F.try_variant_get(payload, "$.level", "string")).alias("level"))


def by_thresholds(rules: DataFrame, entries: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Finds the alarms of threshold rules, with the levels that the rule-store ``entries`` give them."""
    prepared, levels = alarm_ops.prepare_rules(rules), small_side(rule_levels(entries))
    return lambda readings: (alarm_ops.detect_prepared(readings, prepared)
                             .withColumn("rule_key", F.concat(F.lit("event_"), F.col("rule_id").cast("string"))).join(levels, "rule_key", "left"))


def by_evaluator(entries: DataFrame, make_evaluator: Callable[[], evaluators.Evaluator]) -> Callable[[DataFrame], DataFrame]:
    """Finds the alarms that a caller's evaluator returns."""
    rules = evaluators.rule_list(entries)
    number = F.regexp_extract("rule_key", r"^event_([0-9]+)$", 1).try_cast("bigint")
    return lambda readings: evaluators.evaluate_readings(readings, rules, make_evaluator).withColumn("rule_id", number)


def store_alarms(messages: DataFrame, find_alarms: Callable[[DataFrame], DataFrame], folder: str, trigger: Trigger = "available") -> None:
    """Store the alarms of a DN message stream with an ``alarm_id`` made of the message's text, the sample's place and the rule."""
    message = ["kafka_partition", "kafka_offset"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        found = find_alarms(to_readings(env.flatten_dn_points(env.parse_dn_envelopes(batch))))
        texts = batch.select(*message, F.sha2("value", 256).alias("text"))
        alarm_id = F.sha2(F.concat_ws(":", "text", "pos", "rule_key"), 256).alias("alarm_id")
        sinks.write_batch(found.join(texts, message).select(alarm_id, *FEED_COLUMNS[1:]), f"{folder}/alarms", batch_id)

    sinks.write_batch(messages.sparkSession.createDataFrame([], FEED_SCHEMA), f"{folder}/alarms", -1)  # so that it can be read at once
    start(messages, on_batch, f"{folder}/checkpoint", trigger)


def publish_alarms(spark: SparkSession, folder: str, publish: Callable[[DataFrame], None] | None, trigger: Trigger = "available",
                   alarm_key: str = "bullet", attempts: int = 5, pause: float = 1.0) -> None:
    """Send every stored alarm as one message (``key``, ``value``) and record it as published.

    A batch that ``publish`` fails to send is tried again after a growing ``pause``, and
    after the last of the ``attempts`` by the next start of the job.
    """
    stored = (spark.readStream.schema(f"{FEED_SCHEMA}, batch_id BIGINT").option("maxFilesPerTrigger", MAX_FILES)
              .option("ignoreMissingFiles", "true").parquet(f"{folder}/alarms"))  # a batch stored anew has new files
    body = alarm_ops.message_body(FEED_COLUMNS)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, f"{folder}/sending", batch_id)  # the same rows for every attempt
        rows = spark.read.schema(FEED_SCHEMA).parquet(f"{folder}/sending/batch_id={batch_id}")
        for attempt in range(attempts if publish else 0):
            try:
                publish(rows.select(F.lit(alarm_key).alias("key"), body.alias("value")))
                break
            except Exception:
                if attempt == attempts - 1:
                    raise
                time.sleep(pause * 2 ** attempt)
        sinks.write_batch(rows, f"{folder}/published", batch_id)

    start(stored.drop("batch_id").dropDuplicates(["alarm_id"]), on_batch, f"{folder}/publishing", trigger)


def alarm_feed(messages: DataFrame, find_alarms: Callable[[DataFrame], DataFrame], folder: str, trigger: Trigger = "available",
               publish: Callable[[DataFrame], None] | None = None, alarm_key: str = "bullet") -> DataFrame:
    """Store and publish the alarms of a DN message stream; returns all alarms published."""
    store_alarms(messages, find_alarms, folder, trigger)
    publish_alarms(messages.sparkSession, folder, publish, trigger, alarm_key)
    return published_alarms(messages.sparkSession, folder)


def published_alarms(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.read_batches(spark, f"{folder}/published", FEED_SCHEMA).drop("batch_id")
