"""A history of points that holds every message once, however often it was delivered.

Messages with equal texts are deliveries of one message.  A load stores the
points of texts that are new, partitioned by event day, and then a row for each
delivery that is new.  Loads are numbered upwards; one that failed half-way has no
deliveries, so the next load takes its number and its place.  Which delivery
counts is settled when the history is read, so messages may come in any order and
loads may overlap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.time import day_of
from sensorium.functions.values import parse_number
from sensorium.operators.sensors import SERIES, is_finite
from sensorium.streaming import sinks

MESSAGE = ["kafka_partition", "kafka_offset"]
HOUR_MS = 3_600_000

DELIVERY_SCHEMA = "text_hash STRING, arrival_time TIMESTAMP, kafka_partition INT, kafka_offset BIGINT"
POINT_SCHEMA = ("text_hash STRING, pos INT, day STRING, tenant_id STRING, thing_id INT, component_id BIGINT, dn STRING, "
                "ts_ms BIGINT, metric STRING, raw_value STRING")


def last_load(spark: SparkSession, folder: str) -> int:
    """The number of the last load that was completed; -1 before the first."""
    last = sinks.read_batches(spark, f"{folder}/loads", "messages BIGINT").agg(F.max("batch_id")).first()[0]
    return -1 if last is None else last


def load_messages(messages: DataFrame, classify: Callable[[DataFrame], DataFrame], folder: str, load: int | None = None) -> int:
    """Add messages of one topic to the history in ``folder`` and return the number of the load.

    That is the next free number, unless ``load`` gives a higher one; numbers in use
    are refused.  ``classify`` parses messages into points and rejects.  Texts are
    compared by hash; the parsed rows are shuffled once, to keep one delivery of each.
    """
    spark = messages.sparkSession
    last = last_load(spark, folder)
    load = last + 1 if load is None else load
    if load <= last:
        raise ValueError(f"load {load} of {folder} exists; the next free number is {last + 1}")
    stored = sinks.read_batches(spark, f"{folder}/deliveries", DELIVERY_SCHEMA).where(F.col("batch_id") <= last)
    text_hash = F.coalesce(F.sha2("value", 256), F.lit(""))  # messages without a text are rejects
    deliveries = (messages.select(text_hash.alias("text_hash"), "arrival_time", *MESSAGE)
                  .join(stored.select(*MESSAGE), MESSAGE, "left_anti"))
    first = F.min(F.struct("arrival_time", *MESSAGE)).alias("first")
    fresh = (deliveries.join(stored.select("text_hash"), "text_hash", "left_anti")
             .groupBy("text_hash").agg(first).select("text_hash", *[F.col("first")[c].alias(c) for c in MESSAGE]))
    classified = classify(messages).join(fresh, MESSAGE).persist()
    try:
        names = [c.split(" ")[0] for c in POINT_SCHEMA.split(", ")]
        points = classified.where("reason IS NULL").withColumn("day", day_of(F.col("ts_ms"))).select(*names)
        sinks.write_batch_by(points, f"{folder}/points", load, "day")
        rejects = classified.where("reason IS NOT NULL").select(*MESSAGE, "pos", "reason", "raw", "arrival_time")
        sinks.write_batch(rejects, f"{folder}/rejects", load)
    finally:
        classified.unpersist()
    sinks.write_batch(deliveries, f"{folder}/deliveries", load)
    written = sinks.read_batches(spark, f"{folder}/deliveries", DELIVERY_SCHEMA).where(F.col("batch_id") == load)
    sinks.write_batch(written.agg(F.count(F.lit(1)).alias("messages")), f"{folder}/loads", load)  # the load counts from here on
    return load


def point_history(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """The points of one topic's history, under the first delivery of their message."""
    first = F.min(F.struct("arrival_time", *MESSAGE)).alias("first")
    texts = (sinks.read_batches(spark, f"{folder}/deliveries", DELIVERY_SCHEMA).where(F.col("batch_id") <= last_load(spark, folder))
             .groupBy("text_hash").agg(first, F.count(F.lit(1)).alias("deliveries"), F.min("batch_id").alias("batch_id")))
    # points that a failed load left behind have another load's number than their text
    points = sinks.read_batches(spark, f"{folder}/points", POINT_SCHEMA).join(texts, ["text_hash", "batch_id"])
    return points.select(
        F.lit(topic).alias("topic"), *[F.col("first")[c].alias(c) for c in MESSAGE], "pos", F.col("day").cast("string"),
        "tenant_id", "thing_id", "component_id", "dn", "ts_ms", "metric", "raw_value",
        parse_number(F.col("raw_value")).alias("value"), F.col("first.arrival_time").alias("arrival_time"), "deliveries")


def hourly_rollup(history: DataFrame) -> DataFrame:
    """Least, greatest, mean and last value of each sensor and UTC hour, from its finite values."""
    order = F.struct("ts_ms", "arrival_time", "topic", *MESSAGE, "pos")
    hour = (F.col("ts_ms") - F.pmod("ts_ms", F.lit(HOUR_MS))).alias("hour_ms")
    return history.where(is_finite(F.col("value"))).groupBy(*SERIES, hour).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"), F.max_by("value", order).alias("last_value"))


def write_rollup(rollup: DataFrame, folder: str, days: DataFrame | None = None) -> None:
    """Store hours partitioned by day; with ``days``, only those days are replaced."""
    dated = rollup.withColumn("day", day_of(F.col("hour_ms")))
    if days is not None:
        dated = dated.join(days.select("day").distinct(), "day", "left_semi")
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder)


def touched_days(spark: SparkSession, folder: str, after: int) -> DataFrame:
    """The event days of all messages delivered by loads with numbers above ``after``, whose hours may have changed."""
    texts = sinks.read_batches(spark, f"{folder}/deliveries", DELIVERY_SCHEMA).where(F.col("batch_id") > after)
    return (sinks.read_batches(spark, f"{folder}/points", POINT_SCHEMA)
            .join(texts.select("text_hash"), "text_hash", "left_semi").select(F.col("day").cast("string").alias("day")).distinct())
