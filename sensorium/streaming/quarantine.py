"""Plain samples of unknown devices, kept until their key becomes known.

A stream puts samples whose registry key is unknown on arrival in quarantine, with
value and time.  When a registry load or an answer of the lookup service brings the
key, they are released as points, each once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions import device_numbers as dnf
from sensorium.functions.time import valid_ts
from sensorium.operators import plain
from sensorium.operators.envelopes import resolved_ts
from sensorium.operators.joins import small_side
from sensorium.operators.registry import KEY
from sensorium.streaming import sinks
from sensorium.streaming.jobs import Trigger, start

SAMPLE = ["kafka_partition", "kafka_offset", "pos"]
QUARANTINE_SCHEMA = ("kafka_partition INT, kafka_offset BIGINT, pos INT, tenant_id STRING, dsn STRING, metric STRING, ts_ms BIGINT, "
                     "raw_value STRING, arrival_time TIMESTAMP")
RELEASED_SCHEMA = ("kafka_partition INT, kafka_offset BIGINT, pos INT, tenant_id STRING, thing_id INT, component_id BIGINT, dn STRING, "
                   "ts_ms BIGINT, metric STRING, raw_value STRING, released_at TIMESTAMP")


def quarantine_samples(messages: DataFrame, known: DataFrame, folder: str, trigger: Trigger = "available") -> None:
    """Store the samples whose key is not ``known`` when they arrive (see ``registry.known_keys``).

    Samples without a full key or a valid time can never become points and are left out.
    """
    since = small_side(known.select(*KEY, "known_at"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        samples = plain.plain_samples(plain.parse_envelopes(batch)).withColumn("ts_ms", resolved_ts(F.col("sample_ts"), F.col("envelope_ts")))
        usable = samples.where(~F.col("null_sample") & valid_ts(F.col("ts_ms"))).dropna(subset=KEY)
        unknown = usable.join(since, KEY, "left").where("known_at IS NULL OR arrival_time < known_at")
        sinks.write_batch(unknown.select(*[c.split(" ")[0] for c in QUARANTINE_SCHEMA.split(", ")]), f"{folder}/quarantine", batch_id)

    start(messages, on_batch, f"{folder}/checkpoint", trigger)


def release_samples(spark: SparkSession, folder: str, known: DataFrame) -> None:
    """Release the quarantined samples whose key has become known; call it after each registry load or round of lookups."""
    released = sinks.read_batches(spark, f"{folder}/released", RELEASED_SCHEMA)
    last = released.agg(F.max("batch_id")).first()[0]
    held = sinks.read_batches(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")
    free = (held.join(small_side(known), KEY).where("arrival_time < known_at")
            .join(released.select(*SAMPLE), SAMPLE, "left_anti"))
    points = free.withColumns({"thing_id": dnf.thing_of(F.col("dn")), "component_id": dnf.component_of(F.col("dn")),
                               "released_at": F.col("known_at")})
    sinks.write_batch(points.select(*[c.split(" ")[0] for c in RELEASED_SCHEMA.split(", ")]), f"{folder}/released",
                      0 if last is None else last + 1)


def released_points(spark: SparkSession, folder: str) -> DataFrame:
    """All points released so far."""
    return sinks.read_batches(spark, f"{folder}/released", RELEASED_SCHEMA).drop("batch_id")


def waiting_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Samples still in quarantine."""
    released = sinks.read_batches(spark, f"{folder}/released", RELEASED_SCHEMA).select(*SAMPLE)
    return sinks.read_batches(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA).drop("batch_id").join(released, SAMPLE, "left_anti")
