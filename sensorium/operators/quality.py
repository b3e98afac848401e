"""Data-quality reports on the message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.functions.time import day_of


def clock_skew_by_tenant_day(points: DataFrame, late_after_s: int = 3600, ahead_after_s: int = 300) -> DataFrame:
    """Points per tenant and arrival day (UTC) whose event time is far from
    their arrival: ``late`` when the event is more than ``late_after_s``
    seconds before arrival (delayed envelopes), ``ahead`` when it is more
    than ``ahead_after_s`` seconds after arrival (device clocks running
    ahead).  One hash aggregation with a partial step."""
    arrival_ms = F.unix_millis("arrival_time")
    lag_ms = arrival_ms - F.col("ts_ms")
    return (points.select("tenant_id", day_of(arrival_ms).alias("day"), lag_ms.alias("lag_ms"))
            .groupBy("tenant_id", "day")
            .agg(F.count(F.lit(1)).alias("points"),
                 F.count(F.when(F.col("lag_ms") > late_after_s * 1000, 1)).alias("late"),
                 F.count(F.when(F.col("lag_ms") < -ahead_after_s * 1000, 1)).alias("ahead"),
                 F.max("lag_ms").alias("max_lag_ms")))


def redeliveries_by_day(messages: DataFrame) -> DataFrame:
    """Messages per arrival day (UTC) and how many of them repeat the exact
    text of a message that arrived earlier under another offset.

    Two aggregations keyed by the message text (each with a partial step,
    so a text repeated a million times reduces map-side): copies per
    (text, day), and the first arrival per text.  A day's redeliveries are
    its copies minus the first deliveries that fall on it.  The text is
    represented by its length and two independent hashes (96 hash bits), so
    the shuffles carry a few bytes per message instead of its text.  Empty
    and NULL values are not messages and are left out.
    """
    fingerprint = [F.length("value").alias("len"), F.xxhash64("value").alias("h64"), F.hash("value").alias("h32")]
    text = ["len", "h64", "h32"]
    m = (messages.filter(F.col("value").isNotNull() & (F.length("value") > 0))
         .select(*fingerprint, "arrival_time", day_of(F.unix_millis("arrival_time")).alias("day")))
    per_day = m.groupBy(*text, "day").agg(F.count(F.lit(1)).alias("copies"))
    # The first delivery's day depends on its arrival time alone.
    first = (m.groupBy(*text).agg(F.min("arrival_time").alias("first"))
             .select(*text, day_of(F.unix_millis("first")).alias("first_day")))
    joined = per_day.join(first, text)
    return (joined.groupBy("day")
            .agg(F.sum("copies").cast("bigint").alias("messages"),
                 (F.sum("copies") - F.count(F.when(F.col("first_day") == F.col("day"), 1))).cast("bigint")
                 .alias("redelivered")))


def points_by_metric_day(points: DataFrame) -> DataFrame:
    """Points and different components per metric name (exact text) and UTC
    day of the event.  Names that differ only in case or spelling show up as
    separate rows with few components, which is how drifting names are found."""
    return (points.select("metric", day_of(F.col("ts_ms")).alias("day"), "component_id")
            .groupBy("metric", "day")
            .agg(F.count(F.lit(1)).alias("points"), F.count_distinct("component_id").alias("components")))


def unresolved_keys_by_tenant(lookups: DataFrame) -> DataFrame:
    """Plain samples the registry could not resolve, per tenant and device
    serial: how many samples and how many different metrics, to direct
    registry fixes.  Samples lacking a tenant or serial are grouped under a
    NULL tenant or serial."""
    return (lookups.filter(F.col("dn_b64").isNull())
            .groupBy("tenant_id", "dsn")
            .agg(F.count(F.lit(1)).alias("samples"), F.count_distinct("metric").alias("metrics")))
