"""Plain envelopes: samples without device numbers, resolved through the registry.

A plain envelope is ``{"ts", "tid", "dsn", "data": [{"ts", "k", "v"}]}``.  A
sample becomes a point when (tid, dsn, k) is exactly a registry key whose dn
is base64 of 16 bytes and its event time is valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium import schemas
from sensorium.functions import device_numbers as dnf
from sensorium.functions.json import is_json_object, object_elements
from sensorium.functions.time import day_of, valid_ts
from sensorium.operators.envelopes import _passthrough, explode_elements, explode_samples, resolved_ts
from sensorium.operators.registry import lookup_device_numbers

POINT_COLUMNS = list(schemas.POINT_COLUMNS)


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """One row per message: ``parsed``, ``ts`` (integer), ``tid`` and ``dsn``
    as text (a numeric tid becomes its decimal text) and the sample array."""
    raw = messages.select(
        "kafka_partition", "kafka_offset", *_passthrough(messages, "arrival_time"), "value",
        F.from_json("value", schemas.PLAIN_ENVELOPE_TEXT, schemas.JSON_OPTIONS).alias("_e"))
    ok = is_json_object(F.col("value"), F.col("_e"))
    e = F.col("_e")
    data = F.transform(object_elements(F.col("value"), e, schemas.PLAIN_SAMPLE_TEXT), lambda s: F.when(s.isNotNull(), F.struct(
        s["ts"].try_cast("bigint").alias("ts"), s["k"].alias("k"), s["v"].alias("v"))))
    return raw.select(
        "kafka_partition", "kafka_offset", *_passthrough(raw, "arrival_time"), "value",
        ok.alias("parsed"),
        F.when(ok, e["ts"].try_cast("bigint")).alias("ts"),
        F.when(ok, e["tid"]).alias("tid"),
        F.when(ok, e["dsn"]).alias("dsn"),
        F.when(ok, data).alias("data"),
    )


def plain_samples(envelopes: DataFrame, with_messages: bool = False) -> DataFrame:
    """Every data element of a parsed envelope with its lookup key; with
    ``with_messages`` also one row per unparsable message (``pos`` NULL)."""
    s = explode_elements(envelopes, "tid", "dsn") if with_messages else explode_samples(envelopes, "tid", "dsn")
    extra = ["parsed", "raw"] if with_messages else []
    return s.select("kafka_partition", "kafka_offset", *_passthrough(s, "arrival_time"), "pos",
                    F.col("tid").alias("tenant_id"), "dsn", F.col("s.k").alias("metric"),
                    F.col("s.v").alias("raw_value"), F.col("s.ts").alias("sample_ts"), "envelope_ts",
                    (F.col("s").isNull() & F.col("pos").isNotNull()).alias("null_sample"), *extra)


def classify_plain_samples(envelopes: DataFrame, registry: DataFrame, ts_fallback: bool = True,
                           max_broadcast_rows: int | None = None) -> DataFrame:
    """Every data element, and every unparsable message, with its registry
    dn and ``reason``: NULL for a point, else the first of bad_json,
    null_sample, unresolved, bad_dn, bad_ts."""
    looked = lookup_device_numbers(plain_samples(envelopes, with_messages=True), registry, max_broadcast_rows)
    hex_dn = dnf.base64_dn_to_hex(F.col("dn_b64"))
    ts_ms = resolved_ts(F.col("sample_ts"), F.col("envelope_ts"), ts_fallback)
    reason = (F.when(~F.col("parsed"), F.lit("bad_json"))
              .when(F.col("null_sample"), F.lit("null_sample"))
              .when(F.col("dn_b64").isNull(), F.lit("unresolved"))
              .when(hex_dn.isNull(), F.lit("bad_dn"))
              .when(~valid_ts(ts_ms), F.lit("bad_ts")))
    staged = looked.select(
        "kafka_partition", "kafka_offset", *_passthrough(looked, "arrival_time"), "pos",
        "tenant_id", "dsn", "dn_b64", hex_dn.alias("dn"), ts_ms.alias("ts_ms"), "metric", "raw_value",
        reason.alias("reason"), "raw", *_passthrough(looked, "source"))
    return staged.select(
        "*",
        F.when(F.col("reason").isNull(), dnf.thing_of(F.col("dn"))).alias("thing_id"),
        F.when(F.col("reason").isNull(), dnf.component_of(F.col("dn"))).alias("component_id"))


def points_of(classified: DataFrame) -> DataFrame:
    cols = POINT_COLUMNS + (["arrival_time"] if "arrival_time" in classified.columns else [])
    return classified.filter(F.col("reason").isNull()).select(*cols)


def flatten_points(envelopes: DataFrame, registry: DataFrame, ts_fallback: bool = True) -> DataFrame:
    return points_of(classify_plain_samples(envelopes, registry, ts_fallback))


def rejects_of(classified: DataFrame) -> DataFrame:
    """The rejects of a classified frame, unparsable messages included, with the registry key of each sample."""
    extra = ["arrival_time"] if "arrival_time" in classified.columns else []
    return (classified.filter(F.col("reason").isNotNull())
            .select("kafka_partition", "kafka_offset", "pos", "reason", "raw", "tenant_id", "dsn", "metric", *extra))


def to_stat_points(points: DataFrame, tz: str = "UTC") -> DataFrame:
    """Day-stamped points without values, the input of the usage statistics."""
    return points.select("kafka_partition", "kafka_offset", "pos", "tenant_id", "thing_id", "component_id",
                         "dn", "ts_ms", "metric", day_of(F.col("ts_ms"), tz).alias("day"))
