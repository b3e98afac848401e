"""DN envelopes: parse, flatten into points, and quarantine what cannot be used.

A DN envelope is ``{"tid", "did", "ts", "data": [{"k", "v", "ts", "dn"}]}``.
Each sample names its own device number (32 hex digits), so no lookup is
needed.  The tenant of a point comes from the envelope; thing and component
come from the device number, whose tenant bytes are not compared.

The message is parsed once; :func:`classify_dn_samples` then gives every data
element, and every message that is not a JSON object, either a NULL
``reason`` (a point) or the first reason it is rejected, so points and
rejects are two filters of the same frame and every element is accounted for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium import schemas
from sensorium.functions import device_numbers as dn
from sensorium.functions.json import is_json_object, object_elements
from sensorium.functions.time import day_of, valid_ts

#: Reject reasons of DN input, in the order they are tested.
REJECT_REASONS = ("bad_json", "null_sample", "no_dn", "bad_dn", "bad_ts")

REJECT_COLUMNS = ["kafka_partition", "kafka_offset", "pos", "reason", "raw"]


def _passthrough(df: DataFrame, *names: str) -> list[Column]:
    return [F.col(n) for n in names if n in df.columns]


def parse_dn_envelopes(messages: DataFrame) -> DataFrame:
    """One row per message: ``parsed`` and the typed envelope fields.

    A value parses when it is one JSON object after surrounding white space.
    ``tid``, ``did`` and ``ts`` accept quoted integers; anything else that is
    not an integer is NULL.  ``data`` keeps its elements in order, a null
    element stays NULL, and sample values are kept as text.
    """
    raw = messages.select(
        "kafka_partition", "kafka_offset", *_passthrough(messages, "arrival_time"), "value",
        F.from_json("value", schemas.DN_ENVELOPE_TEXT, schemas.JSON_OPTIONS).alias("_e"))
    ok = is_json_object(F.col("value"), F.col("_e"))
    e = F.col("_e")
    data = F.transform(object_elements(F.col("value"), e, schemas.DN_SAMPLE_TEXT), lambda s: F.when(s.isNotNull(), F.struct(
        s["ts"].try_cast("bigint").alias("ts"), s["k"].alias("k"), s["v"].alias("v"), s["dn"].alias("dn"))))
    return raw.select(
        "kafka_partition", "kafka_offset", *_passthrough(raw, "arrival_time"), "value",
        ok.alias("parsed"),
        F.when(ok, e["tid"].try_cast("bigint")).alias("tid"),
        F.when(ok, e["did"].try_cast("bigint")).alias("did"),
        F.when(ok, e["ts"].try_cast("bigint")).alias("ts"),
        F.when(ok, data).alias("data"),
    )


def explode_samples(envelopes: DataFrame, *envelope_cols: str) -> DataFrame:
    """One row per data element of a parsed envelope, with its 0-based ``pos``.

    Null elements are kept (as a NULL ``s``) so that positions count them;
    missing, null or empty ``data`` yields no rows.
    """
    keep = ["kafka_partition", "kafka_offset", *_passthrough(envelopes, "arrival_time"), *envelope_cols]
    # ``data`` is already NULL for unparsed messages.  A filter on ``parsed``,
    # or the non-empty filter Spark infers for a plain ``posexplode``, would be
    # pushed below the projection and parse the JSON again; the outer form
    # plus a filter on the generated position keeps one parse per message.
    exploded = envelopes.select(*keep, F.col("ts").alias("envelope_ts"),
                                F.posexplode_outer("data").alias("pos", "s"))
    return exploded.filter(F.col("pos").isNotNull())


def explode_elements(envelopes: DataFrame, *envelope_cols: str) -> DataFrame:
    """One row per data element of a parsed envelope (with ``pos``) and one
    row per unparsable message (``pos`` NULL, its text in ``raw``).

    Points and rejects then come from a single scan and parse.  Only
    unparsable messages carry their text, so sample rows stay small.
    """
    keep = ["kafka_partition", "kafka_offset", *_passthrough(envelopes, "arrival_time"), *envelope_cols]
    exploded = envelopes.select(
        *keep, F.col("ts").alias("envelope_ts"), "parsed",
        F.when(~F.col("parsed"), F.col("value")).alias("raw"),
        F.posexplode_outer("data").alias("pos", "s"))
    return exploded.filter(F.col("pos").isNotNull() | ~F.col("parsed"))


def resolved_ts(sample_ts: Column, envelope_ts: Column, fallback: bool = True) -> Column:
    """Event time of a sample: its own ``ts``, else the envelope's, else 0."""
    if fallback:
        return F.coalesce(sample_ts, envelope_ts, F.lit(0).cast("bigint"))
    return F.coalesce(sample_ts, F.lit(0).cast("bigint"))


def resolve_timestamps(envelopes: DataFrame, fallback: bool = True) -> DataFrame:
    """Event time per non-null data element, whatever its dn."""
    s = explode_samples(envelopes).filter(F.col("s").isNotNull())
    return s.select("kafka_partition", "kafka_offset", "pos",
                    resolved_ts(F.col("s.ts"), F.col("envelope_ts"), fallback).alias("ts_ms"),
                    F.col("s.ts").isNotNull().alias("from_sample"))


def filter_identified(envelopes: DataFrame) -> DataFrame:
    """Samples that carry a device number: dn not NULL, not empty and not ``"0"``."""
    s = explode_samples(envelopes).filter(F.col("s").isNotNull())
    text = F.col("s.dn")
    return (s.filter(text.isNotNull() & (text != "") & (text != "0"))
            .select("kafka_partition", "kafka_offset", "pos", text.alias("dn_text"),
                    F.col("s.k").alias("metric"), F.col("s.v").alias("raw_value")))


def classify_dn_samples(envelopes: DataFrame, ts_fallback: bool = True) -> DataFrame:
    """Every data element of a parsed envelope, and every unparsable message,
    with decoded point columns and ``reason``: NULL for a point, else the
    first of bad_json, null_sample, no_dn, bad_dn, bad_ts that applies."""
    s = explode_elements(envelopes, "tid")
    text = F.col("s.dn")
    hex_dn = dn.hex_dn(text)
    ts_ms = resolved_ts(F.col("s.ts"), F.col("envelope_ts"), ts_fallback)
    reason = (F.when(~F.col("parsed"), F.lit("bad_json"))
              .when(F.col("s").isNull(), F.lit("null_sample"))
              .when(text.isNull() | (text == "") | (text == "0"), F.lit("no_dn"))
              .when(hex_dn.isNull(), F.lit("bad_dn"))
              .when(~valid_ts(ts_ms), F.lit("bad_ts")))
    staged = s.select(
        "kafka_partition", "kafka_offset", *_passthrough(s, "arrival_time"), "pos",
        F.coalesce(F.col("tid").cast("string"), F.lit("0")).alias("tenant_id"),
        hex_dn.alias("dn"), ts_ms.alias("ts_ms"),
        F.col("s.k").alias("metric"), F.col("s.v").alias("raw_value"),
        reason.alias("reason"), "raw")
    return staged.select(
        "kafka_partition", "kafka_offset", *_passthrough(staged, "arrival_time"), "pos", "tenant_id",
        F.when(F.col("reason").isNull(), dn.thing_of(F.col("dn"))).alias("thing_id"),
        F.when(F.col("reason").isNull(), dn.component_of(F.col("dn"))).alias("component_id"),
        "dn", "ts_ms", "metric", "raw_value", "reason", "raw")


def points_of(classified: DataFrame) -> DataFrame:
    """The points of a classified sample frame."""
    cols = list(schemas.POINT_COLUMNS)
    if "arrival_time" in classified.columns:
        cols.append("arrival_time")
    return classified.filter(F.col("reason").isNull()).select(*cols)


def flatten_dn_points(envelopes: DataFrame, ts_fallback: bool = True) -> DataFrame:
    """One point per data element whose dn is 32 hex digits and whose event
    time is valid."""
    return points_of(classify_dn_samples(envelopes, ts_fallback))


def rejects_of(classified: DataFrame) -> DataFrame:
    """The rejects of a classified frame: unparsable messages (``pos`` NULL,
    raw text kept) and rejected samples."""
    extra = ["arrival_time"] if "arrival_time" in classified.columns else []
    return (classified.filter(F.col("reason").isNotNull())
            .select("kafka_partition", "kafka_offset", "pos", "reason", "raw", *extra))


def split_rejects(envelopes: DataFrame, ts_fallback: bool = True) -> DataFrame:
    """Quarantine: one row per unparsable message and per rejected sample."""
    return rejects_of(classify_dn_samples(envelopes, ts_fallback))


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Daily (UTC, by arrival) count of rejects per reason."""
    day = day_of(F.unix_millis("arrival_time"))
    return rejects.groupBy(day.alias("day"), "reason").agg(F.count(F.lit(1)).alias("n"))
