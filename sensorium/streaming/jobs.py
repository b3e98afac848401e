"""Streaming jobs over message streams.

Every job takes a message stream (see ``sources.messages`` and
``sources.replay``), a job folder for its checkpoint and output tables, and a
trigger: ``"available"`` processes what is there and stops (returning when
done), any duration such as ``"5 seconds"`` runs at that fixed interval and
returns the running query.  Re-running a job on the same folder resumes from
its checkpoint.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorium.functions.keys import DEFAULT_PREFIX, KEY_TEMPLATES, statistic_key
from sensorium.functions.time import day_of
from sensorium.operators import alarms as alarm_ops
from sensorium.operators import envelopes as env
from sensorium.operators import evaluators, plain, sensors
from sensorium.operators import registry as reg
from sensorium.operators.activity import count_members, duration_seconds
from sensorium.operators.keys import render_keys
from sensorium.operators.readings import to_readings
from sensorium.session import shuffle_partitions
from sensorium.streaming import sinks

Trigger = str


def start(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
          trigger: Trigger = "available", output_mode: str = "append",
          name: str | None = None) -> StreamingQuery:
    """Run ``on_batch`` for every micro-batch with a checkpoint."""
    writer = (stream.writeStream.foreachBatch(on_batch).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if trigger == "available":
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=trigger).start()


def member_first_seen(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Streaming aggregation per member key marking the batch it was first seen in.

    ``current_timestamp()`` is fixed per micro-batch (and reused when a batch
    is replayed), so a member is new in a batch exactly when the least and
    the greatest batch stamp of its key are equal.  Unlike a streaming
    ``dropDuplicates``, an aggregation reduces rows map-side before its
    shuffle, so a device with a huge share of a batch still reaches the
    state store as one row per task.  Run in update mode; the batch holds
    the keys it touched, with ``is_new``.
    """
    stamped = entries.withColumn("_stamp", F.current_timestamp())
    agg = stamped.groupBy(*keys).agg(F.min("_stamp").alias("_first"), F.max("_stamp").alias("_last"))
    return agg.select(*keys, (F.col("_first") == F.col("_last")).alias("is_new"))


def dn_points_stream(messages: DataFrame) -> DataFrame:
    """Points of a DN message stream (stateless, keeps ``arrival_time``)."""
    return env.flatten_dn_points(env.parse_dn_envelopes(messages))


def plain_points_stream(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Points of a plain message stream, resolved through a static registry."""
    return plain.flatten_points(plain.parse_envelopes(messages), registry)


# Counters -------------------------------------------------------------------

#: Counter statistic of the running counts -> grouping columns.
RUNNING_COUNTERS = {
    "total": [],
    "tenant": ["tenant_id"],
    "tenant_day": ["tenant_id", "day"],
    "day": ["day"],
    "component": ["component_id"],
}

#: The same counters under the names of the store keys.
KEY_COUNTERS = {
    "points_total": [],
    "points_by_tenant": ["tenant_id"],
    "points_by_tenant_day": ["tenant_id", "day"],
    "points_by_day": ["day"],
    "points_by_component": ["component_id"],
}


def counter_entries(points: DataFrame, counters: dict[str, list[str]], tz: str = "UTC") -> DataFrame:
    """One row per point and counter: ``stat, tenant_id, day, component_id``
    with unused grouping columns NULL."""
    p = points.withColumn("day", day_of(F.col("ts_ms"), tz))
    spec = [F.struct(F.lit(stat).alias("stat"),
                     (F.col("tenant_id") if "tenant_id" in keys else F.lit(None).cast("string")).alias("tenant_id"),
                     (F.col("day") if "day" in keys else F.lit(None).cast("string")).alias("day"),
                     (F.col("component_id") if "component_id" in keys
                      else F.lit(None).cast("bigint")).alias("component_id"))
            for stat, keys in counters.items()]
    return p.select(F.explode(F.array(*spec)).alias("e")).select("e.*")


def counter_deltas(points: DataFrame, counters: dict[str, list[str]], tz: str = "UTC") -> DataFrame:
    """Counts of one batch per counter group."""
    return (counter_entries(points, counters, tz)
            .groupBy("stat", "tenant_id", "day", "component_id").agg(F.count(F.lit(1)).alias("n")))


def rendered(deltas: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Counter deltas (store-key stat names) as ``key, n``."""
    key = None
    for stat in KEY_COUNTERS:
        k = statistic_key(stat, prefix, tenant=F.col("tenant_id"), day=F.col("day"),
                          component=F.col("component_id"))
        key = F.when(F.col("stat") == stat, k) if key is None else key.when(F.col("stat") == stat, k)
    return deltas.select(key.alias("key"), "n")


COUNT_SCHEMA = "stat STRING, tenant_id STRING, day STRING, component_id BIGINT"


def running_counts(messages: DataFrame, folder: str, trigger: Trigger = "available",
                   points_of: Callable[[DataFrame], DataFrame] = dn_points_stream) -> DataFrame:
    """Point counters kept by a stateful streaming aggregation.

    No watermark: a late point still counts towards its own day, and the
    state holds one row per counter group.  Each batch's updated rows are
    written under its batch id; the current value of a group is the one from
    the latest batch.
    """
    spark = messages.sparkSession
    groups = ["stat", "tenant_id", "day", "component_id"]
    counts = (counter_entries(points_of(messages), RUNNING_COUNTERS)
              .groupBy(*groups).agg(F.count(F.lit(1)).alias("n")))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write_latest(batch, f"{folder}/updates", batch_id, groups, f"{COUNT_SCHEMA}, n BIGINT", [])

    start(counts, on_batch, f"{folder}/checkpoint", trigger, output_mode="update")
    return sinks.latest_values(spark, f"{folder}/updates", groups, f"{COUNT_SCHEMA}, n BIGINT", [])


def write_counters(messages: DataFrame, folder: str, trigger: Trigger = "available", prefix: str = DEFAULT_PREFIX,
                   points_of: Callable[[DataFrame], DataFrame] = dn_points_stream) -> DataFrame:
    """Each batch's counter deltas written under its batch id; a replayed
    batch replaces its deltas.  Returns the absolute totals per key."""
    spark = messages.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write_deltas(rendered(counter_deltas(batch, KEY_COUNTERS), prefix), f"{folder}/deltas", batch_id, ["key"], "key STRING")

    start(points_of(messages), on_batch, f"{folder}/checkpoint", trigger)
    totals = sinks.counter_totals(spark, f"{folder}/deltas", ["key"], "key STRING")
    return totals.select("key", F.col("n").alias("total"))


def cube_counters(messages: DataFrame, folder: str, trigger: Trigger = "available",
                  points_of: Callable[[DataFrame], DataFrame] = dn_points_stream) -> DataFrame:
    """The four point counters of ``point_counts_cube`` kept as per-batch
    deltas; returns the totals (NULL tenant or day meaning all)."""
    spark = messages.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        deltas = (batch.withColumn("day", day_of(F.col("ts_ms"))).select("tenant_id", "day")
                  .cube("tenant_id", "day").agg(F.count(F.lit(1)).alias("n")))
        sinks.write_deltas(deltas, f"{folder}/deltas", batch_id, ["tenant_id", "day"], "tenant_id STRING, day STRING")

    start(points_of(messages), on_batch, f"{folder}/checkpoint", trigger)
    return sinks.counter_totals(spark, f"{folder}/deltas", ["tenant_id", "day"], "tenant_id STRING, day STRING")


# Exact distinct counts -------------------------------------------------------

#: Distinct statistic -> (grouping columns, member).
RUNNING_DISTINCTS = {
    "dns": ([], "dn"),
    "things": ([], "thing_id"),
    "things_day": (["day"], "thing_id"),
    "things_tenant_day": (["tenant_id", "day"], "thing_id"),
    "components_tenant_day": (["tenant_id", "day"], "component_id"),
}


def member_entries(points: DataFrame, distincts: dict, tz: str = "UTC") -> DataFrame:
    p = points.withColumn("day", day_of(F.col("ts_ms"), tz))
    spec = [F.struct(F.lit(stat).alias("stat"),
                     (F.col("tenant_id") if "tenant_id" in keys else F.lit(None).cast("string")).alias("tenant_id"),
                     (F.col("day") if "day" in keys else F.lit(None).cast("string")).alias("day"),
                     F.col(member).cast("string").alias("member"))
            for stat, (keys, member) in distincts.items()]
    return p.select(F.explode(F.array(*spec)).alias("e")).select("e.*")


THING_SET_SCHEMA = "tenant_id STRING, day STRING, bucket BIGINT, bits BINARY"
DISTINCT_SCHEMA = "stat STRING, tenant_id STRING, day STRING"


def thing_sets(points: DataFrame, tz: str = "UTC") -> DataFrame:
    """The things of each tenant and day as bitmaps, one for every 32,768 ids in use."""
    thing = F.col("thing_id").cast("bigint")
    return (points.groupBy("tenant_id", day_of(F.col("ts_ms"), tz).alias("day"), F.bitmap_bucket_number(thing).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(thing)).alias("bits")))


def merge_sets(sets: DataFrame, keys: list[str]) -> DataFrame:
    return sets.groupBy(*keys, "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))


def running_distincts(messages: DataFrame, folder: str, trigger: Trigger = "available",
                      points_of: Callable[[DataFrame], DataFrame] = dn_points_stream) -> DataFrame:
    """Exact cumulative distinct counts.

    Things are numbered closely, so each batch writes them as bitmaps per tenant
    and day.  Their union gives all counts of things, without any state.  Device
    numbers and components are too far apart for that: the state store keeps one
    row per statistic, group and member, so that each passes as new once, and
    every batch writes the number of its new members.  Both parts are streams of
    their own over ``messages``.
    """
    spark = messages.sparkSession
    points = points_of(messages)

    def write_things(batch: DataFrame, batch_id: int) -> None:
        sinks.write_folding(thing_sets(batch), f"{folder}/things", batch_id, THING_SET_SCHEMA,
                            lambda rows: merge_sets(rows, ["tenant_id", "day"]))

    start(points.select("tenant_id", "ts_ms", "thing_id"), write_things, f"{folder}/things-checkpoint", trigger)
    distincts = {stat: spec for stat, spec in RUNNING_DISTINCTS.items() if spec[1] != "thing_id"}
    members = member_first_seen(member_entries(points, distincts), ["stat", "tenant_id", "day", "member"])

    def write_members_seen(batch: DataFrame, batch_id: int) -> None:
        deltas = (batch.filter(F.col("is_new"))
                  .groupBy("stat", "tenant_id", "day").agg(F.count(F.lit(1)).alias("n")))
        sinks.write_deltas(deltas, f"{folder}/deltas", batch_id, ["stat", "tenant_id", "day"], DISTINCT_SCHEMA)

    start(members, write_members_seen, f"{folder}/checkpoint", trigger, output_mode="update")
    return distinct_totals(spark, folder)


def distinct_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The counts so far (``stat, tenant_id, day, n``) of :func:`running_distincts`."""
    totals = sinks.counter_totals(spark, f"{folder}/deltas", ["stat", "tenant_id", "day"], DISTINCT_SCHEMA)
    sets = sinks.read_batches(spark, f"{folder}/things", THING_SET_SCHEMA)
    for stat, (keys, member) in RUNNING_DISTINCTS.items():
        if member == "thing_id":
            counts = merge_sets(sets, keys).groupBy(*keys).agg(F.sum(F.bitmap_count("bits")).alias("n")).where("n IS NOT NULL")
            group = [(F.col(c) if c in keys else F.lit(None).cast("string")).alias(c) for c in ("tenant_id", "day")]
            totals = totals.unionByName(counts.select(F.lit(stat).alias("stat"), *group, "n"))
    return totals


MEMBER_SCHEMA = "set_key STRING, tenant_id STRING, day STRING, thing_id INT"


def write_members(messages: DataFrame, folder: str, trigger: Trigger = "available", prefix: str = DEFAULT_PREFIX,
                  points_of: Callable[[DataFrame], DataFrame] = dn_points_stream) -> DataFrame:
    """Things seen per tenant and day added to member sets; a member already
    stored is never added again (the state store remembers it)."""
    spark = messages.sparkSession
    p = points_of(messages).withColumn("day", day_of(F.col("ts_ms")))
    members = member_first_seen(p.select("tenant_id", "day", "thing_id"), ["tenant_id", "day", "thing_id"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.filter(F.col("is_new")).select(statistic_key("distinct_things_by_tenant_day", prefix, tenant=F.col("tenant_id"),
                                           day=F.col("day")).alias("set_key"), "tenant_id", "day", "thing_id")
        sinks.write_folding(keyed, f"{folder}/members", batch_id, MEMBER_SCHEMA)

    start(members, on_batch, f"{folder}/checkpoint", trigger, output_mode="update")
    return sinks.read_batches(spark, f"{folder}/members", MEMBER_SCHEMA).drop("batch_id")


# Arrival-time windows --------------------------------------------------------

#: Gauge family -> (grouping columns, member).
GAUGE_FAMILIES = {
    "active_dns": ([], "dn"),
    "active_things_by_tenant": (["tenant_id"], "thing_id"),
    "active_components_by_tenant": (["tenant_id"], "component_id"),
}

GAUGE_SCHEMA = "key STRING, value BIGINT, window_end TIMESTAMP"
#: Shuffle partitions of window batches, at most.  They keep no state, so adaptive execution joins small ones.
WINDOW_PARTITIONS = 400
SLOT_SCHEMA = "family STRING, slot TIMESTAMP, tenant_id STRING, member STRING, slot_day STRING"


def slot_members(points: DataFrame, families: dict, length: str | int, slide: str | int,
                 time_col: str = "arrival_time") -> DataFrame:
    """One row per point and family, with the start of the point's slot.

    Slots are ``gcd(length, slide)`` long: every time inside a slot belongs
    to the same windows, so a window's members are the union of the members
    of its slots.
    """
    g_us = gcd(duration_seconds(length), duration_seconds(slide)) * 1_000_000
    t = F.unix_micros(F.col(time_col))
    spec = [F.struct(F.lit(fam).alias("family"),
                     (F.col("tenant_id") if "tenant_id" in keys else F.lit(None).cast("string")).alias("tenant_id"),
                     F.col(member).cast("string").alias("member"))
            for fam, (keys, member) in families.items()]
    rows = points.select(F.timestamp_micros(t - F.pmod(t, F.lit(g_us))).alias("slot"),
                         F.explode(F.array(*spec)).alias("e"))
    return rows.select("e.family", "slot", "e.tenant_id", "e.member")


def windows_of_slots(members: DataFrame, length: str | int, slide: str | int) -> DataFrame:
    """Distinct members per window and group from slot members:
    ``family, window_start, window_end, tenant_id, n``."""
    slots = members.withColumn("slot", F.unix_micros("slot"))
    counted = count_members(slots, "member", ["family", "tenant_id"], "n", duration_seconds(length), duration_seconds(slide))
    return counted.select("family", "window_start", "window_end", "tenant_id", "n")


def window_counts(messages: DataFrame, folder: str, trigger: Trigger = "available",
                  points_of: Callable[[DataFrame], DataFrame] = dn_points_stream,
                  families: dict = GAUGE_FAMILIES, length: str | int = "30 seconds",
                  slide: str | int = "5 seconds", prefix: str = DEFAULT_PREFIX,
                  gauge_keys: bool = True) -> DataFrame:
    """Exact distinct members per arrival-time window, kept as a stream.

    Each batch writes the distinct members of its slots under its batch id.  A
    window's members are the union of its slots' members, so window counts are
    an aggregation over that table.  Nothing is kept in state and no row is too
    late: members that several batches hold count once.  With ``gauge_keys``
    each batch also writes the current values of the windows it touched
    (store key, value, window end).  Returns the window table
    ``family, window_start, window_end, tenant_id, n``.  Families named in
    the store-key templates get their templated key; others are keyed by
    ``prefix`` plus the family name.
    """
    spark = messages.sparkSession
    length_us = duration_seconds(length) * 1_000_000
    members = slot_members(points_of(messages), families, length, slide)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.distinct().withColumn("slot_day", day_of(F.unix_millis("slot")))
        sinks.write_batch_by(fresh, f"{folder}/slots", batch_id, "slot_day")
        if not gauge_keys:
            return
        stored = sinks.read_batches(spark, f"{folder}/slots", SLOT_SCHEMA)
        new = stored.filter(F.col("batch_id") == batch_id)
        bounds = new.agg(F.min(F.unix_micros("slot")), F.max(F.unix_micros("slot"))).first()
        if bounds[0] is None:
            sinks.write_latest(spark.createDataFrame([], GAUGE_SCHEMA), f"{folder}/gauges", batch_id, ["key"], GAUGE_SCHEMA, ["window_end"])
            return
        # Windows touched by this batch, recounted from the slots they span.
        touched = windows_of_slots(new, length, slide).select("family", "window_end", "tenant_id")
        lo, hi = bounds[0] - length_us, bounds[1] + length_us
        # Slot days (UTC) the touched windows can reach, for partition pruning.
        day_us = 86_400_000_000
        days = [str(datetime.date(1970, 1, 1) + datetime.timedelta(days=d)) for d in range(lo // day_us, hi // day_us + 1)]
        span = stored.filter(F.col("slot_day").isin(days) & (F.col("batch_id") <= batch_id)
                             & (F.unix_micros("slot") > lo) & (F.unix_micros("slot") < hi))
        counted = windows_of_slots(span.drop("batch_id", "slot_day"), length, slide).alias("c")
        t = touched.alias("t")
        # Null-safe on tenant_id: families counted across all tenants have none.
        same_window = ((F.col("c.family") == F.col("t.family")) & (F.col("c.window_end") == F.col("t.window_end"))
                       & F.col("c.tenant_id").eqNullSafe(F.col("t.tenant_id")))
        current = counted.join(t, same_window, "left_semi")
        key = None
        for fam in families:
            k = (statistic_key(fam, prefix, tenant=F.col("tenant_id")) if fam in KEY_TEMPLATES
                 else F.lit(prefix + fam))
            key = F.when(F.col("family") == fam, k) if key is None else key.when(F.col("family") == fam, k)
        sinks.write_latest(current.select(key.alias("key"), F.col("n").cast("bigint").alias("value"), "window_end"),
                           f"{folder}/gauges", batch_id, ["key"], GAUGE_SCHEMA, ["window_end"])

    with shuffle_partitions(spark, WINDOW_PARTITIONS):
        start(members, on_batch, f"{folder}/checkpoint", trigger)
    stored = sinks.read_batches(spark, f"{folder}/slots", SLOT_SCHEMA).drop("batch_id", "slot_day")
    return windows_of_slots(stored, length, slide)


def gauges(spark: SparkSession, folder: str) -> DataFrame:
    """Latest value of every gauge key a window job wrote: the value from the
    latest window end (a tenant idle since keeps its last value)."""
    return sinks.latest_values(spark, f"{folder}/gauges", ["key"], GAUGE_SCHEMA, ["window_end"])


# Parse once, then stream the points -----------------------------------------

POINTS_SCHEMA = ("kafka_partition INT, kafka_offset BIGINT, pos INT, tenant_id STRING, thing_id INT, "
                 "component_id BIGINT, dn STRING, ts_ms BIGINT, metric STRING, raw_value STRING, "
                 "arrival_time TIMESTAMP")


def ingest_points(messages: DataFrame, classify: Callable[[DataFrame], DataFrame], folder: str,
                  trigger: Trigger = "available", prefix: str = DEFAULT_PREFIX) -> StreamingQuery:
    """Parse each micro-batch once into points, rejects and counter deltas.

    ``classify`` turns a batch of messages into a classified frame (points
    with a NULL ``reason``, rejects with theirs).  The batch is persisted
    after parsing and written three ways under its batch id: ``points``
    (read by later streams with :func:`read_points`), ``rejects`` and the
    five counters' ``deltas`` as store keys.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify(batch).persist()
        try:
            points = classified.filter(F.col("reason").isNull()).select(
                *[c.split(" ")[0] for c in POINTS_SCHEMA.split(", ")])
            sinks.write_batch(points, f"{folder}/points", batch_id)
            sinks.write_batch(classified.filter(F.col("reason").isNotNull())
                              .select("kafka_partition", "kafka_offset", "pos", "reason", "raw", "arrival_time",
                                      *[c for c in reg.KEY if c in classified.columns]),
                              f"{folder}/rejects", batch_id)
            sinks.write_deltas(rendered(counter_deltas(points, KEY_COUNTERS), prefix), f"{folder}/deltas", batch_id, ["key"], "key STRING")
        finally:
            classified.unpersist()

    return start(messages, on_batch, f"{folder}/checkpoint", trigger)


def read_points(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The points written by :func:`ingest_points`, read as a stream.  A
    replayed ingest batch rewrites its points; the distinct and window
    streams keep members in state, so reading them twice changes nothing."""
    reader = spark.readStream.schema(f"{POINTS_SCHEMA}, batch_id BIGINT").format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(f"{folder}/points").drop("batch_id")


def ingest_counter_totals(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.counter_totals(spark, f"{folder}/deltas", ["key"], "key STRING").select(
        "key", F.col("n").alias("value"))


def same(df: DataFrame) -> DataFrame:
    return df


# Usage statistics of plain messages -------------------------------------------

#: Running distinct count -> name of its store key.
DISTINCT_KEYS = {"dns": "distinct_dns", "things": "distinct_things", "things_day": "distinct_things_by_day",
                 "things_tenant_day": "distinct_things_by_tenant_day",
                 "components_tenant_day": "distinct_components_by_tenant_day"}
#: Gauges of the lighter statistics -> (grouping columns, member).
LIGHT_GAUGES = {"unique:dn": ([], "dn"), "unique:thingid": ([], "thing_id")}


def plain_ingest(messages: DataFrame, registry: DataFrame, folder: str, trigger: Trigger, prefix: str,
                 max_files: int = 10_000) -> DataFrame:
    """Start the ingest of plain messages and return its points as a stream."""
    spark = messages.sparkSession
    # An empty batch, so that the points can be read before the first one is written.
    sinks.write_batch(spark.createDataFrame([], POINTS_SCHEMA), f"{folder}/points", -1)
    ingest_points(messages, lambda batch: plain.classify_plain_samples(plain.parse_envelopes(batch), registry), folder,
                  trigger, prefix)
    return read_points(spark, folder, max_files)


def statistics_job(messages: DataFrame, registry: DataFrame, folder: str, trigger: Trigger = "available",
                   prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """All thirteen statistics of a plain message stream, resolved through a registry table.

    Messages are parsed once by an ingest stream (points, rejects, counter
    deltas); exact distincts, member sets and window gauges are streams over
    the stored points, each with its own checkpoint.  With an interval as
    trigger all of them keep running (``spark.streams.active``), and
    :func:`statistics` gives the values so far at any time.
    """
    points = plain_ingest(messages, registry, f"{folder}/ingest", trigger, prefix)
    running_distincts(points, f"{folder}/distincts", trigger, points_of=same)
    write_members(points, f"{folder}/members", trigger, prefix, points_of=same)
    window_counts(points, f"{folder}/windows", trigger, points_of=same, prefix=prefix)
    return statistics(messages.sparkSession, folder, prefix)


def statistics(spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The current ``key, value`` rows of a statistics job."""
    distincts = distinct_totals(spark, f"{folder}/distincts")
    names = F.create_map(*[F.lit(x) for pair in DISTINCT_KEYS.items() for x in pair])
    keyed = render_keys(distincts.select(names[F.col("stat")].alias("stat"), "tenant_id", "day",
                                         F.lit(None).cast("bigint").alias("component_id"), "n"), prefix)
    return (ingest_counter_totals(spark, f"{folder}/ingest").unionByName(keyed)
            .unionByName(gauges(spark, f"{folder}/windows").select("key", "value")))


def light_statistics_job(messages: DataFrame, registry: DataFrame, folder: str, trigger: Trigger = "available",
                         prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Four counters, and the distinct dns and things of the latest 5-second arrival interval with points.

    Runs on like :func:`statistics_job` when the trigger is an interval;
    :func:`light_statistics` gives the values so far.
    """
    points = plain_ingest(messages, registry, f"{folder}/ingest", trigger, prefix)
    window_counts(points, f"{folder}/intervals", trigger, points_of=same, families=LIGHT_GAUGES,
                  length="5 seconds", slide="5 seconds", prefix=prefix)
    return light_statistics(messages.sparkSession, folder, prefix)


def light_statistics(spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The current ``key, value`` rows of a light statistics job."""
    counters = ingest_counter_totals(spark, f"{folder}/ingest").filter(~F.col("key").startswith(f"{prefix}total:dp:compid:"))
    return counters.unionByName(gauges(spark, f"{folder}/intervals").select("key", "value"))


# Monitor --------------------------------------------------------------------

ALARM_SCHEMA = ("rule_id BIGINT, kafka_partition INT, kafka_offset BIGINT, pos INT, tenant_id STRING, "
                "thing_id INT, component_id BIGINT, dn STRING, metric STRING, value DOUBLE, ts_ms BIGINT")


#: Counters that a monitor keeps.
MONITOR_COUNTERS = {stat: keys for stat, keys in KEY_COUNTERS.items() if stat != "points_by_component"}


def _monitor(messages: DataFrame, folder: str, trigger: Trigger, find_alarms: Callable[[DataFrame], DataFrame],
             body: Column, alarm_key: str, prefix: str, publish: Callable[[DataFrame], None] | None) -> None:
    """DN messages parsed once per batch, feeding counters, rejects and alarms.

    Each batch is persisted after parsing; from it the job writes three
    tables under the batch id: the rejects, the counters' deltas per store key,
    and the alarms that ``find_alarms`` makes of its readings, each stored with
    its message (``key``, ``message``).
    """
    spark = messages.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        classified = env.classify_dn_samples(env.parse_dn_envelopes(batch)).persist()
        try:
            points = env.points_of(classified)
            sinks.write_batch(env.rejects_of(classified), f"{folder}/rejects", batch_id)
            sinks.write_deltas(rendered(counter_deltas(points, MONITOR_COUNTERS), prefix), f"{folder}/counters", batch_id,
                               ["key"], "key STRING")
            found = find_alarms(to_readings(points)).select("*", F.lit(alarm_key).alias("key"), body.alias("message"))
            sinks.write_batch(found, f"{folder}/alarms", batch_id)
            if publish is not None:
                written = spark.read.parquet(f"{folder}/alarms/batch_id={batch_id}")
                publish(written.select("key", F.col("message").alias("value")))
        finally:
            classified.unpersist()

    start(messages, on_batch, f"{folder}/checkpoint", trigger)


def monitor_job(messages: DataFrame, rules: DataFrame, folder: str, trigger: Trigger = "available",
                alarm_key: str = "bullet", prefix: str = DEFAULT_PREFIX, reload_rules: bool = False,
                rules_loader: Callable[[], DataFrame] | None = None,
                publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Counters, rejects and threshold alarms of a DN message stream.

    ``publish`` (for example a call of ``alarms.publish_alarm_messages`` for a
    Kafka topic) also receives each batch's messages.  Rules are a snapshot
    taken at start, or reloaded per batch with ``reload_rules`` and
    ``rules_loader``.  Returns all alarms written.
    """
    snapshot = alarm_ops.prepare_rules(rules)

    def find_alarms(readings: DataFrame) -> DataFrame:
        fresh = reload_rules and rules_loader is not None
        return alarm_ops.detect_prepared(readings, alarm_ops.prepare_rules(rules_loader()) if fresh else snapshot)

    _monitor(messages, folder, trigger, find_alarms, alarm_ops.message_body(), alarm_key, prefix, publish)
    return sinks.read_batches(messages.sparkSession, f"{folder}/alarms", ALARM_SCHEMA).drop("batch_id")


def evaluator_monitor_job(messages: DataFrame, snapshot: DataFrame, make_evaluator: Callable[[], evaluators.Evaluator],
                          folder: str, trigger: Trigger = "available", alarm_key: str = "bullet",
                          prefix: str = DEFAULT_PREFIX, publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """The monitor with a caller's evaluator in place of threshold rules.

    The evaluator sees every reading once, with all rules of the rule-store
    ``snapshot`` taken at start.  Returns all alarms written.
    """
    rules = evaluators.rule_list(snapshot)
    _monitor(messages, folder, trigger, lambda readings: evaluators.evaluate_readings(readings, rules, make_evaluator),
             alarm_ops.message_body(["rule_key", "level", *alarm_ops.MESSAGE_FIELDS[1:]]), alarm_key, prefix, publish)
    return sinks.read_batches(messages.sparkSession, f"{folder}/alarms", evaluators.ALARM_SCHEMA).drop("batch_id")


def monitor_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The alarm messages a monitor job wrote (``key, value``), one per alarm."""
    return sinks.read_batches(spark, f"{folder}/alarms", "key STRING, message STRING").select(
        "key", F.col("message").alias("value"))


def monitor_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of a monitor's counters per store key (``key, n``)."""
    return sinks.counter_totals(spark, f"{folder}/counters", ["key"], "key STRING")


PLAIN_POINT_SCHEMA = ("kafka_partition INT, kafka_offset BIGINT, pos INT, tenant_id STRING, thing_id INT, "
                      "component_id BIGINT, dn STRING, ts_ms BIGINT, metric STRING, raw_value STRING, source STRING")
ANSWER_SCHEMA = "tenant_id STRING, dsn STRING, metric STRING, dn STRING, found BOOLEAN, asked_at TIMESTAMP"


def plain_points_job(messages: DataFrame, registry: DataFrame, resolve: Callable[[DataFrame], DataFrame], folder: str,
                     trigger: Trigger = "available", ask_again_after: str | int = "1 day") -> DataFrame:
    """Points of plain messages, looking up the device numbers that the registry lacks.

    ``resolve`` answers a table of keys with ``dn`` and ``found``, for example
    through ``registry.resolve_misses_with`` and a lookup service.  Answers are
    stored under the batch id, and found ones serve all later batches and restarts
    as further registry entries (see :func:`found_answers`).  A key that the service
    does not know is asked for again when a sample needs it ``ask_again_after`` the
    last time, and one whose request failed in the next batch.  Samples that stay unresolved go to ``rejects``.
    ``source`` says where a point's device number came from.
    """
    spark = messages.sparkSession
    stored = registry.select(*reg.KEY, "dn", F.lit("registry").alias("source"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        envelopes = plain.parse_envelopes(batch).persist()
        try:
            asked = sinks.read_batches(spark, f"{folder}/answers", ANSWER_SCHEMA).where(F.col("batch_id") < batch_id).where(
                F.col("found") | (F.unix_seconds("asked_at") > F.unix_seconds(F.current_timestamp()) - duration_seconds(ask_again_after)))
            missing = reg.registry_misses(reg.lookup_device_numbers(plain.plain_samples(envelopes), stored))
            answers = resolve(missing.join(asked, reg.KEY, "left_anti"))
            found = F.col("found")
            answered = answers.where(found.isNotNull()).select(*reg.KEY, F.when(found, F.col("dn")).alias("dn"), found,
                                                               F.current_timestamp().alias("asked_at"))
            sinks.write_batch(answered, f"{folder}/answers", batch_id)
            looked_up = found_answers(spark, folder).select(*reg.KEY, "dn", F.lit("lookup").alias("source"))
            classified = plain.classify_plain_samples(envelopes, stored.unionByName(looked_up))
            names = [c.split(" ")[0] for c in PLAIN_POINT_SCHEMA.split(", ")]
            sinks.write_batch(classified.where("reason IS NULL").select(*names), f"{folder}/points", batch_id)
            sinks.write_batch(plain.rejects_of(classified), f"{folder}/rejects", batch_id)
        finally:
            envelopes.unpersist()

    start(messages, on_batch, f"{folder}/checkpoint", trigger)
    return sinks.read_batches(spark, f"{folder}/points", PLAIN_POINT_SCHEMA).drop("batch_id")


def found_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that a plain points job looked up with success, and their ``dn``."""
    return sinks.read_batches(spark, f"{folder}/answers", ANSWER_SCHEMA).where("found").drop("batch_id", "asked_at")


LATEST_SCHEMA = ("tenant_id STRING, dn STRING, metric STRING, ts_ms BIGINT, arrival_time TIMESTAMP, kafka_partition INT, "
                 "kafka_offset BIGINT, pos INT, raw_value STRING")


def latest_readings(messages: DataFrame, folder: str, trigger: Trigger = "available",
                    points_of: Callable[[DataFrame], DataFrame] = dn_points_stream) -> DataFrame:
    """The current value of every sensor.

    Each batch writes its latest point per series under its batch id; the
    latest of these is the current one, in whatever order batches come.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write_folding(sensors.latest_points(batch), f"{folder}/latest", batch_id, LATEST_SCHEMA, sensors.latest_points)

    start(points_of(messages), on_batch, f"{folder}/checkpoint", trigger)
    return sensors.latest_readings(sinks.read_batches(messages.sparkSession, f"{folder}/latest", LATEST_SCHEMA))


def run_stream_transform(messages: DataFrame, transform: Callable[[DataFrame], DataFrame], folder: str,
                         trigger: Trigger = "available") -> DataFrame | StreamingQuery:
    """Attach a caller's transform to a message stream and write each batch
    of its output under the batch id.  With ``"available"`` returns the
    output table; with an interval returns the running query."""
    spark = messages.sparkSession
    out = transform(messages)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, f"{folder}/output", batch_id)

    query = start(out, on_batch, f"{folder}/checkpoint", trigger)
    if trigger != "available":
        return query
    return spark.read.schema(out.schema).parquet(f"{folder}/output")
