"""Reports on single sensors and devices: last signs of life, silence, states, latest values and unusual readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions import device_numbers as dnf
from sensorium.functions.time import day_of
from sensorium.functions.values import parse_number, round_half_up
from sensorium.operators.activity import duration_seconds
from sensorium.session import checkpoint_root

#: A sensor's series: its device number under a tenant, and the metric (NULL is a metric of its own).
SERIES = ["tenant_id", "dn", "metric"]
#: Scales the median distance to the standard deviation of normally distributed values.
NORMAL_SCALE = 0.6745


def sensor_status(registry: DataFrame, points: DataFrame) -> DataFrame:
    """Every device number that the registry holds or that sent points, with its last arrival.

    Registry entries and points meet in one aggregation by device number, which
    counts map-side, so a busy sensor adds one row per task.
    """
    known = registry.select(dnf.base64_dn_to_hex(F.col("dn")).alias("dn"), F.lit(True).alias("registered"),
                            F.lit(0).alias("point"), F.lit(None).cast("timestamp").alias("arrival_time"))
    heard = points.select("dn", F.lit(False).alias("registered"), F.lit(1).alias("point"), "arrival_time")
    status = known.where(F.col("dn").isNotNull()).union(heard).groupBy("dn").agg(
        F.max("registered").alias("registered"), F.sum("point").alias("points"),
        F.max("arrival_time").alias("last_arrival"))
    return status.select("dn", dnf.thing_of(F.col("dn")).alias("thing_id"),
                         dnf.component_of(F.col("dn")).alias("component_id"), "registered", "points", "last_arrival")


def latest_points(points: DataFrame) -> DataFrame:
    """The point with the greatest event time of each series, the last to arrive among equals.

    Keeps the columns that decide, so that results of several batches can be
    put together and reduced again.
    """
    order = ["ts_ms", "arrival_time", "kafka_partition", "kafka_offset", "pos"]
    latest = F.max_by(F.struct(*order, "raw_value"), F.struct(*order)).alias("latest")
    return points.groupBy(*SERIES).agg(latest).select(*SERIES, "latest.*")


def latest_readings(points: DataFrame) -> DataFrame:
    """The latest text and number of each series."""
    return latest_points(points).select(
        *SERIES, "ts_ms", "raw_value", round_half_up(parse_number(F.col("raw_value"))).alias("value"), "arrival_time")


def is_finite(value: Column) -> Column:
    """True for a number that is neither NULL, NaN nor infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def with_median(rows: DataFrame, value: str, name: str) -> DataFrame:
    """``rows`` with the exact median of ``value`` per ``series``, each row counting ``n`` times, and the series' ``total``.

    Readings are counted per whole number first.  Only values that share theirs
    with the median are put in order, so a busy sensor is not sorted in one task.
    """
    held, before, total = F.col("held"), F.col("before"), F.col("total")
    lower, upper = F.floor((total + 1) / 2), F.floor(total / 2) + 1
    series = Window.partitionBy("series")
    counts = rows.groupBy("series", F.floor(value).alias("whole")).agg(F.sum("n").alias("held"))
    middle = (counts.withColumns({"before": F.sum("held").over(series.orderBy("whole")) - held, "total": F.sum("held").over(series)})
              .where((before < upper) & (before + held >= lower)))
    upto = before + F.sum("n").over(Window.partitionBy("series", "whole").orderBy("near"))
    near = (rows.select("series", F.col(value).alias("near"), "n", F.floor(value).alias("whole"))
            .join(middle, ["series", "whole"]).withColumn("upto", upto))
    at = lambda place: F.min(F.when(F.col("upto") >= place, F.col("near")))
    return rows.join(near.groupBy("series", "total").agg(((at(lower) + at(upper)) / 2).alias(name)), "series")


def unusual_readings(readings: DataFrame, limit: float = 3.5, min_readings: int = 20) -> DataFrame:
    """Readings whose distance from their series' median is large beside the median distance.

    ``score`` is that ratio, scaled so that it reads like standard deviations.
    Series with fewer than ``min_readings`` finite readings, or whose readings
    mostly equal the median, give no rows.  Medians are taken over counts of
    different values; no series is gathered in memory.
    """
    # As one column, so that series without a metric find their like in joins.
    finite = readings.where(is_finite(F.col("value"))).withColumn("series", F.struct(*SERIES))
    # Both medians read their rows three times, hence the checkpoints.
    checkpoint_root(readings.sparkSession)
    values = finite.groupBy("series", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    around = with_median(values, "value", "median").where(F.col("total") >= min_readings).drop("total")
    around = around.withColumn("distance", F.abs(F.col("value") - F.col("median"))).checkpoint()
    around = with_median(around, "distance", "mad")
    score = F.lit(NORMAL_SCALE) * (F.col("value") - F.col("median")) / F.col("mad")
    unusual = around.where("mad > 0").withColumn("score", score).where(F.abs("score") > limit)
    return (finite.join(unusual.select("series", "value", "median", "score"), ["series", "value"])
            .select("kafka_partition", "kafka_offset", "pos", *SERIES, "ts_ms", "value", "median", "score"))


def device_outages(arrivals: DataFrame, until: Column, min_silence: str | int = "24 hours") -> DataFrame:
    """Times over ``min_silence`` between two arrivals of a device, or from its last arrival to ``until``.

    ``overlapping`` counts the outages of the tenant's other devices at the same time.
    Arrivals are first reduced to the first and last of each slot as long as
    ``min_silence``; no outage fits into one, so busy devices leave few rows.
    """
    longest, device = 1_000_000 * duration_seconds(min_silence), ["tenant_id", "thing_id"]
    t = F.unix_micros("arrival_time")
    slots = (arrivals.groupBy(*device, F.floor(t / F.lit(longest)).alias("slot")).agg(F.min(t).alias("first"), F.max(t).alias("last"))
             .withColumn("ended", F.lead("first").over(Window.partitionBy(*device).orderBy("slot"))))
    outages = (slots.select(*device, F.col("last").alias("start"), "ended", F.coalesce("ended", F.unix_micros(until)).alias("end"))
               .where(F.col("end") - F.col("start") > longest))
    # An outage overlaps those that began before its end, less those that ended by its start, less itself.
    changes = outages.select("tenant_id", F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("began"), F.lit(0).alias("over")),
                                                            F.struct(F.col("end").alias("at"), F.lit(0).alias("began"), F.lit(1).alias("over")))).alias("c"))
    times = (changes.groupBy("tenant_id", "c.at").agg(F.sum("c.began").alias("began"), F.sum("c.over").alias("over"))
             .withColumn("slot", F.floor(F.col("at") / F.lit(longest))))
    earlier = Window.partitionBy("tenant_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = times.groupBy("tenant_id", "slot").agg(F.sum("began").alias("began"), F.sum("over").alias("over")).select(
        "tenant_id", "slot", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in ("began", "over")])
    within = Window.partitionBy("tenant_id", "slot").orderBy("at")
    upto = times.join(before, ["tenant_id", "slot"]).select(
        "tenant_id", "at", (F.col("began_earlier") + F.sum("began").over(within) - F.col("began")).alias("begun"),
        (F.col("over_earlier") + F.sum("over").over(within)).alias("finished"))
    return (outages.join(upto.select("tenant_id", F.col("at").alias("end"), "begun"), ["tenant_id", "end"])
            .join(upto.select("tenant_id", F.col("at").alias("start"), "finished"), ["tenant_id", "start"])
            .select(*device, F.timestamp_micros("start").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"),
                    (F.col("begun") - F.col("finished") - 1).alias("overlapping")))


DAY_MS = 86_400_000


def state_durations(history: DataFrame, metrics: list[str], max_gap: str | int = "24 hours") -> DataFrame:
    """Time that each sensor spent in each state per UTC day; a state is the raw value, and lasts until the next one.

    After a gap longer than ``max_gap`` the state is unknown, and the gap does not count.
    The next time is sought within the day first, then among the first times of the
    days, so a sensor with very many readings is spread over tasks by day.
    """
    order = F.struct("arrival_time", "topic", "kafka_partition", "kafka_offset", "pos")
    rows = (history.where(F.col("raw_value").isNotNull() & F.col("metric").isin(metrics))
            .groupBy(*SERIES, "ts_ms").agg(F.max_by("raw_value", order).alias("state")).withColumn("at_day", F.floor(F.col("ts_ms") / DAY_MS)))
    days = (rows.groupBy(*SERIES, "at_day").agg(F.min("ts_ms").alias("first"))
            .withColumn("next_day", F.lead("first").over(Window.partitionBy(*SERIES).orderBy("at_day"))).drop("first"))
    in_day = F.lead("ts_ms").over(Window.partitionBy(*SERIES, "at_day").orderBy("ts_ms"))
    spans = (rows.withColumn("next", in_day).join(days, [*SERIES, "at_day"]).withColumn("end", F.coalesce("next", "next_day"))
             .where(F.col("end") - F.col("ts_ms") <= 1000 * duration_seconds(max_gap)))
    daily = spans.withColumn("on_day", F.explode(F.sequence("at_day", F.floor((F.col("end") - 1) / DAY_MS))))
    start = F.col("on_day") * DAY_MS
    lasted = F.least("end", start + DAY_MS) - F.greatest("ts_ms", start)
    return daily.groupBy(*SERIES, day_of(start).alias("day"), "state").agg(F.sum(lasted).alias("duration_ms"))
