"""Activity over arrival time: sliding-window gauges and per-interval distincts.

Windows are ``[end - length, end)`` with ``end`` a multiple of ``slide`` since
the epoch, so a point belongs to every window whose span contains its time
(``length / slide`` of them).  The event's own ``ts_ms`` plays no part: device
clocks are unreliable, the arrival time is the broker's.

Instead of copying every point into each of its windows, points are first
reduced to distinct members per slot of ``gcd(length, slide)`` (all times in
one slot belong to the same windows).  If these are few, the members are copied
into each.  Otherwise a member adds one where a stretch
of its windows begins and takes one away behind the end; running sums of these
changes are the counts.  A long window with a short slide costs no more rows
than a short one.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_US = 1_000_000
#: Windows whose counts are summed up in one go.
PART_WINDOWS = 5_000
#: Up to so many windows per slot, copying members into each costs less than the further shuffle of running sums.
MOST_COPIES = 8


def duration_seconds(duration: str | int) -> int:
    """Seconds of a duration such as ``"30 seconds"``, ``"1 hour"`` or an int."""
    if isinstance(duration, int):
        return duration
    amount, _, unit = duration.strip().partition(" ")
    unit = unit.strip().lower().rstrip("s") or "second"
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(amount) * factor


def window_ends(time_us: Column, length_s: int, slide_s: int) -> Column:
    """Array of the end times (epoch µs) of every window containing ``time_us``."""
    g = gcd(length_s, slide_s) * _US
    length, slide = length_s * _US, slide_s * _US
    slot = time_us - F.pmod(time_us, F.lit(g))
    first = slot + g
    first_end = first + F.pmod(F.lit(slide) - F.pmod(first, F.lit(slide)), F.lit(slide))
    return F.sequence(first_end, slot + length, F.lit(slide))


def count_members(slots: DataFrame, member: str, keys: list[str], out: str, length_s: int, slide_s: int) -> DataFrame:
    """Different ``member`` values per window and ``keys``, from rows whose ``slot`` (epoch µs) starts a slot.

    Repeated rows count once, NULL members never.  Windows are numbered and
    dealt to parts of equal length in time.  Every stretch ends with its part,
    so a part is counted alone and the busiest group still spreads over tasks.
    """
    slide = slide_s * _US
    per_part = max(PART_WINDOWS, length_s // slide_s + 1)
    slot = F.col("slot")
    first = F.ceil((slot + F.lit(gcd(length_s, slide_s) * _US)) / F.lit(slide)).alias("_first")
    last = F.floor((slot + F.lit(length_s * _US)) / F.lit(slide)).alias("_last")
    part_of = lambda window: F.floor(F.col(window) / F.lit(per_part))
    # A slot between two windows, when they leave gaps, has its first window behind its last.
    parts = (slots.where(F.col(member).isNotNull()).select(*keys, member, first, last).where("_first <= _last")
             .select("*", F.explode(F.sequence(part_of("_first"), part_of("_last"))).alias("_part")))
    begin = F.greatest("_first", F.col("_part") * per_part)
    end = F.least(F.col("_last") + 1, (F.col("_part") + 1) * per_part)
    # Windows that the member's earlier slots cover already are left out.
    earlier = F.lag("_end").over(Window.partitionBy(*keys, member, "_part").orderBy("_end", "_begin"))
    added = (parts.select(*keys, member, "_part", begin.alias("_begin"), end.alias("_end"))
             .withColumn("_begin", F.greatest("_begin", earlier)).where("_begin < _end"))
    change = F.explode(F.array(F.struct(F.col("_begin").alias("at"), F.lit(1).alias("by")),
                               F.struct(F.col("_end").alias("at"), F.lit(-1).alias("by")))).alias("_c")
    changes = (added.select(*keys, "_part", change).groupBy(*keys, "_part", F.col("_c.at").alias("_at"))
               .agg(F.sum("_c.by").alias("_by")).where("_by != 0"))
    in_time = Window.partitionBy(*keys, "_part").orderBy("_at")
    runs = changes.select(*keys, "_at", F.sum("_by").over(in_time).alias(out), F.lead("_at").over(in_time).alias("_next"))
    windows = runs.where(F.col(out) > 0).select(*keys, out, F.explode(F.sequence(F.col("_at"), F.col("_next") - 1)).alias("_window"))
    window_end = F.col("_window") * slide
    return windows.select(F.timestamp_micros(window_end - length_s * _US).alias("window_start"),
                          F.timestamp_micros(window_end).alias("window_end"), *keys, out)


def active_counts(points: DataFrame, member: str, keys: list[str], out: str,
                  length: str | int = "30 seconds", slide: str | int = "5 seconds",
                  time_col: str = "arrival_time", approx_rsd: float | None = None) -> DataFrame:
    """Number of different ``member`` values per window (and ``keys``).

    One row per window and key with at least one member; empty windows and
    idle keys have no row.  With ``approx_rsd`` the count is a HyperLogLog++
    estimate, otherwise exact.
    """
    length_s, slide_s = duration_seconds(length), duration_seconds(slide)
    g_us = gcd(length_s, slide_s) * _US
    t = F.unix_micros(F.col(time_col))
    slots = points.select(*keys, member, (t - F.pmod(t, F.lit(g_us))).alias("slot")).distinct()
    if approx_rsd is None and not slide_s <= length_s <= MOST_COPIES * slide_s:
        return count_members(slots, member, keys, out, length_s, slide_s)
    ends = slots.select(*keys, member, F.explode(window_ends(F.col("slot"), length_s, slide_s)).alias("_end"))
    count = F.count_distinct(member) if approx_rsd is None else F.approx_count_distinct(member, approx_rsd)
    agg = ends.groupBy("_end", *keys).agg(count.alias(out))
    return agg.select(F.timestamp_micros(F.col("_end") - length_s * _US).alias("window_start"),
                      F.timestamp_micros("_end").alias("window_end"), *keys, out)


def active_dns(points: DataFrame, length="30 seconds", slide="5 seconds", time_col="arrival_time") -> DataFrame:
    return active_counts(points, "dn", [], "active_dns", length, slide, time_col)


def active_things_by_tenant(points: DataFrame, length="30 seconds", slide="5 seconds",
                            time_col="arrival_time") -> DataFrame:
    return active_counts(points, "thing_id", ["tenant_id"], "active_things", length, slide, time_col)


def active_components_by_tenant(points: DataFrame, length="30 seconds", slide="5 seconds",
                                time_col="arrival_time") -> DataFrame:
    return active_counts(points, "component_id", ["tenant_id"], "active_components", length, slide, time_col)


def approx_active_things_by_tenant(points: DataFrame, length="30 seconds", slide="5 seconds",
                                   time_col="arrival_time", rsd: float = 0.02) -> DataFrame:
    return active_counts(points, "thing_id", ["tenant_id"], "active_things", length, slide, time_col, rsd)


def interval_distincts(points: DataFrame, member: str, out: str, interval: str | int = "5 seconds",
                       time_col: str = "arrival_time") -> DataFrame:
    """Different ``member`` values per tumbling interval of arrival time, the
    table form of a per-micro-batch distinct count."""
    step = duration_seconds(interval) * _US
    t = F.unix_micros(F.col(time_col))
    start = t - F.pmod(t, F.lit(step))
    agg = points.groupBy(start.alias("_start")).agg(F.count_distinct(member).alias(out))
    return agg.select(F.timestamp_micros("_start").alias("batch_start"),
                      F.timestamp_micros(F.col("_start") + step).alias("batch_end"), out)


def batch_distinct_dns(points: DataFrame, interval="5 seconds", time_col="arrival_time") -> DataFrame:
    return interval_distincts(points, "dn", "distinct_dns", interval, time_col)


def batch_distinct_things(points: DataFrame, interval="5 seconds", time_col="arrival_time") -> DataFrame:
    return interval_distincts(points, "thing_id", "distinct_things", interval, time_col)


def gauge_snapshot(points: DataFrame, as_of, length: str | int = "30 seconds", slide: str | int = "5 seconds",
                   time_col: str = "arrival_time") -> DataFrame:
    """Activity gauges per tenant as of a time, 0 for known but idle tenants.

    Known tenants are those with any point at or before ``as_of``; the window
    is the one ending at ``as_of`` rounded down to a multiple of ``slide``.
    """
    length_us, slide_us = duration_seconds(length) * _US, duration_seconds(slide) * _US
    as_of_us = F.unix_micros(F.lit(as_of).cast("timestamp"))
    end = as_of_us - F.pmod(as_of_us, F.lit(slide_us))
    t = F.unix_micros(F.col(time_col))
    recent = (t >= end - length_us) & (t < end)
    # One pass: every known tenant is a group, and the distinct counts only
    # see its points inside the window (NULL members are not counted).
    return (points.filter(t <= as_of_us)
            .groupBy("tenant_id")
            .agg(F.count_distinct(F.when(recent, F.col("thing_id"))).cast("bigint").alias("active_things"),
                 F.count_distinct(F.when(recent, F.col("component_id"))).cast("bigint").alias("active_components")))
