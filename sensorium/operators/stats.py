"""Usage statistics over points: counters, exact and approximate distinct
counts, and last-seen counts.

Every statistic is a hash aggregation with a map-side partial step, so a hot
tenant or day only adds rows to partial aggregates, never a long task.
Distinct counts are exact (two-phase: deduplicate on the key plus member,
then count) unless named ``approx_``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.functions.time import day_of


def _count():
    return F.count(F.lit(1)).alias("n")


def with_day(points: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``day``, the calendar date of ``ts_ms`` in ``tz`` as yyyy-MM-dd."""
    return points.withColumn("day", day_of(F.col("ts_ms"), tz))


def points_total(points: DataFrame) -> DataFrame:
    return points.agg(_count())


def points_by_tenant(points: DataFrame) -> DataFrame:
    return points.groupBy("tenant_id").agg(_count())


def points_by_tenant_day(points: DataFrame, tz: str = "UTC") -> DataFrame:
    return with_day(points, tz).groupBy("tenant_id", "day").agg(_count())


def points_by_day(points: DataFrame, tz: str = "UTC") -> DataFrame:
    return with_day(points, tz).groupBy("day").agg(_count())


def points_by_component(points: DataFrame) -> DataFrame:
    return points.groupBy("component_id").agg(_count())


def point_counts_cube(points: DataFrame, tz: str = "UTC") -> DataFrame:
    """All four point counters (total, tenant, tenant-day, day) in one pass.

    ``cube`` expands each row into its four groupings before one partial
    aggregation and one shuffle.  Point columns are never NULL, so a NULL
    ``tenant_id`` or ``day`` means "all".
    """
    return (with_day(points, tz).select("tenant_id", "day")
            .cube("tenant_id", "day").agg(_count()))


def distinct_dns(points: DataFrame) -> DataFrame:
    return points.agg(F.count_distinct("dn").alias("n"))


def distinct_things(points: DataFrame) -> DataFrame:
    return points.agg(F.count_distinct("thing_id").alias("n"))


def distinct_things_by_day(points: DataFrame, tz: str = "UTC") -> DataFrame:
    return with_day(points, tz).groupBy("day").agg(F.count_distinct("thing_id").alias("n"))


def distinct_things_by_tenant_day(points: DataFrame, tz: str = "UTC") -> DataFrame:
    return with_day(points, tz).groupBy("tenant_id", "day").agg(F.count_distinct("thing_id").alias("n"))


def distinct_components_by_tenant_day(points: DataFrame, tz: str = "UTC") -> DataFrame:
    return with_day(points, tz).groupBy("tenant_id", "day").agg(F.count_distinct("component_id").alias("n"))


#: Relative standard deviation requested from HyperLogLog++; the sketches are
#: merged map-side, so the shuffle carries one small sketch per group and task.
APPROX_RSD = 0.02


def approx_distinct_things_by_tenant_day(points: DataFrame, tz: str = "UTC", rsd: float = APPROX_RSD) -> DataFrame:
    return (with_day(points, tz).groupBy("tenant_id", "day")
            .agg(F.approx_count_distinct("thing_id", rsd).alias("n")))


def approx_distinct_dns_by_day(points: DataFrame, tz: str = "UTC", rsd: float = APPROX_RSD) -> DataFrame:
    return with_day(points, tz).groupBy("day").agg(F.approx_count_distinct("dn", rsd).alias("n"))


def last_points(points: DataFrame, entity: str) -> DataFrame:
    """The tenant and time of each entity's last point.

    The last point has the greatest ``ts_ms``; ties go to the greatest
    ``tenant_id``.  Points are first reduced by a hash aggregation to the
    latest time per (entity, tenant), which has a fixed-width buffer and a
    map-side partial step, so an entity with a huge share of the points
    reduces before any shuffle.  Only those few rows per entity then go
    through ``max`` of a (time, tenant) struct, which compares field by field.
    """
    per_tenant = points.groupBy(entity, "tenant_id").agg(F.max("ts_ms").alias("ts_ms"))
    last = F.max(F.struct("ts_ms", "tenant_id")).alias("last")
    return per_tenant.groupBy(entity).agg(last).select(
        entity, F.col("last.tenant_id").alias("tenant_id"), F.col("last.ts_ms").alias("ts_ms"))


def last_seen_by_day(points: DataFrame, entity: str, tz: str = "UTC") -> DataFrame:
    """Each entity counted once, on the day of its last point."""
    return with_day(last_points(points, entity), tz).groupBy("day").agg(_count())


def last_seen_by_tenant_day(points: DataFrame, entity: str, tz: str = "UTC") -> DataFrame:
    """Each entity counted once, under the tenant and day of its last point."""
    return with_day(last_points(points, entity), tz).groupBy("tenant_id", "day").agg(_count())


def last_seen_things_by_day(points: DataFrame, tz: str = "UTC") -> DataFrame:
    return last_seen_by_day(points, "thing_id", tz)


def last_seen_things_by_tenant_day(points: DataFrame, tz: str = "UTC") -> DataFrame:
    return last_seen_by_tenant_day(points, "thing_id", tz)


def last_seen_components_by_tenant_day(points: DataFrame, tz: str = "UTC") -> DataFrame:
    return last_seen_by_tenant_day(points, "component_id", tz)


def usage_cells(points: DataFrame, tz: str = "UTC") -> DataFrame:
    """Points rolled up to one row per (tenant, day, component, thing, dn).

    The ten cumulative statistics can all be computed from these cells: the
    counters as sums of ``n`` and the distinct counts over the cells, which are
    far fewer than the points (one per sensor and day).
    """
    return (with_day(points, tz)
            .groupBy("tenant_id", "day", "component_id", "thing_id", "dn").agg(_count()))
