"""The ten cumulative usage statistics as one long table, and their store keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.functions.keys import DEFAULT_PREFIX, statistic_key
from sensorium.operators.stats import usage_cells

STAT_COLUMNS = ["stat", "tenant_id", "day", "component_id", "n"]

#: Counter statistic -> grouping columns.
_COUNTERS = {
    "points_total": [],
    "points_by_tenant": ["tenant_id"],
    "points_by_tenant_day": ["tenant_id", "day"],
    "points_by_day": ["day"],
    "points_by_component": ["component_id"],
}
#: Distinct statistic -> (grouping columns, member counted).
_DISTINCTS = {
    "distinct_dns": ([], "dn"),
    "distinct_things": ([], "thing_id"),
    "distinct_things_by_day": (["day"], "thing_id"),
    "distinct_things_by_tenant_day": (["tenant_id", "day"], "thing_id"),
    "distinct_components_by_tenant_day": (["tenant_id", "day"], "component_id"),
}


def usage_statistics(points: DataFrame, tz: str = "UTC", only: list[str] | None = None) -> DataFrame:
    """All ten statistics, or ``only`` some, in long form: ``stat, tenant_id, day, component_id, n``.

    One pass over the points: they are rolled up into usage cells (one per
    tenant, day, component, thing and dn), each cell is exploded into one row
    per statistic it feeds (with the member for distinct counts), members are
    deduplicated, and a last aggregation sums counters and counts members.
    All three aggregations have map-side partial steps.
    """
    cells = usage_cells(points, tz)
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")

    def entry(stat: str, keys: list[str], member: str | None):
        return F.struct(
            F.lit(stat).alias("stat"),
            (F.col("tenant_id") if "tenant_id" in keys else null_s).alias("tenant_id"),
            (F.col("day") if "day" in keys else null_s).alias("day"),
            (F.col("component_id") if "component_id" in keys else null_l).alias("component_id"),
            (F.col(member).cast("string") if member else null_s).alias("member"))

    wanted = lambda stat: only is None or stat in only
    spec = [entry(stat, keys, None) for stat, keys in _COUNTERS.items() if wanted(stat)]
    spec += [entry(stat, keys, member) for stat, (keys, member) in _DISTINCTS.items() if wanted(stat)]
    rows = cells.select(F.explode(F.array(*spec)).alias("s"), "n").select("s.*", "n")
    group = ["stat", "tenant_id", "day", "component_id"]
    members = rows.groupBy(*group, "member").agg(F.sum("n").alias("n"))
    value = F.sum(F.when(F.col("member").isNull(), F.col("n")).otherwise(F.lit(1))).cast("bigint")
    return members.groupBy(*group).agg(value.alias("n")).select(*STAT_COLUMNS)


def render_keys(statistics: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Long statistics -> ``key, value`` with the store's key templates."""
    t, d, c = F.col("tenant_id"), F.col("day"), F.col("component_id")
    key = None
    for stat in list(_COUNTERS) + list(_DISTINCTS):
        rendered = statistic_key(stat, prefix, tenant=t, day=d, component=c)
        key = (F.when(F.col("stat") == stat, rendered) if key is None
               else key.when(F.col("stat") == stat, rendered))
    return statistics.select(key.alias("key"), F.col("n").alias("value"))
