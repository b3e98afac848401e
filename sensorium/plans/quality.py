"""Data-quality reports over the DN topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.operators import quality
from sensorium.plans.dn_points import DN_POINTS_SQL, dn_points
from sensorium.sources.messages import read_message_table


def clock_skew_by_tenant_day(spark: SparkSession, base_dir: str, late_after_s: int = 3600,
                             ahead_after_s: int = 300) -> DataFrame:
    return quality.clock_skew_by_tenant_day(dn_points(spark, base_dir), late_after_s, ahead_after_s)


def redeliveries_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.redeliveries_by_day(read_message_table(spark, base_dir, "dn_messages"))


def points_by_metric_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.points_by_metric_day(dn_points(spark, base_dir))


def unresolved_keys_by_tenant(spark: SparkSession, base_dir: str) -> DataFrame:
    from sensorium.plans.registry import lookup_device_numbers
    return quality.unresolved_keys_by_tenant(lookup_device_numbers(spark, base_dir))


# Reference SQL (DuckDB), used by the tests.

CLOCK_SKEW_BY_TENANT_DAY_SQL = (
    "WITH points AS (" + DN_POINTS_SQL + "),\n"
    "l AS (SELECT tenant_id, CAST(CAST(arrival_time AT TIME ZONE 'UTC' AS DATE) AS VARCHAR) AS day,\n"
    "             epoch_us(arrival_time) // 1000 - ts_ms AS lag_ms FROM points)\n"
    "SELECT tenant_id, day, count(*)::BIGINT AS points, count(*) FILTER (WHERE lag_ms > 3600000)::BIGINT AS late,\n"
    "       count(*) FILTER (WHERE lag_ms < -300000)::BIGINT AS ahead, max(lag_ms)::BIGINT AS max_lag_ms\n"
    "FROM l GROUP BY tenant_id, day")

REDELIVERIES_BY_DAY_SQL = """
WITH m AS (
  SELECT value, CAST(CAST(arrival_time AT TIME ZONE 'UTC' AS DATE) AS VARCHAR) AS day,
         row_number() OVER (PARTITION BY value ORDER BY arrival_time, kafka_partition, kafka_offset) AS copy
  FROM dn_messages WHERE value IS NOT NULL AND length(value) > 0)
SELECT day, count(*)::BIGINT AS messages, count(*) FILTER (WHERE copy > 1)::BIGINT AS redelivered
FROM m GROUP BY day
"""

POINTS_BY_METRIC_DAY_SQL = (
    "WITH points AS (" + DN_POINTS_SQL + ")\n"
    "SELECT metric, day, count(*)::BIGINT AS points, count(DISTINCT component_id)::BIGINT AS components\n"
    "FROM points GROUP BY metric, day")


def _unresolved_sql() -> str:
    from sensorium.plans.registry import LOOKUP_DEVICE_NUMBERS_SQL
    return ("WITH l AS (" + LOOKUP_DEVICE_NUMBERS_SQL + ")\n"
            "SELECT tenant_id, dsn, count(*)::BIGINT AS samples, count(DISTINCT metric)::BIGINT AS metrics\n"
            "FROM l WHERE dn_b64 IS NULL GROUP BY tenant_id, dsn")


UNRESOLVED_KEYS_BY_TENANT_SQL = _unresolved_sql()
