"""Jobs over the DN telemetry topic: parsing, points, rejects and usage statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions import device_numbers as dnf
from sensorium.functions.time import day_of
from sensorium.operators import envelopes as env
from sensorium.operators import stats
from sensorium.session import new_work_dir
from sensorium.sources.messages import read_message_table

POINT_COLUMNS = ["kafka_partition", "kafka_offset", "pos", "tenant_id", "thing_id", "component_id",
                 "dn", "ts_ms", "metric", "raw_value"]


def dn_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    return env.parse_dn_envelopes(read_message_table(spark, base_dir, "dn_messages"))


def dn_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points of the DN topic, with the arrival time of their message."""
    return env.flatten_dn_points(dn_envelopes(spark, base_dir))


def parse_dn_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    return dn_envelopes(spark, base_dir).select(
        "kafka_partition", "kafka_offset", "parsed", "tid", "did", "ts", "data")


def resolve_timestamps(spark: SparkSession, base_dir: str, fallback: bool = True) -> DataFrame:
    return env.resolve_timestamps(dn_envelopes(spark, base_dir), fallback)


def filter_identified(spark: SparkSession, base_dir: str) -> DataFrame:
    return env.filter_identified(dn_envelopes(spark, base_dir))


def flatten_dn_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return dn_points(spark, base_dir).select(*POINT_COLUMNS)


def split_rejects(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Messages and samples that yield no point, written to ``work_dir/rejects``."""
    target = f"{work_dir or new_work_dir(spark, 'rejects')}/rejects"
    env.split_rejects(dn_envelopes(spark, base_dir)).write.parquet(target)
    return spark.read.parquet(target).select(*env.REJECT_COLUMNS)


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return env.reject_summary(env.split_rejects(dn_envelopes(spark, base_dir)))


def with_day(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    """Calendar day of every different event time among the points."""
    times = dn_points(spark, base_dir).select("ts_ms").distinct()
    return times.select("ts_ms", day_of(F.col("ts_ms"), tz).alias("day"))


def decode_hex_dns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every different dn text of the DN samples with its normalised hex."""
    elements = env.explode_samples(dn_envelopes(spark, base_dir)).select(F.col("s.dn").alias("dn_text"))
    texts = elements.filter(F.col("dn_text").isNotNull()).distinct()
    return texts.select("dn_text", dnf.hex_dn(F.col("dn_text")).alias("dn_hex"))


def split_dns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every different valid dn of the DN samples split into signed ids."""
    hexes = decode_hex_dns(spark, base_dir).filter(F.col("dn_hex").isNotNull()).select("dn_hex").distinct()
    h = F.col("dn_hex")
    return hexes.select("dn_hex", dnf.tenant_of(h).alias("tenant"), dnf.thing_of(h).alias("thing"),
                        dnf.component_of(h).alias("component"))


# Usage statistics (days in UTC unless a zone is given).

def points_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.points_total(dn_points(spark, base_dir))


def points_by_tenant(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.points_by_tenant(dn_points(spark, base_dir))


def points_by_tenant_day(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return stats.points_by_tenant_day(dn_points(spark, base_dir), tz)


def points_by_day(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return stats.points_by_day(dn_points(spark, base_dir), tz)


def points_by_component(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.points_by_component(dn_points(spark, base_dir))


def point_counts_cube(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return stats.point_counts_cube(dn_points(spark, base_dir), tz)


def distinct_dns(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.distinct_dns(dn_points(spark, base_dir))


def distinct_things(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.distinct_things(dn_points(spark, base_dir))


def distinct_things_by_day(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return stats.distinct_things_by_day(dn_points(spark, base_dir), tz)


def distinct_things_by_tenant_day(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return stats.distinct_things_by_tenant_day(dn_points(spark, base_dir), tz)


def distinct_components_by_tenant_day(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return stats.distinct_components_by_tenant_day(dn_points(spark, base_dir), tz)


def last_seen_things_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.last_seen_things_by_day(dn_points(spark, base_dir))


def last_seen_things_by_tenant_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.last_seen_things_by_tenant_day(dn_points(spark, base_dir))


def last_seen_components_by_tenant_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.last_seen_components_by_tenant_day(dn_points(spark, base_dir))


def approx_distinct_things_by_tenant_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.approx_distinct_things_by_tenant_day(dn_points(spark, base_dir))


def approx_distinct_dns_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.approx_distinct_dns_by_day(dn_points(spark, base_dir))


# Reference SQL (DuckDB) over the stored ``dn_messages`` table, used by the
# tests to check the jobs above independently of Spark's JSON reader.

#: Every data element of a parsed DN envelope with its reason (NULL = point).
DN_SAMPLES_SQL = r"""
WITH msgs AS (
  SELECT kafka_partition, kafka_offset, arrival_time, value,
         coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
                       AND left(trim(value, E' \t\n\r'), 1) = '{'
                       AND right(trim(value, E' \t\n\r'), 1) = '}' END, false) AS parsed
  FROM dn_messages),
env AS (
  SELECT kafka_partition, kafka_offset, arrival_time, value::JSON AS j FROM msgs WHERE parsed),
elems AS (
  SELECT kafka_partition, kafka_offset, arrival_time,
         CASE WHEN regexp_full_match(trim(json_extract_string(j, '$.tid')), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(json_extract_string(j, '$.tid')) AS BIGINT) END AS tid,
         CASE WHEN regexp_full_match(trim(json_extract_string(j, '$.ts')), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(json_extract_string(j, '$.ts')) AS BIGINT) END AS env_ts,
         i AS pos, json_extract(j, '$.data[' || i || ']') AS e
  FROM env, range(0, coalesce(CASE WHEN json_type(j, '$.data') = 'ARRAY'
                                   THEN json_array_length(j, '$.data')::BIGINT END, 0)) AS r(i)),
typed AS (
  SELECT kafka_partition, kafka_offset, arrival_time, pos::INT AS pos, tid, env_ts,
         json_type(e) = 'NULL' AS null_sample,
         json_extract_string(e, '$.dn') AS dn_text,
         json_extract_string(e, '$.k') AS metric,
         json_extract_string(e, '$.v') AS raw_value,
         CASE WHEN regexp_full_match(trim(json_extract_string(e, '$.ts')), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(json_extract_string(e, '$.ts')) AS BIGINT) END AS sample_ts
  FROM elems)
SELECT kafka_partition, kafka_offset, arrival_time, pos,
       coalesce(CAST(tid AS VARCHAR), '0') AS tenant_id,
       dn_text, upper(dn_text) AS dn, coalesce(sample_ts, env_ts, 0) AS ts_ms, metric, raw_value,
       CASE WHEN null_sample THEN 'null_sample'
            WHEN dn_text IS NULL OR dn_text = '' OR dn_text = '0' THEN 'no_dn'
            WHEN NOT regexp_full_match(dn_text, '[0-9a-fA-F]{32}') THEN 'bad_dn'
            WHEN coalesce(sample_ts, env_ts, 0) NOT BETWEEN -62135596800000 AND 253402300799999 THEN 'bad_ts'
       END AS reason
FROM typed
"""

#: Points with signed thing and component ids and the UTC day.
DN_POINTS_SQL = r"""
WITH s AS (""" + DN_SAMPLES_SQL + r"""),
p AS (
  SELECT *, ('0x' || substr(dn, 9, 8))::BIGINT AS thing_u,
         ('0x' || substr(dn, 17, 8))::BIGINT AS hi_u, ('0x' || substr(dn, 25, 8))::BIGINT AS lo_u
  FROM s WHERE reason IS NULL)
SELECT kafka_partition, kafka_offset, arrival_time, pos, tenant_id,
       (CASE WHEN thing_u >= 2147483648 THEN thing_u - 4294967296 ELSE thing_u END)::INT AS thing_id,
       ((CASE WHEN hi_u >= 2147483648 THEN hi_u - 4294967296 ELSE hi_u END) * 4294967296 + lo_u)::BIGINT
         AS component_id,
       dn, ts_ms, metric, raw_value,
       CAST(CAST(epoch_ms(ts_ms) AS DATE) AS VARCHAR) AS day
FROM p
"""


def _over_points(select: str) -> str:
    return "WITH points AS (" + DN_POINTS_SQL + ")\n" + select


FLATTEN_DN_POINTS_SQL = _over_points(
    "SELECT kafka_partition, kafka_offset, pos, tenant_id, thing_id, component_id, dn, ts_ms, metric, raw_value "
    "FROM points")
SPLIT_REJECTS_SQL = (
    "WITH s AS (" + DN_SAMPLES_SQL + ")\n"
    "SELECT kafka_partition, kafka_offset, pos, reason, NULL::VARCHAR AS raw FROM s WHERE reason IS NOT NULL\n"
    "UNION ALL\n"
    "SELECT kafka_partition, kafka_offset, NULL::INT, 'bad_json', value FROM dn_messages\n"
    "WHERE NOT coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'\n"
    "  AND left(trim(value, E' \\t\\n\\r'), 1) = '{' AND right(trim(value, E' \\t\\n\\r'), 1) = '}' END, false)")
POINTS_TOTAL_SQL = _over_points("SELECT count(*)::BIGINT AS n FROM points")
POINTS_BY_TENANT_SQL = _over_points("SELECT tenant_id, count(*)::BIGINT AS n FROM points GROUP BY 1")
POINTS_BY_TENANT_DAY_SQL = _over_points("SELECT tenant_id, day, count(*)::BIGINT AS n FROM points GROUP BY 1, 2")
POINTS_BY_DAY_SQL = _over_points("SELECT day, count(*)::BIGINT AS n FROM points GROUP BY 1")
POINTS_BY_COMPONENT_SQL = _over_points("SELECT component_id, count(*)::BIGINT AS n FROM points GROUP BY 1")
POINT_COUNTS_CUBE_SQL = _over_points(
    "SELECT tenant_id, day, count(*)::BIGINT AS n FROM points GROUP BY CUBE (tenant_id, day)")
DISTINCT_DNS_SQL = _over_points("SELECT count(DISTINCT dn)::BIGINT AS n FROM points")
DISTINCT_THINGS_SQL = _over_points("SELECT count(DISTINCT thing_id)::BIGINT AS n FROM points")
DISTINCT_THINGS_BY_DAY_SQL = _over_points(
    "SELECT day, count(DISTINCT thing_id)::BIGINT AS n FROM points GROUP BY 1")
DISTINCT_THINGS_BY_TENANT_DAY_SQL = _over_points(
    "SELECT tenant_id, day, count(DISTINCT thing_id)::BIGINT AS n FROM points GROUP BY 1, 2")
DISTINCT_COMPONENTS_BY_TENANT_DAY_SQL = _over_points(
    "SELECT tenant_id, day, count(DISTINCT component_id)::BIGINT AS n FROM points GROUP BY 1, 2")


def _last_seen(entity: str, keys: str) -> str:
    return _over_points(
        f"SELECT {keys}, count(*)::BIGINT AS n FROM ("
        f"  SELECT {entity}, arg_max(tenant_id, (ts_ms, tenant_id)) AS tenant_id,"
        f"         CAST(CAST(epoch_ms(max(ts_ms)) AS DATE) AS VARCHAR) AS day"
        f"  FROM points GROUP BY {entity}) GROUP BY {keys}")


LAST_SEEN_THINGS_BY_DAY_SQL = _last_seen("thing_id", "day")
LAST_SEEN_THINGS_BY_TENANT_DAY_SQL = _last_seen("thing_id", "tenant_id, day")
LAST_SEEN_COMPONENTS_BY_TENANT_DAY_SQL = _last_seen("component_id", "tenant_id, day")
REJECT_SUMMARY_SQL = (
    "WITH r AS (" + SPLIT_REJECTS_SQL.replace("NULL::VARCHAR AS raw FROM s", "NULL::VARCHAR AS raw, arrival_time FROM s")
    .replace("'bad_json', value FROM", "'bad_json', value, arrival_time FROM") + ")\n"
    "SELECT CAST(CAST(arrival_time AT TIME ZONE 'UTC' AS DATE) AS VARCHAR) AS day, reason, count(*)::BIGINT AS n "
    "FROM r GROUP BY 1, 2")
WITH_DAY_SQL = _over_points("SELECT DISTINCT ts_ms, day FROM points")

DECODE_HEX_DNS_SQL = ("WITH s AS (" + DN_SAMPLES_SQL + ")\n"
                      "SELECT DISTINCT dn_text, CASE WHEN regexp_full_match(dn_text, '[0-9a-fA-F]{32}') "
                      "THEN upper(dn_text) END AS dn_hex FROM (SELECT dn_text FROM s "
                      "WHERE reason IS DISTINCT FROM 'null_sample') WHERE dn_text IS NOT NULL")

SPLIT_DNS_SQL = ("WITH h AS (SELECT DISTINCT dn_hex FROM (" + DECODE_HEX_DNS_SQL + ") WHERE dn_hex IS NOT NULL),\n"
                 "u AS (SELECT dn_hex, ('0x' || substr(dn_hex, 1, 8))::BIGINT AS t_u, ('0x' || substr(dn_hex, 9, 8))::BIGINT AS th_u,\n"
                 "      ('0x' || substr(dn_hex, 17, 8))::BIGINT AS hi_u, ('0x' || substr(dn_hex, 25, 8))::BIGINT AS lo_u FROM h)\n"
                 "SELECT dn_hex, (CASE WHEN t_u >= 2147483648 THEN t_u - 4294967296 ELSE t_u END)::INT AS tenant,\n"
                 "       (CASE WHEN th_u >= 2147483648 THEN th_u - 4294967296 ELSE th_u END)::INT AS thing,\n"
                 "       ((CASE WHEN hi_u >= 2147483648 THEN hi_u - 4294967296 ELSE hi_u END) * 4294967296 + lo_u)::BIGINT\n"
                 "         AS component FROM u")
