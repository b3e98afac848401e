"""The offline report over a point log, and device numbers minted from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions import device_numbers as dnf
from sensorium.operators import stats
from sensorium.operators.keys import usage_statistics
from sensorium.session import new_work_dir
from sensorium.sources import point_log as log
from sensorium.sources.tables import read_table

REPORT_COLUMNS = ["stat", "tenant_id", "day", "n"]
#: Statistics over all points, without groups.
TOTALS = ["points_total", "distinct_dns", "distinct_things"]


def point_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "point_log")


def read_point_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return log.read_point_log(point_log_lines(spark, base_dir))


def report(points: DataFrame) -> DataFrame:
    """Nine usage statistics over point-log rows, one row per group.

    ``dn`` is opaque text here, so distinct device numbers are counted
    case-sensitively on the text.  Unused grouping columns are NULL.  The points
    are read three times: for the cumulative statistics, and for the last
    points of things and of components.
    """
    def entry(stat: str, *keys: str) -> Column:
        return F.struct(F.lit(stat).alias("stat"), *[
            (F.col(c) if c in keys else F.lit(None).cast("string")).alias(c) for c in ("tenant_id", "day")])

    def last_seen(entity: str, *entries: Column) -> DataFrame:
        last = stats.with_day(stats.last_points(points, entity))
        return last.select(F.explode(F.array(*entries)).alias("e")).select("e.*", F.lit(1).cast("bigint").alias("n"))

    nothing = points.sparkSession.createDataFrame(  # an empty log has totals, too
        [(stat, None, None, 0) for stat in TOTALS], "stat STRING, tenant_id STRING, day STRING, n BIGINT")
    parts = [
        usage_statistics(points, only=[*TOTALS, "points_by_tenant", "points_by_tenant_day", "points_by_day"])
        .select(*REPORT_COLUMNS),
        last_seen("thing_id", entry("last_seen_things_by_day", "day"),
                  entry("last_seen_things_by_tenant_day", "tenant_id", "day")),
        last_seen("component_id", entry("last_seen_components_by_tenant_day", "tenant_id", "day")),
        nothing,
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("stat", "tenant_id", "day").agg(F.sum("n").alias("n"))


def point_log_report(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The offline report.

    The log is parsed once into a columnar table in the job folder
    (``work_dir``, by default a new folder under the checkpoint root);
    rejected lines keep their text and reason there, for reporting with
    :func:`rejected_lines`.  The statistics then read only the columns they
    need from it.
    """
    target = work_dir or new_work_dir(spark, "point-log-report")
    parsed = log.parse_point_log(point_log_lines(spark, base_dir))
    parsed.select(*log.POINT_LOG_COLUMNS, "reason",
                  F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")) \
        .write.parquet(f"{target}/lines")
    table = spark.read.parquet(f"{target}/lines")
    return report(table.filter(F.col("reason").isNull()).select(*log.POINT_LOG_COLUMNS))


def rejected_lines(spark: SparkSession, report_dir: str) -> DataFrame:
    """Lines of a report run that yielded no row, with the reason."""
    return spark.read.parquet(f"{report_dir}/lines").filter(F.col("reason").isNotNull()).select("line", "reason")


def encode_dns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device numbers minted for every different id triple of the point log
    whose tenant is a 32-bit integer: binary, upper-case hex and base64."""
    points = read_point_log(spark, base_dir)
    triples = (points.select(F.col("tenant_id").try_cast("int").alias("tenant"), "thing_id", "component_id")
               .filter(F.col("tenant").isNotNull()).distinct())
    hex_dn = dnf.encode_hex(F.col("tenant"), F.col("thing_id"), F.col("component_id"))
    return triples.select("tenant", "thing_id", "component_id", F.unhex(hex_dn).alias("dn_bin"),
                          hex_dn.alias("dn_hex"), F.base64(F.unhex(hex_dn)).alias("dn_b64"))


# Reference SQL (DuckDB) over the stored ``point_log`` table, used by the tests.

READ_POINT_LOG_SQL = r"""
WITH t AS (
  SELECT string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS tok FROM point_log),
v AS (
  SELECT list_transform(tok, lambda x: substr(x, strpos(x, ':') + 1)) AS val FROM t
  WHERE len(tok) = 5 AND list_bool_and(list_transform(tok, lambda x: strpos(x, ':') > 0))),
typed AS (
  SELECT val[1] AS tenant_id,
         CASE WHEN regexp_full_match(val[2], '[+-]?[0-9]+') THEN TRY_CAST(val[2] AS BIGINT) END AS ts_ms,
         CASE WHEN regexp_full_match(val[3], '[+-]?[0-9]+') THEN TRY_CAST(val[3] AS BIGINT) END AS component_id,
         CASE WHEN regexp_full_match(val[4], '[+-]?[0-9]+') THEN TRY_CAST(val[4] AS INTEGER) END AS thing_id,
         val[5] AS dn
  FROM v)
SELECT tenant_id, ts_ms, component_id, thing_id, dn FROM typed
WHERE tenant_id <> '' AND ts_ms IS NOT NULL AND component_id IS NOT NULL AND thing_id IS NOT NULL AND dn <> ''
"""

POINT_LOG_REPORT_SQL = r"""
WITH p AS (SELECT *, CAST(CAST(epoch_ms(ts_ms) AS DATE) AS VARCHAR) AS day FROM (""" + READ_POINT_LOG_SQL + r""")),
lt AS (SELECT thing_id, arg_max(tenant_id, (ts_ms, tenant_id)) AS tenant_id,
              CAST(CAST(epoch_ms(max(ts_ms)) AS DATE) AS VARCHAR) AS day FROM p GROUP BY thing_id),
lc AS (SELECT component_id, arg_max(tenant_id, (ts_ms, tenant_id)) AS tenant_id,
              CAST(CAST(epoch_ms(max(ts_ms)) AS DATE) AS VARCHAR) AS day FROM p GROUP BY component_id)
SELECT 'points_total' AS stat, NULL::VARCHAR AS tenant_id, NULL::VARCHAR AS day, count(*)::BIGINT AS n FROM p
UNION ALL SELECT 'points_by_tenant', tenant_id, NULL, count(*) FROM p GROUP BY tenant_id
UNION ALL SELECT 'points_by_tenant_day', tenant_id, day, count(*) FROM p GROUP BY tenant_id, day
UNION ALL SELECT 'points_by_day', NULL, day, count(*) FROM p GROUP BY day
UNION ALL SELECT 'distinct_dns', NULL, NULL, count(DISTINCT dn) FROM p
UNION ALL SELECT 'distinct_things', NULL, NULL, count(DISTINCT thing_id) FROM p
UNION ALL SELECT 'last_seen_things_by_day', NULL, day, count(*) FROM lt GROUP BY day
UNION ALL SELECT 'last_seen_things_by_tenant_day', tenant_id, day, count(*) FROM lt GROUP BY tenant_id, day
UNION ALL SELECT 'last_seen_components_by_tenant_day', tenant_id, day, count(*) FROM lc GROUP BY tenant_id, day
"""

ENCODE_DNS_SQL = r"""
WITH t AS (
  SELECT DISTINCT TRY_CAST(tenant_id AS INTEGER) AS tenant, thing_id, component_id
  FROM (""" + READ_POINT_LOG_SQL + r""")
  WHERE regexp_full_match(tenant_id, '[+-]?[0-9]+') AND TRY_CAST(tenant_id AS INTEGER) IS NOT NULL),
h AS (
  SELECT *, lpad(hex(tenant::BIGINT & 4294967295), 8, '0') || lpad(hex(thing_id::BIGINT & 4294967295), 8, '0')
            || lpad(hex(component_id), 16, '0') AS dn_hex FROM t)
SELECT tenant, thing_id, component_id, unhex(dn_hex) AS dn_bin, dn_hex, to_base64(unhex(dn_hex)) AS dn_b64 FROM h
"""
