"""Reports on single sensors: status, unusual readings and alarm episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators import alarms, sensors
from sensorium.plans.alarms import DETECT_ALARMS_SQL, TO_READINGS_SQL, alarm_rules, dn_readings
from sensorium.plans.dn_points import DN_POINTS_SQL, dn_points
from sensorium.plans.history import POINT_HISTORY_SQL, point_history_job
from sensorium.plans.registry import PLAIN_POINTS_SQL, UPSERT_REGISTRY_SQL, plain_points, registry_table
from sensorium.sources.messages import read_message_table


def sensor_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sensor registered or heard from on either topic, to find silent and unregistered ones."""
    columns = ["dn", "arrival_time"]
    points = dn_points(spark, base_dir).select(*columns).union(plain_points(spark, base_dir).select(*columns))
    return sensors.sensor_status(registry_table(spark, base_dir), points)


def unusual_readings(spark: SparkSession, base_dir: str, limit: float = 3.5, min_readings: int = 20) -> DataFrame:
    """Readings far outside their own sensor's normal range, also where no rule watches it."""
    return sensors.unusual_readings(dn_readings(spark, base_dir), limit, min_readings)


def alarm_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated alarms of a rule on one sensor as incidents with start and end."""
    return alarms.alarm_episodes(dn_readings(spark, base_dir), alarm_rules(spark, base_dir))


def device_outages_job(spark: SparkSession, base_dir: str, min_silence: str = "24 hours") -> DataFrame:
    """Every period in which a device fell silent, and how many others of its tenant did, to tell failed devices from failed sites."""
    columns = ["tenant_id", "thing_id", "arrival_time"]
    points = dn_points(spark, base_dir).select(*columns).union(plain_points(spark, base_dir).select(*columns))
    arrivals = [read_message_table(spark, base_dir, topic).select("arrival_time") for topic in ("dn_messages", "plain_messages")]
    latest = arrivals[0].union(arrivals[1]).agg(F.max("arrival_time")).first()[0]
    return sensors.device_outages(points, F.lit(latest).cast("timestamp"), min_silence)


def state_durations_job(spark: SparkSession, base_dir: str, metrics: tuple[str, ...] = ("state", "door"), max_gap: str = "24 hours") -> DataFrame:
    """Time that each machine or door spent in each state per day, for utilisation reports."""
    return sensors.state_durations(point_history_job(spark, base_dir), list(metrics), max_gap)


# Reference SQL (DuckDB), used by the tests.

DEVICE_OUTAGES_SQL = f"""
WITH p AS (SELECT tenant_id, thing_id, arrival_time FROM ({DN_POINTS_SQL})
           UNION SELECT tenant_id, thing_id, arrival_time FROM ({PLAIN_POINTS_SQL})),
latest AS (SELECT max(arrival_time) AS t FROM (SELECT arrival_time FROM dn_messages UNION ALL SELECT arrival_time FROM plain_messages)),
n AS (SELECT *, lead(arrival_time) OVER (PARTITION BY tenant_id, thing_id ORDER BY arrival_time) AS ended FROM p),
o AS (SELECT tenant_id, thing_id, arrival_time AS s, ended, coalesce(ended, (SELECT t FROM latest)) AS e FROM n
      WHERE epoch_us(coalesce(ended, (SELECT t FROM latest))) - epoch_us(arrival_time) > 86400000000)
SELECT tenant_id, thing_id, s AT TIME ZONE 'UTC' AS started_at, ended AT TIME ZONE 'UTC' AS ended_at,
       (SELECT count(*) FROM o x WHERE x.tenant_id = o.tenant_id AND x.thing_id <> o.thing_id AND x.s < o.e AND x.e > o.s) AS overlapping
FROM o
"""

STATE_DURATIONS_SQL = f"""
WITH h AS (SELECT * FROM ({POINT_HISTORY_SQL}) WHERE raw_value IS NOT NULL AND metric IN ('state', 'door')
           QUALIFY row_number() OVER (PARTITION BY tenant_id, dn, metric, ts_ms
                                      ORDER BY arrival_time DESC, topic DESC, kafka_partition DESC, kafka_offset DESC, pos DESC) = 1),
n AS (SELECT *, lead(ts_ms) OVER (PARTITION BY tenant_id, dn, metric ORDER BY ts_ms) AS e FROM h),
d AS (SELECT *, floor(ts_ms / 86400000)::BIGINT + i AS d FROM n, range(0, 2) r(i) WHERE e - ts_ms <= 86400000)
SELECT tenant_id, dn, metric, CAST(CAST(epoch_ms(d * 86400000) AS DATE) AS VARCHAR) AS day, raw_value AS state,
       sum(least(e, (d + 1) * 86400000) - greatest(ts_ms, d * 86400000))::BIGINT AS duration_ms
FROM d WHERE e > d * 86400000 GROUP BY ALL
"""

SENSOR_STATUS_SQL = f"""
WITH reg AS ({UPSERT_REGISTRY_SQL}),
known AS (SELECT DISTINCT upper(hex(from_base64(dn))) AS dn FROM reg
          WHERE CASE WHEN regexp_full_match(dn, '[A-Za-z0-9+/]{{22}}==') THEN true ELSE false END),
p AS (SELECT dn, arrival_time FROM ({DN_POINTS_SQL}) UNION ALL SELECT dn, arrival_time FROM ({PLAIN_POINTS_SQL})),
heard AS (SELECT dn, count(*) AS points, max(arrival_time) AS last_arrival FROM p GROUP BY dn),
a AS (SELECT coalesce(k.dn, h.dn) AS dn, k.dn IS NOT NULL AS registered, coalesce(points, 0)::BIGINT AS points, last_arrival
      FROM known k FULL JOIN heard h ON k.dn = h.dn),
u AS (SELECT *, ('0x' || substr(dn, 9, 8))::BIGINT AS thing_u, ('0x' || substr(dn, 17, 16))::UBIGINT::HUGEINT AS comp_u FROM a)
SELECT dn, (CASE WHEN thing_u >= 2147483648 THEN thing_u - 4294967296 ELSE thing_u END)::INT AS thing_id,
       (CASE WHEN comp_u >= 9223372036854775808 THEN comp_u - 18446744073709551616 ELSE comp_u END)::BIGINT AS component_id,
       registered, points, last_arrival AT TIME ZONE 'UTC' AS last_arrival FROM u
"""

UNUSUAL_READINGS_SQL = f"""
WITH r AS (SELECT * FROM ({TO_READINGS_SQL}) WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)),
m AS (SELECT *, median(value) OVER s AS median, count(*) OVER s AS n FROM r WINDOW s AS (PARTITION BY tenant_id, dn, metric)),
d AS (SELECT *, median(abs(value - median)) OVER (PARTITION BY tenant_id, dn, metric) AS mad FROM m)
SELECT kafka_partition, kafka_offset, pos, tenant_id, dn, metric, ts_ms, value, median, 0.6745::DOUBLE * (value - median) / mad AS score
FROM d WHERE n >= 20 AND mad > 0 AND abs(0.6745::DOUBLE * (value - median) / mad) > 3.5
"""

ALARM_EPISODES_SQL = f"""
WITH r AS (SELECT * FROM ({TO_READINGS_SQL}) WHERE value IS NOT NULL AND NOT isnan(value)),
a AS ({DETECT_ALARMS_SQL}),
hit AS (SELECT rule_id, tenant_id, dn, ts_ms, count(*) AS alarms, min(value) AS low, max(value) AS high FROM a GROUP BY ALL),
t AS (SELECT DISTINCT rule_id, tenant_id, dn, ts_ms FROM r JOIN alarm_rules USING (component_id, metric)),
s AS (SELECT t.*, alarms, low, high, min(CASE WHEN alarms IS NULL THEN ts_ms END) OVER (
        PARTITION BY rule_id, tenant_id, dn ORDER BY ts_ms ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS cleared_ms
      FROM t LEFT JOIN hit USING (rule_id, tenant_id, dn, ts_ms))
SELECT rule_id, tenant_id, dn, min(ts_ms) AS start_ms, max(ts_ms) AS last_ms, cleared_ms, sum(alarms)::BIGINT AS alarms,
       min(low) AS min_value, max(high) AS max_value
FROM s WHERE alarms IS NOT NULL GROUP BY rule_id, tenant_id, dn, cleared_ms
"""
