"""Jobs that load both telemetry topics into a point history and roll it up by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators import envelopes, history, plain
from sensorium.plans.dn_points import DN_POINTS_SQL
from sensorium.plans.registry import PLAIN_POINTS_SQL, registry_table
from sensorium.session import new_work_dir
from sensorium.sources.messages import read_message_table
from sensorium.streaming.sinks import read_batches, write_batch


def load_topics(spark: SparkSession, base_dir: str, folder: str, load: int | None = None) -> None:
    """Add the stored messages of both topics to the history in ``folder``."""
    registry = registry_table(spark, base_dir)
    history.load_messages(read_message_table(spark, base_dir, "dn_messages"),
                          lambda m: envelopes.classify_dn_samples(envelopes.parse_dn_envelopes(m)), f"{folder}/dn", load)
    history.load_messages(read_message_table(spark, base_dir, "plain_messages"),
                          lambda m: plain.classify_plain_samples(plain.parse_envelopes(m), registry), f"{folder}/plain", load)


def point_history_job(spark: SparkSession, base_dir: str, work_dir: str | None = None, load: int | None = None) -> DataFrame:
    """Load the stored messages of both topics into the history in ``work_dir`` and return all of it.

    Each run is a load of its own, with the next free number if none is given.
    """
    folder = work_dir or new_work_dir(spark, "history")
    load_topics(spark, base_dir, folder, load)
    return stored_history(spark, folder)


def stored_history(spark: SparkSession, work_dir: str) -> DataFrame:
    """The history of both topics."""
    return history.point_history(spark, f"{work_dir}/dn", "dn").union(history.point_history(spark, f"{work_dir}/plain", "plain"))


ROLLED_SCHEMA = "dn BIGINT, plain BIGINT"


def hourly_rollup_job(spark: SparkSession, base_dir: str, work_dir: str | None = None, load: int | None = None) -> DataFrame:
    """Load both topics, then replace the hours of all days touched since the last rollup; returns the whole rollup."""
    folder = work_dir or new_work_dir(spark, "rollup")
    load_topics(spark, base_dir, folder, load)
    before = read_batches(spark, f"{folder}/rolled", ROLLED_SCHEMA).agg(F.max("dn").alias("dn"), F.max("plain").alias("plain")).first()
    topics = {topic: history.last_load(spark, f"{folder}/{topic}") for topic in ("dn", "plain")}
    dn_days, plain_days = (history.touched_days(spark, f"{folder}/{topic}", -1 if before[topic] is None else before[topic])
                           for topic in topics)
    history.write_rollup(history.hourly_rollup(stored_history(spark, folder)), f"{folder}/hours", dn_days.union(plain_days))
    write_batch(spark.createDataFrame([tuple(topics.values())], ROLLED_SCHEMA), f"{folder}/rolled", topics["dn"])
    return spark.read.parquet(f"{folder}/hours").drop("day")


# Reference SQL (DuckDB), used by the tests.

def _topic_sql(topic: str, points: str) -> str:
    return f"""
SELECT '{topic}' AS topic, kafka_partition, kafka_offset, pos, day, tenant_id, thing_id, component_id, dn, ts_ms, metric,
       raw_value, p.arrival_time AT TIME ZONE 'UTC' AS arrival_time, deliveries
FROM ({points}) p JOIN (
  SELECT kafka_partition, kafka_offset, count(*) OVER (PARTITION BY value) AS deliveries,
         row_number() OVER (PARTITION BY value ORDER BY arrival_time, kafka_partition, kafka_offset) AS copy
  FROM {topic}_messages) m USING (kafka_partition, kafka_offset) WHERE copy = 1"""


POINT_HISTORY_SQL = f"""
WITH p AS ({_topic_sql('dn', DN_POINTS_SQL)} UNION ALL {_topic_sql('plain', PLAIN_POINTS_SQL)}),
t AS (SELECT *, trim(raw_value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS txt FROM p)
SELECT topic, kafka_partition, kafka_offset, pos, day, tenant_id, thing_id, component_id, dn, ts_ms, metric, raw_value,
       CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(txt AS DOUBLE)
            WHEN regexp_full_match(lower(txt), '[+-]?nan') THEN 'nan'::DOUBLE
            WHEN regexp_full_match(lower(txt), '[+-]?inf(inity)?')
              THEN CASE WHEN left(txt, 1) = '-' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS value,
       arrival_time, deliveries
FROM t
"""

HOURLY_ROLLUP_SQL = f"""
SELECT tenant_id, dn, metric, (floor(ts_ms / 3600000) * 3600000)::BIGINT AS hour_ms, count(*)::BIGINT AS n,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value,
       arg_max(value, (ts_ms, arrival_time, topic, kafka_partition, kafka_offset, pos)) AS last_value
FROM ({POINT_HISTORY_SQL}) WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
GROUP BY tenant_id, dn, metric, hour_ms
"""
