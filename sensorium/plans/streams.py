"""Streaming jobs run over a replay of the stored topics.

Each job streams the files of the stored topic where they lie, in any order,
keeps its checkpoint and tables in a new folder under the checkpoint root, and
returns its final table.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.keys import DEFAULT_PREFIX
from sensorium.operators import alarms as alarm_ops
from sensorium.operators import registry as reg
from sensorium.operators import registry_store
from sensorium.operators.evaluators import ThresholdEvaluator
from sensorium.plans.registry import registry_entries, registry_table
from sensorium.session import new_work_dir, ship_package, shuffle_partitions
from sensorium.sources import replay
from sensorium.sources.messages import read_message_files
from sensorium.sources.tables import read_table, table_path
from sensorium.streaming import feed, jobs, quarantine, stateful

SEGMENTS = 4
#: Stored files read in one micro-batch at most.
MAX_FILES = 10_000


def sized_state(job):
    """Gives a streaming job the parameter ``state_partitions``.

    The number stays in the job's checkpoint for good.  By default it is the
    number of cores present at the start, which suits stored topics.
    """
    @functools.wraps(job)
    def run(spark: SparkSession, base_dir: str, *args, state_partitions: int | None = None, **kwargs):
        with shuffle_partitions(spark, state_partitions or spark.sparkContext.defaultParallelism):
            return job(spark, base_dir, *args, **kwargs)
    return run


def _stored_topic(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    """The files of a stored topic as a stream, read where they lie."""
    path = table_path(base_dir, topic)
    return read_message_files(spark, f"{path[:-1]}[{path[-1]}]", MAX_FILES)  # as a glob, the path may also be one file


def _replayed(spark: SparkSession, base_dir: str, name: str, topic: str = "dn_messages") -> tuple[str, DataFrame]:
    return new_work_dir(spark, name), _stored_topic(spark, base_dir, topic)


@sized_state
def read_messages(spark: SparkSession, base_dir: str, segments: int = SEGMENTS, max_files_per_trigger: int = 1,
                  min_partitions: int | None = None) -> DataFrame:
    """The DN topic read as a stream of raw messages (about
    ``max_files_per_trigger`` segments per batch, spread over
    ``min_partitions`` tasks) and stored batch by batch."""
    folder = new_work_dir(spark, "read-messages")
    stream = replay.replay_topic(spark, base_dir, "dn_messages", f"{folder}/topic", segments,
                                 max_files_per_trigger, min_partitions)
    return jobs.run_stream_transform(stream, lambda m: m, folder).drop("batch_id")


@sized_state
def run_stream_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Example transform attached to the DN stream: its points."""
    folder, stream = _replayed(spark, base_dir, "stream-transform")
    return jobs.run_stream_transform(stream, jobs.dn_points_stream, folder).drop("batch_id")


@sized_state
def running_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point counters (total, tenant, tenant-day, day, component) kept by a
    stateful streaming aggregation over the replayed DN topic."""
    folder, stream = _replayed(spark, base_dir, "running-counts")
    return jobs.running_counts(stream, folder)


@sized_state
def running_distincts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact cumulative distinct counts of dns, things and components kept as
    the replayed DN topic streams in."""
    folder, stream = _replayed(spark, base_dir, "running-distincts")
    return jobs.running_distincts(stream, folder)


@sized_state
def write_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-batch counter deltas written under the batch id; returns the
    absolute totals per store key."""
    folder, stream = _replayed(spark, base_dir, "write-counters")
    return jobs.write_counters(stream, folder)


@sized_state
def write_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Things seen per tenant and day added to member sets, each member
    stored once."""
    folder, stream = _replayed(spark, base_dir, "write-members")
    return jobs.write_members(stream, folder)


def _windows(spark: SparkSession, base_dir: str, name: str, gauge_keys: bool = False,
             family: str | None = None) -> tuple[str, DataFrame]:
    folder, stream = _replayed(spark, base_dir, name)
    families = {family: jobs.GAUGE_FAMILIES[family]} if family else jobs.GAUGE_FAMILIES
    return folder, jobs.window_counts(stream, folder, families=families, gauge_keys=gauge_keys)


@sized_state
def active_dns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct dns per sliding 30-second arrival window, kept by a stream."""
    _, windows = _windows(spark, base_dir, "active-dns", family="active_dns")
    return (windows.filter(F.col("family") == "active_dns")
            .select("window_start", "window_end", F.col("n").alias("active_dns")))


@sized_state
def active_things_by_tenant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct things per tenant and sliding arrival window, kept by a stream."""
    _, windows = _windows(spark, base_dir, "active-things", family="active_things_by_tenant")
    return (windows.filter(F.col("family") == "active_things_by_tenant")
            .select("window_start", "window_end", "tenant_id", F.col("n").alias("active_things")))


@sized_state
def active_components_by_tenant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct components per tenant and sliding arrival window, kept by a stream."""
    _, windows = _windows(spark, base_dir, "active-components", family="active_components_by_tenant")
    return (windows.filter(F.col("family") == "active_components_by_tenant")
            .select("window_start", "window_end", "tenant_id", F.col("n").alias("active_components")))


@sized_state
def write_gauges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three activity gauges rewritten every batch; returns the latest
    value of every gauge key ever written."""
    folder, windows = _windows(spark, base_dir, "write-gauges", gauge_keys=True)
    return jobs.gauges(spark, folder)


@sized_state
def monitor_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monitor over the replayed DN topic: rejects, cube counters and
    alarms with their messages per batch; returns all alarms."""
    folder, stream = _replayed(spark, base_dir, "monitor")
    return jobs.monitor_job(stream, read_table(spark, base_dir, "alarm_rules"), folder)


@sized_state
def write_alarms(spark: SparkSession, base_dir: str, key: str = "bullet", work_dir: str | None = None) -> DataFrame:
    """Every alarm as one JSON message under a constant key.

    The messages are written by the monitor, which keeps a checkpoint in
    ``work_dir``: run again on the same folder, it adds the alarms of new files only.
    """
    folder = work_dir or new_work_dir(spark, "alarms")
    jobs.monitor_job(_stored_topic(spark, base_dir, "dn_messages"), read_table(spark, base_dir, "alarm_rules"), folder,
                     alarm_key=key)
    return jobs.monitor_messages(spark, folder)


@sized_state
def evaluator_monitor_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monitor with an evaluator that reads thresholds from the rule store; returns all alarms."""
    folder, stream = _replayed(spark, base_dir, "evaluator-monitor")
    snapshot = alarm_ops.load_rules(read_table(spark, base_dir, "rule_entries"))
    return jobs.evaluator_monitor_job(stream, snapshot, ThresholdEvaluator, folder)


@sized_state
def alarm_feed_job(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                   publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Every alarm of the DN topic once, with a lasting id and its rule's level, however often its message was delivered.

    ``publish`` also receives the alarms as messages.  Run again on the same
    ``work_dir``, it publishes the alarms of new files only.
    """
    folder = work_dir or new_work_dir(spark, "alarm-feed")
    find = feed.by_thresholds(read_table(spark, base_dir, "alarm_rules"), alarm_ops.load_rules(read_table(spark, base_dir, "rule_entries")))
    return feed.alarm_feed(_stored_topic(spark, base_dir, "dn_messages"), find, folder, publish=publish).drop("rule_key")


@sized_state
def plain_points_job(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Points of the plain topic; keys that the registry lacks are answered from recorded lookup responses.

    The found answers are added to the registry table ``registry`` in the job
    folder, where ``registry_sync`` can take it up.
    """
    folder = work_dir or new_work_dir(spark, "plain-points")
    responses = read_table(spark, base_dir, "registry_responses")
    registry = registry_store.load_entries(registry_entries(spark, base_dir), f"{folder}/registry")
    points = jobs.plain_points_job(_stored_topic(spark, base_dir, "plain_messages"), registry,
                                   lambda missing: reg.resolve_misses_from_responses(missing, responses), folder)
    found = reg.found_entries(jobs.found_answers(spark, folder), load_id=-1, fetched_at=None)
    registry_store.load_entries(found, f"{folder}/registry")
    return points


@sized_state
def quarantine_replay_job(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Plain samples of devices registered late, as points once the registry or the lookup service knows their key.

    Run again on the same ``work_dir``, it takes in new messages, entries and answers
    and returns all points released so far.
    """
    folder = work_dir or new_work_dir(spark, "quarantine")
    known = reg.known_keys(registry_entries(spark, base_dir), read_table(spark, base_dir, "registry_responses"))
    quarantine.quarantine_samples(_stored_topic(spark, base_dir, "plain_messages"), known, folder)
    quarantine.release_samples(spark, folder, known)
    return quarantine.released_points(spark, folder)


@sized_state
def latest_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current value of every sensor, kept by a stream over the DN topic."""
    folder, stream = _replayed(spark, base_dir, "latest-readings")
    return jobs.latest_readings(stream, folder)


@sized_state
def restart_from_checkpoint(spark: SparkSession, base_dir: str, rounds: int = 3) -> DataFrame:
    """The cube counter job stopped and restarted from its checkpoint while
    the topic grows: each round publishes more segments and runs the job
    again on the same folder.  Returns the final counters."""
    folder = new_work_dir(spark, "restart")
    records = replay.segmented(spark.read.parquet(table_path(base_dir, "dn_messages")), SEGMENTS * rounds)
    published = 0
    result = None
    for r in range(1, rounds + 1):
        upto = SEGMENTS * r
        files = replay.publish(records, f"{folder}/topic", published, upto - 1)
        published = upto
        stream = read_message_files(spark, f"{folder}/topic", 2 * files)
        result = jobs.cube_counters(stream, folder)
    return result


def _plain_topic(spark: SparkSession, base_dir: str, name: str) -> tuple[str, DataFrame, DataFrame]:
    """A new job folder, the plain topic as a stream, and a snapshot of the registry in that folder."""
    folder, stream = _replayed(spark, base_dir, name, "plain_messages")
    registry_table(spark, base_dir).write.parquet(f"{folder}/registry")
    return folder, stream, spark.read.parquet(f"{folder}/registry")


@sized_state
def statistics_job(spark: SparkSession, base_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """All thirteen statistics over the plain topic resolved through the registry."""
    folder, stream, registry = _plain_topic(spark, base_dir, "statistics")
    return jobs.statistics_job(stream, registry, folder, prefix=prefix)


@sized_state
def light_statistics_job(spark: SparkSession, base_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Four counters plus the distinct dns and things of the latest 5-second
    arrival interval that had points, from one parse of the plain topic."""
    folder, stream, registry = _plain_topic(spark, base_dir, "light-statistics")
    return jobs.light_statistics_job(stream, registry, folder, prefix=prefix)


@sized_state
def apply_stateful_evaluator(spark: SparkSession, base_dir: str) -> DataFrame:
    """The debounced threshold evaluator run per device number in event order
    over the stored DN topic, with rules from the rule store."""
    ship_package(spark)
    folder, stream = _replayed(spark, base_dir, "stateful-evaluator")
    snapshot = alarm_ops.load_rules(read_table(spark, base_dir, "rule_entries"))
    # Files of a stored topic are read in any order, so readings wait for the end.
    return stateful.run_stateful_evaluator(stream, snapshot, folder, wait="7 days", disorder="365 days", ended=True)


# Reference SQL (DuckDB) for the final tables of the streaming jobs.

def _over_dn_points(select: str) -> str:
    from sensorium.plans.dn_points import DN_POINTS_SQL
    return "WITH points AS (" + DN_POINTS_SQL + ")\n" + select


RUNNING_COUNTS_SQL = _over_dn_points(
    "SELECT 'total' AS stat, NULL::VARCHAR AS tenant_id, NULL::VARCHAR AS day, NULL::BIGINT AS component_id, "
    "count(*)::BIGINT AS n FROM points\n"
    "UNION ALL SELECT 'tenant', tenant_id, NULL, NULL, count(*) FROM points GROUP BY tenant_id\n"
    "UNION ALL SELECT 'tenant_day', tenant_id, day, NULL, count(*) FROM points GROUP BY tenant_id, day\n"
    "UNION ALL SELECT 'day', NULL, day, NULL, count(*) FROM points GROUP BY day\n"
    "UNION ALL SELECT 'component', NULL, NULL, component_id, count(*) FROM points GROUP BY component_id")

RUNNING_DISTINCTS_SQL = _over_dn_points(
    "SELECT 'dns' AS stat, NULL::VARCHAR AS tenant_id, NULL::VARCHAR AS day, count(DISTINCT dn)::BIGINT AS n "
    "FROM points\n"
    "UNION ALL SELECT 'things', NULL, NULL, count(DISTINCT thing_id) FROM points\n"
    "UNION ALL SELECT 'things_day', NULL, day, count(DISTINCT thing_id) FROM points GROUP BY day\n"
    "UNION ALL SELECT 'things_tenant_day', tenant_id, day, count(DISTINCT thing_id) FROM points "
    "GROUP BY tenant_id, day\n"
    "UNION ALL SELECT 'components_tenant_day', tenant_id, day, count(DISTINCT component_id) FROM points "
    "GROUP BY tenant_id, day")

WRITE_COUNTERS_SQL = _over_dn_points(
    "SELECT 'htstream:total:dp' AS key, count(*)::BIGINT AS total FROM points\n"
    "UNION ALL SELECT 'htstream:total:dp:tenanid:' || tenant_id, count(*) FROM points GROUP BY tenant_id\n"
    "UNION ALL SELECT 'htstream:total:dp:tenantid:' || tenant_id || ':date:' || day, count(*) FROM points "
    "GROUP BY tenant_id, day\n"
    "UNION ALL SELECT 'htstream:total:dp:date:' || day, count(*) FROM points GROUP BY day\n"
    "UNION ALL SELECT 'htstream:total:dp:compid:' || component_id, count(*) FROM points GROUP BY component_id")

WRITE_MEMBERS_SQL = _over_dn_points(
    "SELECT DISTINCT 'htstream:unique:thingid:tenantid:' || tenant_id || ':date:' || day AS set_key, "
    "tenant_id, day, thing_id FROM points")


def _latest_gauges_sql(points_sql: str, with_end: bool = False) -> str:
    """Per gauge key, its value in the latest 30-second window with points."""
    end = ", make_timestamp(max(end_us)) AS window_end" if with_end else ""
    return (
        "WITH points AS (" + points_sql + "),\n"
        "w AS (SELECT p.*, ((epoch_us(arrival_time) // 5000000) + k) * 5000000 AS end_us\n"
        "      FROM points p, range(1, 7) r(k)),\n"
        "f AS (SELECT 'htstream:unique:dn:active:30' AS key, end_us, count(DISTINCT dn) AS v FROM w GROUP BY end_us\n"
        "  UNION ALL SELECT 'htstream:unique:thingid:active:30:tenantid:' || tenant_id, end_us,\n"
        "         count(DISTINCT thing_id) FROM w GROUP BY tenant_id, end_us\n"
        "  UNION ALL SELECT 'htstream:unique:compid:active:30:tenantid:' || tenant_id, end_us,\n"
        "         count(DISTINCT component_id) FROM w GROUP BY tenant_id, end_us)\n"
        f"SELECT key, arg_max(v, end_us)::BIGINT AS value{end} FROM f GROUP BY key")


def _plain_statistics_sql() -> str:
    from sensorium.plans.keys import _keys_over
    from sensorium.plans.registry import PLAIN_POINTS_SQL
    return ("SELECT * FROM (" + _keys_over(PLAIN_POINTS_SQL) + ")\nUNION ALL SELECT * FROM ("
            + _latest_gauges_sql(PLAIN_POINTS_SQL) + ")")


def _write_gauges_sql() -> str:
    from sensorium.plans.dn_points import DN_POINTS_SQL
    return _latest_gauges_sql(DN_POINTS_SQL, with_end=True)


def _light_statistics_sql() -> str:
    from sensorium.plans.registry import PLAIN_POINTS_SQL
    return (
        "WITH points AS (" + PLAIN_POINTS_SQL + "),\n"
        "i AS (SELECT *, epoch_us(arrival_time) // 5000000 AS slot FROM points)\n"
        "SELECT 'htstream:total:dp' AS key, count(*)::BIGINT AS value FROM points\n"
        "UNION ALL SELECT 'htstream:total:dp:tenanid:' || tenant_id, count(*) FROM points GROUP BY tenant_id\n"
        "UNION ALL SELECT 'htstream:total:dp:tenantid:' || tenant_id || ':date:' || day, count(*) FROM points\n"
        "  GROUP BY tenant_id, day\n"
        "UNION ALL SELECT 'htstream:total:dp:date:' || day, count(*) FROM points GROUP BY day\n"
        "UNION ALL SELECT 'htstream:unique:dn', count(DISTINCT dn) FROM i WHERE slot = (SELECT max(slot) FROM i)\n"
        "UNION ALL SELECT 'htstream:unique:thingid', count(DISTINCT thing_id) FROM i\n"
        "  WHERE slot = (SELECT max(slot) FROM i)")


STATISTICS_JOB_SQL = _plain_statistics_sql()
LIGHT_STATISTICS_JOB_SQL = _light_statistics_sql()
WRITE_GAUGES_SQL = _write_gauges_sql()


def _evaluator_monitor_sql() -> str:
    from sensorium.plans.alarms import APPLY_EVALUATOR_SQL
    return ("SELECT a.rule_key, json_extract_string(e.payload, '$.level') AS level, a.* EXCLUDE (rule_key, evaluator_version)\n"
            "FROM (" + APPLY_EVALUATOR_SQL + ") a JOIN rule_entries e ON e.entry_key = a.rule_key")


def _latest_readings_sql() -> str:
    from sensorium.plans.alarms import TO_READINGS_SQL
    from sensorium.plans.dn_points import DN_POINTS_SQL
    return ("SELECT p.tenant_id, p.dn, p.metric, p.ts_ms, p.raw_value, r.value, p.arrival_time AT TIME ZONE 'UTC' AS arrival_time\n"
            "FROM (" + DN_POINTS_SQL + ") p JOIN (" + TO_READINGS_SQL + ") r USING (kafka_partition, kafka_offset, pos)\n"
            "QUALIFY row_number() OVER (PARTITION BY p.tenant_id, p.dn, p.metric ORDER BY p.ts_ms DESC, p.arrival_time DESC,\n"
            "                           kafka_partition DESC, kafka_offset DESC, pos DESC) = 1")


def _plain_points_job_sql() -> str:
    """Plain points with found lookup answers added to the registry."""
    from sensorium.plans.registry import FLATTEN_POINTS_SQL, RESOLVE_REGISTRY_MISSES_SQL, UPSERT_REGISTRY_SQL
    extended = (f"reg AS (SELECT tenant_id, dsn, metric, dn FROM ({UPSERT_REGISTRY_SQL})\n"
                f"  UNION ALL SELECT tenant_id, dsn, metric, dn FROM ({RESOLVE_REGISTRY_MISSES_SQL}) WHERE found)")
    return ("SELECT p.*, CASE WHEN f.pos IS NULL THEN 'lookup' ELSE 'registry' END AS source\n"
            "FROM (" + FLATTEN_POINTS_SQL.replace(f"reg AS ({UPSERT_REGISTRY_SQL})", extended) + ") p\n"
            "LEFT JOIN (" + FLATTEN_POINTS_SQL + ") f USING (kafka_partition, kafka_offset, pos)")


def _alarm_feed_sql() -> str:
    """Alarms of different message texts, with the level of their rule."""
    from sensorium.plans.alarms import DETECT_ALARMS_SQL
    return f"""
WITH l AS (SELECT entry_key, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload, '$.level') = 'VARCHAR'
                                  THEN json_extract_string(payload, '$.level') END END AS level FROM rule_entries)
SELECT DISTINCT sha256(sha256(m.value) || ':' || pos || ':event_' || rule_id) AS alarm_id, rule_id, level, pos, tenant_id, thing_id,
       component_id, dn, metric, a.value, ts_ms
FROM ({DETECT_ALARMS_SQL}) a JOIN dn_messages m USING (kafka_partition, kafka_offset) LEFT JOIN l ON entry_key = 'event_' || rule_id"""


def _quarantine_replay_sql() -> str:
    """Samples that arrived before the first valid device number of their key."""
    from sensorium.plans.registry import ANSWERS_SQL, PLAIN_SAMPLES_SQL, READ_REGISTRY_SQL
    return f"""
WITH d AS (
  SELECT tenant_id, dsn, metric, fetched_at, 1 AS entry, load_id, position, dn FROM ({READ_REGISTRY_SQL})
  UNION ALL SELECT tenant_id, dsn, metric, fetched_at AT TIME ZONE 'UTC', 0, 0, 0, dn FROM ({ANSWERS_SQL})),
v AS (SELECT * EXCLUDE (dn), upper(hex(from_base64(dn))) AS dn FROM d
      WHERE CASE WHEN regexp_full_match(dn, '[A-Za-z0-9+/]{{22}}==') THEN true ELSE false END),
known AS (SELECT * FROM v QUALIFY row_number() OVER (
  PARTITION BY tenant_id, dsn, metric ORDER BY fetched_at, entry DESC, load_id DESC, position DESC, dn DESC) = 1),
p AS (SELECT s.*, k.dn AS k_dn, k.fetched_at AS released_at, ('0x' || substr(k.dn, 9, 8))::BIGINT AS thing_u,
             ('0x' || substr(k.dn, 17, 16))::UBIGINT::HUGEINT AS comp_u
      FROM ({PLAIN_SAMPLES_SQL}) s JOIN known k USING (tenant_id, dsn, metric)
      WHERE NOT null_sample AND s.arrival_time AT TIME ZONE 'UTC' < k.fetched_at
        AND ts_ms BETWEEN -62135596800000 AND 253402300799999)
SELECT kafka_partition, kafka_offset, pos, tenant_id,
       (CASE WHEN thing_u >= 2147483648 THEN thing_u - 4294967296 ELSE thing_u END)::INT AS thing_id,
       (CASE WHEN comp_u >= 9223372036854775808 THEN comp_u - 18446744073709551616 ELSE comp_u END)::BIGINT AS component_id,
       k_dn AS dn, ts_ms, metric, raw_value, released_at
FROM p"""


PLAIN_POINTS_JOB_SQL = _plain_points_job_sql()
ALARM_FEED_SQL = _alarm_feed_sql()
QUARANTINE_REPLAY_SQL = _quarantine_replay_sql()
EVALUATOR_MONITOR_SQL = _evaluator_monitor_sql()
LATEST_READINGS_SQL = _latest_readings_sql()
