"""Jobs turning DN points into readings and alarms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.operators import alarms, readings
from sensorium.plans.dn_points import dn_points
from sensorium.session import new_work_dir
from sensorium.sources.tables import read_table

READING_COLUMNS = readings.READING_COLUMNS


def dn_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings.to_readings(dn_points(spark, base_dir))


def alarm_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "alarm_rules")


def to_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return dn_readings(spark, base_dir).select(*READING_COLUMNS)


def to_readings_zero_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings.to_readings_zero_filled(dn_points(spark, base_dir)).select(*READING_COLUMNS)


def match_rule_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return alarms.match_rule_ids(dn_readings(spark, base_dir), alarm_rules(spark, base_dir))


def detect_alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    return alarms.detect_alarms(dn_readings(spark, base_dir), alarm_rules(spark, base_dir))


def alarms_by_rule_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and alarms per rule and event day, to tune thresholds that fire too often or never."""
    return alarms.alarms_by_rule_day(dn_readings(spark, base_dir), alarm_rules(spark, base_dir))


def load_rules(spark: SparkSession, base_dir: str, reload: bool = False) -> DataFrame:
    """The rule store as it is now, in a table of its own; with ``reload``, read from the store itself.

    A monitor takes the first at its start, or calls the second for each batch (see
    ``rules_loader`` of ``streaming.jobs.monitor_job``).
    """
    if reload:
        return alarms.load_rules(read_table(spark, base_dir, "rule_entries"))
    snapshot = f"{new_work_dir(spark, 'rules')}/snapshot"
    alarms.load_rules(read_table(spark, base_dir, "rule_entries")).write.parquet(snapshot)
    return spark.read.parquet(snapshot)


def apply_evaluator(spark: SparkSession, base_dir: str) -> DataFrame:
    """The threshold-expression evaluator run over all readings with the
    rule-store snapshot."""
    snapshot = alarms.load_rules(read_table(spark, base_dir, "rule_entries"))
    return alarms.apply_evaluator(dn_readings(spark, base_dir), snapshot, alarms.ThresholdPayloadEvaluator)


# Reference SQL (DuckDB) over the stored tables, used by the tests.

def _readings_sql(value: str) -> str:
    from sensorium.plans.dn_points import DN_POINTS_SQL
    return (
        "WITH points AS (" + DN_POINTS_SQL + "),\n"
        "t AS (SELECT *, trim(raw_value, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS txt\n"
        "      FROM points),\n"
        "n AS (SELECT *, CASE\n"
        "  WHEN regexp_full_match(txt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')\n"
        "    THEN TRY_CAST(txt AS DOUBLE)\n"
        "  WHEN regexp_full_match(lower(txt), '[+-]?nan') THEN 'nan'::DOUBLE\n"
        "  WHEN regexp_full_match(lower(txt), '[+-]?inf(inity)?')\n"
        "    THEN CASE WHEN left(txt, 1) = '-' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS num FROM t)\n"
        "SELECT kafka_partition, kafka_offset, pos, tenant_id, thing_id, component_id, dn, ts_ms, metric,\n"
        f"       {value} AS value FROM n")


#: Half-up rounding at two decimals of the shortest decimal text of the value.
TO_READINGS_SQL = _readings_sql(
    "CASE WHEN isnan(num) OR isinf(num) OR abs(num) >= 1e18 THEN num "
    "ELSE round(TRY_CAST(num::VARCHAR AS DECIMAL(38, 18)), 2)::DOUBLE END")
TO_READINGS_ZERO_FILLED_SQL = _readings_sql("coalesce(num, 0.0)")

_RULE_MATCH = """
  r.value IS NOT NULL AND NOT isnan(r.value)
  AND CASE ru.op WHEN 'gt' THEN r.value > ru.threshold WHEN 'ge' THEN r.value >= ru.threshold
                 WHEN 'lt' THEN r.value < ru.threshold WHEN 'le' THEN r.value <= ru.threshold
                 WHEN 'eq' THEN r.value = ru.threshold WHEN 'ne' THEN r.value <> ru.threshold END"""
_VALID_RULES = ("SELECT * FROM alarm_rules WHERE op IN ('gt', 'ge', 'lt', 'le', 'eq', 'ne') AND metric IS NOT NULL "
                "AND component_id IS NOT NULL AND threshold IS NOT NULL AND NOT isnan(threshold)")

MATCH_RULE_IDS_SQL = (
    "WITH r AS (" + TO_READINGS_SQL + "), ru AS (" + _VALID_RULES + ")\n"
    "SELECT r.kafka_partition, r.kafka_offset, r.pos,\n"
    "       coalesce(list_sort(list_distinct(list(ru.rule_id) FILTER (WHERE ru.rule_id IS NOT NULL))), [])\n"
    "         AS rule_ids\n"
    "FROM r LEFT JOIN ru ON r.component_id = ru.component_id AND r.metric = ru.metric AND" + _RULE_MATCH + "\n"
    "GROUP BY r.kafka_partition, r.kafka_offset, r.pos")

DETECT_ALARMS_SQL = (
    "WITH r AS (" + TO_READINGS_SQL + "), ru AS (" + _VALID_RULES + ")\n"
    "SELECT ru.rule_id, r.kafka_partition, r.kafka_offset, r.pos, r.tenant_id, r.thing_id, r.component_id, r.dn,\n"
    "       r.metric, r.value, r.ts_ms\n"
    "FROM r JOIN ru ON r.component_id = ru.component_id AND r.metric = ru.metric AND" + _RULE_MATCH)

LOAD_RULES_SQL = "SELECT entry_key AS rule_key, payload FROM rule_entries WHERE starts_with(entry_key, 'event_')"

#: The bundled threshold-expression evaluator over rule-store payloads.
APPLY_EVALUATOR_SQL = (
    "WITH r AS (" + TO_READINGS_SQL + "),\n"
    "e AS (SELECT entry_key AS rule_key, payload FROM rule_entries\n"
    "      WHERE starts_with(entry_key, 'event_') AND json_valid(payload)),\n"
    "p AS (SELECT rule_key, TRY_CAST(json_extract_string(payload, '$.component') AS BIGINT) AS component_id,\n"
    "             json_extract_string(payload, '$.metric') AS metric,\n"
    "             string_split(json_extract_string(payload, '$.expr'), ' ') AS parts FROM e),\n"
    "ru AS (SELECT rule_key, component_id, metric, parts[2] AS op, TRY_CAST(parts[3] AS DOUBLE) AS threshold\n"
    "       FROM p WHERE len(parts) = 3 AND parts[1] = 'value' AND parts[2] IN ('gt', 'ge', 'lt', 'le', 'eq', 'ne')\n"
    "         AND component_id IS NOT NULL AND metric IS NOT NULL)\n"
    "SELECT r.kafka_partition, r.kafka_offset, r.pos, r.tenant_id, r.thing_id, r.component_id, r.dn, r.metric,\n"
    "       r.value, r.ts_ms, ru.rule_key, 'threshold-expr-1' AS evaluator_version\n"
    "FROM r JOIN ru ON r.component_id = ru.component_id AND r.metric = ru.metric\n"
    "  AND ru.threshold IS NOT NULL AND NOT isnan(ru.threshold) AND" + _RULE_MATCH)
