"""Jobs over the plain telemetry topic and the device-number registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions import device_numbers as dnf
from sensorium.operators import plain, registry_store
from sensorium.operators import registry as reg
from sensorium.session import new_work_dir
from sensorium.sources import registry as docs
from sensorium.sources.messages import read_message_table
from sensorium.sources.tables import read_table

POINT_COLUMNS = plain.POINT_COLUMNS


def registry_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return docs.read_registry(read_table(spark, base_dir, "registry_documents"))


def registry_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.upsert_registry(registry_entries(spark, base_dir))


def plain_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    return plain.parse_envelopes(read_message_table(spark, base_dir, "plain_messages"))


def plain_classified(spark: SparkSession, base_dir: str) -> DataFrame:
    return plain.classify_plain_samples(plain_envelopes(spark, base_dir), registry_table(spark, base_dir))


def plain_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return plain.points_of(plain_classified(spark, base_dir))


def read_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry_entries(spark, base_dir)


def upsert_registry(spark: SparkSession, base_dir: str, registry_dir: str | None = None) -> DataFrame:
    """Write the registry table; entries of an existing one that no document names stay (see :func:`registry_sync`)."""
    return registry_sync(spark, base_dir, registry_dir)


def registry_sync(spark: SparkSession, base_dir: str, registry_dir: str | None = None) -> DataFrame:
    """Bulk-load all registry documents into the registry table in ``registry_dir`` and return it.

    The default is a new folder under the checkpoint root.  In an existing
    registry, keys absent from the documents are kept, and only buckets with
    new entries are written.  Unreadable documents are added to a table beside
    it for reporting.
    """
    documents = read_table(spark, base_dir, "registry_documents")
    target = registry_dir or new_work_dir(spark, "registry")
    docs.unreadable_documents(documents).write.mode("append").parquet(f"{target}/unreadable")
    return registry_store.load_entries(docs.read_registry(documents), target).select(*reg.REGISTRY_COLUMNS)


def decode_base64_dns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry entry dns normalised to upper-case hex (NULL when not 16 bytes)."""
    entries = registry_entries(spark, base_dir).filter(F.col("dn").isNotNull())
    return entries.select("load_id", "position", F.col("dn").alias("dn_b64"),
                          dnf.base64_dn_to_hex(F.col("dn")).alias("dn_hex"))


def parse_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    return plain_envelopes(spark, base_dir).select(
        "kafka_partition", "kafka_offset", "parsed", "ts", "tid", "dsn", "data")


def lookup_device_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    samples = plain.plain_samples(plain_envelopes(spark, base_dir)).filter(~F.col("null_sample"))
    looked = reg.lookup_device_numbers(samples, registry_table(spark, base_dir))
    return looked.select("kafka_partition", "kafka_offset", "pos", "tenant_id", "dsn", "metric", "dn_b64")


def flatten_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return plain_points(spark, base_dir).select(*POINT_COLUMNS)


def split_plain_rejects(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Messages and samples that yield no point, written to ``work_dir/rejects``.

    The table also holds each sample's registry key, so that unresolved ones
    can be looked up later.
    """
    target = f"{work_dir or new_work_dir(spark, 'plain-rejects')}/rejects"
    plain.rejects_of(plain_classified(spark, base_dir)).write.parquet(target)
    return spark.read.parquet(target).select("kafka_partition", "kafka_offset", "pos", "reason", "raw")


def to_stat_points(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return plain.to_stat_points(plain_points(spark, base_dir), tz)


def resolve_registry_misses(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Answer every key the registry misses from the recorded lookup-service
    responses, once per key, and write the found ones back as a new load:
    ``resolved`` and the updated ``registry`` land in ``work_dir`` (by default a
    new folder under the checkpoint root); the latter can be the next
    ``registry_dir`` of :func:`registry_sync`."""
    lookups = lookup_device_numbers(spark, base_dir)
    misses = reg.registry_misses(lookups)
    resolved = reg.resolve_misses_from_responses(misses, read_table(spark, base_dir, "registry_responses"))
    target = work_dir or new_work_dir(spark, "registry-misses")
    resolved.write.parquet(f"{target}/resolved")
    result = spark.read.parquet(f"{target}/resolved")
    found = reg.found_entries(result, load_id=-1, fetched_at=None)
    registry_store.load_entries(registry_entries(spark, base_dir).unionByName(found), f"{target}/registry")
    return result


# Reference SQL (DuckDB) over the stored tables, used by the tests.

_INT = "CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS BIGINT) END"
_OBJECT = ("coalesce(CASE WHEN json_valid({v}) THEN json_type({v}) = 'OBJECT'"
           " AND left(trim({v}, E' \\t\\n\\r'), 1) = '{{' AND right(trim({v}, E' \\t\\n\\r'), 1) = '}}' END, false)")

#: Entries of readable registry documents.
READ_REGISTRY_SQL = f"""
WITH docs AS (
  SELECT load_id, fetched_at, body::JSON AS j FROM registry_documents
  WHERE {_OBJECT.format(v='body')} AND json_type(body, '$.data') = 'ARRAY'),
el AS (
  SELECT load_id, fetched_at, i AS position, json_extract(j, '$.data[' || i || ']') AS e
  FROM docs, range(0, json_array_length(j, '$.data')::BIGINT) AS r(i))
SELECT load_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, position::INT AS position,
       json_extract_string(e, '$.tenantId') AS tenant_id,
       json_extract_string(e, '$.dsn') AS dsn, json_extract_string(e, '$.metricName') AS metric,
       json_extract_string(e, '$.dn') AS dn
FROM el WHERE json_type(e) <> 'NULL'
"""

#: The registry: last entry per exact key.
UPSERT_REGISTRY_SQL = f"""
WITH entries AS ({READ_REGISTRY_SQL})
SELECT tenant_id, dsn, metric, arg_max(dn, (fetched_at, load_id, position)) AS dn,
       arg_max(load_id, (fetched_at, load_id, position)) AS load_id,
       'ht:dn:tid:' || tenant_id || ':dsn:' || dsn || ':metric:' || metric AS redis_key
FROM entries
WHERE tenant_id IS NOT NULL AND dsn IS NOT NULL AND metric IS NOT NULL AND dn IS NOT NULL
GROUP BY tenant_id, dsn, metric
"""

DECODE_BASE64_DNS_SQL = f"""
WITH entries AS ({READ_REGISTRY_SQL})
SELECT load_id, position, dn AS dn_b64,
       CASE WHEN regexp_full_match(dn, '[A-Za-z0-9+/]{{22}}==') THEN upper(hex(from_base64(dn))) END AS dn_hex
FROM entries WHERE dn IS NOT NULL
"""

#: Every data element of a parsed plain envelope with its registry dn and reason.
PLAIN_SAMPLES_SQL = f"""
WITH env AS (
  SELECT kafka_partition, kafka_offset, arrival_time, value::JSON AS j FROM plain_messages
  WHERE {_OBJECT.format(v='value')}),
el AS (
  SELECT kafka_partition, kafka_offset, arrival_time,
         json_extract_string(j, '$.tid') AS tenant_id, json_extract_string(j, '$.dsn') AS dsn,
         {_INT.format(x="json_extract_string(j, '$.ts')")} AS env_ts,
         i AS pos, json_extract(j, '$.data[' || i || ']') AS e
  FROM env, range(0, coalesce(CASE WHEN json_type(j, '$.data') = 'ARRAY'
                                   THEN json_array_length(j, '$.data')::BIGINT END, 0)) AS r(i)),
s AS (
  SELECT kafka_partition, kafka_offset, arrival_time, pos::INT AS pos, tenant_id, dsn, env_ts,
         json_type(e) = 'NULL' AS null_sample, json_extract_string(e, '$.k') AS metric,
         json_extract_string(e, '$.v') AS raw_value,
         {_INT.format(x="json_extract_string(e, '$.ts')")} AS sample_ts
  FROM el),
reg AS ({UPSERT_REGISTRY_SQL}),
l AS (
  SELECT s.*, reg.dn AS dn_b64, coalesce(s.sample_ts, s.env_ts, 0) AS ts_ms,
         CASE WHEN regexp_full_match(reg.dn, '[A-Za-z0-9+/]{{22}}==') THEN upper(hex(from_base64(reg.dn))) END AS dn
  FROM s LEFT JOIN reg ON s.tenant_id = reg.tenant_id AND s.dsn = reg.dsn AND s.metric = reg.metric)
SELECT *, CASE WHEN null_sample THEN 'null_sample'
               WHEN dn_b64 IS NULL THEN 'unresolved'
               WHEN dn IS NULL THEN 'bad_dn'
               WHEN ts_ms NOT BETWEEN -62135596800000 AND 253402300799999 THEN 'bad_ts' END AS reason
FROM l
"""

LOOKUP_DEVICE_NUMBERS_SQL = f"""
WITH s AS ({PLAIN_SAMPLES_SQL})
SELECT kafka_partition, kafka_offset, pos, tenant_id, dsn, metric, dn_b64 FROM s WHERE NOT null_sample
"""

_PLAIN_POINTS = f"""
WITH s AS ({PLAIN_SAMPLES_SQL}),
p AS (SELECT *, ('0x' || substr(dn, 9, 8))::BIGINT AS thing_u, ('0x' || substr(dn, 17, 8))::BIGINT AS hi_u,
             ('0x' || substr(dn, 25, 8))::BIGINT AS lo_u FROM s WHERE reason IS NULL)
SELECT kafka_partition, kafka_offset, pos, tenant_id,
       (CASE WHEN thing_u >= 2147483648 THEN thing_u - 4294967296 ELSE thing_u END)::INT AS thing_id,
       ((CASE WHEN hi_u >= 2147483648 THEN hi_u - 4294967296 ELSE hi_u END) * 4294967296 + lo_u)::BIGINT
         AS component_id,
       dn, ts_ms, metric, raw_value, CAST(CAST(epoch_ms(ts_ms) AS DATE) AS VARCHAR) AS day, arrival_time
FROM p
"""

#: Points of the plain topic, with their UTC day and arrival time.
PLAIN_POINTS_SQL = _PLAIN_POINTS

FLATTEN_POINTS_SQL = (f"WITH q AS ({_PLAIN_POINTS}) SELECT kafka_partition, kafka_offset, pos, tenant_id, "
                      "thing_id, component_id, dn, ts_ms, metric, raw_value FROM q")
TO_STAT_POINTS_SQL = (f"WITH q AS ({_PLAIN_POINTS}) SELECT kafka_partition, kafka_offset, pos, tenant_id, "
                      "thing_id, component_id, dn, ts_ms, metric, day FROM q")
SPLIT_PLAIN_REJECTS_SQL = f"""
WITH s AS ({PLAIN_SAMPLES_SQL})
SELECT kafka_partition, kafka_offset, pos, reason, NULL::VARCHAR AS raw FROM s WHERE reason IS NOT NULL
UNION ALL
SELECT kafka_partition, kafka_offset, NULL::INT, 'bad_json', value FROM plain_messages
WHERE NOT {_OBJECT.format(v='value')}
"""

#: Every answer of the lookup service, with "0" where it holds no device number.
ANSWERS_SQL = f"""
SELECT tenant_id, dsn, metric, fetched_at,
       coalesce(CASE WHEN status = 200 AND {_OBJECT.format(v='body')} AND json_type(body, '$.data') = 'OBJECT'
                     THEN json_extract_string(body, '$.data.dn') END, '0') AS dn
FROM registry_responses
"""

RESOLVE_REGISTRY_MISSES_SQL = f"""
WITH misses AS (
  SELECT DISTINCT tenant_id, dsn, metric FROM ({LOOKUP_DEVICE_NUMBERS_SQL})
  WHERE dn_b64 IS NULL AND tenant_id IS NOT NULL AND dsn IS NOT NULL AND metric IS NOT NULL),
answers AS ({ANSWERS_SQL}),
latest AS (
  SELECT tenant_id, dsn, metric, arg_max(dn, (fetched_at, dn <> '0')) AS dn FROM answers
  GROUP BY tenant_id, dsn, metric)
SELECT m.tenant_id, m.dsn, m.metric, coalesce(l.dn, '0') AS dn, coalesce(l.dn, '0') <> '0' AS found
FROM misses m LEFT JOIN latest l USING (tenant_id, dsn, metric)
"""
