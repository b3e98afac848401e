"""Fixed schemas.  Nothing is inferred from the data.

JSON scalars are first read as text and converted with ``try_cast``: a quoted
number then still counts as that number, and a value of the wrong type turns
into NULL instead of spoiling the whole message.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()

#: A stored or live message record of a telemetry topic.
MESSAGE = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", L),
    T.StructField("key", S),
    T.StructField("value", S),
    T.StructField("arrival_time", T.TimestampType()),
])

#: DN envelope as text fields, the form ``from_json`` reads.
DN_SAMPLE_TEXT = T.StructType([
    T.StructField("ts", S), T.StructField("k", S), T.StructField("v", S), T.StructField("dn", S),
])
DN_ENVELOPE_TEXT = T.StructType([
    T.StructField("tid", S), T.StructField("did", S), T.StructField("ts", S),
    T.StructField("data", T.ArrayType(DN_SAMPLE_TEXT)),
    T.StructField("_corrupt", S),
])

#: Typed DN sample after conversion.
DN_SAMPLE = T.StructType([
    T.StructField("ts", L), T.StructField("k", S), T.StructField("v", S), T.StructField("dn", S),
])

#: Plain envelope as text fields.
PLAIN_SAMPLE_TEXT = T.StructType([
    T.StructField("ts", S), T.StructField("k", S), T.StructField("v", S),
])
PLAIN_ENVELOPE_TEXT = T.StructType([
    T.StructField("ts", S), T.StructField("tid", S), T.StructField("dsn", S),
    T.StructField("data", T.ArrayType(PLAIN_SAMPLE_TEXT)),
    T.StructField("_corrupt", S),
])

#: Bulk registry document.
REGISTRY_ENTRY_TEXT = T.StructType([
    T.StructField("tenantId", S), T.StructField("dsn", S),
    T.StructField("metricName", S), T.StructField("dn", S),
])
REGISTRY_DOCUMENT_TEXT = T.StructType([
    T.StructField("code", S),
    T.StructField("data", T.ArrayType(REGISTRY_ENTRY_TEXT)),
    T.StructField("_corrupt", S),
])

#: Answer of the single-key registry lookup service.
REGISTRY_RESPONSE_TEXT = T.StructType([
    T.StructField("code", S),
    T.StructField("data", T.StructType([T.StructField("dn", S)])),
    T.StructField("_corrupt", S),
])

#: Columns of a point, the central fact.
POINT_COLUMNS = ["kafka_partition", "kafka_offset", "pos", "tenant_id", "thing_id",
                 "component_id", "dn", "ts_ms", "metric", "raw_value"]

JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
