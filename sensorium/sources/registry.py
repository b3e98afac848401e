"""Registry documents: bulk downloads of (tenant, device serial, metric) -> dn.

A document is ``{"code": 0, "data": [{"tenantId", "dsn", "metricName",
"dn"}]}`` with the dn in base64.  Loads are applied in ``fetched_at`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium import schemas
from sensorium.functions.json import is_json_object, object_elements


def parse_registry_documents(documents: DataFrame) -> DataFrame:
    """One row per document with ``readable`` and its parsed entry array.

    A body is readable when it is a JSON object whose ``data`` is an array.
    """
    parsed = documents.select(
        "load_id", "fetched_at", "body",
        F.from_json("body", schemas.REGISTRY_DOCUMENT_TEXT, schemas.JSON_OPTIONS).alias("_d"))
    data = object_elements(F.col("body"), F.col("_d"), schemas.REGISTRY_ENTRY_TEXT)
    readable = is_json_object(F.col("body"), F.col("_d")) & data.isNotNull()
    return parsed.select("load_id", "fetched_at", "body", readable.alias("readable"),
                         F.when(readable, data).alias("data"))


def read_registry(documents: DataFrame) -> DataFrame:
    """One entry per non-null element of a readable document's ``data``.

    ``position`` is the element's 0-based index; ``tenant_id`` is the decimal
    text of ``tenantId``, quoted or not; missing fields are NULL.
    """
    docs = parse_registry_documents(documents)
    entries = docs.select("load_id", "fetched_at", F.posexplode_outer("data").alias("position", "e"))
    return entries.filter(F.col("position").isNotNull() & F.col("e").isNotNull()).select(
        "load_id", "fetched_at", F.col("position").cast("int").alias("position"),
        F.col("e.tenantId").alias("tenant_id"), F.col("e.dsn").alias("dsn"),
        F.col("e.metricName").alias("metric"), F.col("e.dn").alias("dn"))


def unreadable_documents(documents: DataFrame) -> DataFrame:
    """Documents whose body cannot be read, for reporting."""
    return (parse_registry_documents(documents).filter(~F.col("readable"))
            .select("load_id", "fetched_at", F.length("body").alias("body_length")))
