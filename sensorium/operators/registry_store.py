"""The stored device-number registry, of which a load rewrites only what it touches.

Entries are dealt to buckets by a hash of their key.  A load writes the touched
buckets to new folders, then a list of the folder of every bucket.  Readers
follow the newest complete list, so a load shows all at once or, if it fails,
not at all.  Folders that the newest list does not name may be removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators import registry as reg
from sensorium.streaming.sinks import last_numbered

SCHEMA = ("tenant_id STRING, dsn STRING, metric STRING, dn STRING, load_id BIGINT, redis_key STRING, "
          "fetched_at TIMESTAMP, position INT")
LIST_SCHEMA = "bucket INT, folder STRING, buckets INT"


def _bucket(buckets: int) -> Column:
    return F.pmod(F.hash(*reg.KEY), F.lit(buckets)).alias("bucket")


def bucket_folders(spark: SparkSession, folder: str) -> dict[int, tuple[str, int]]:
    """Bucket -> its current folder and the number of buckets; buckets without entries are left out."""
    version = last_numbered(spark, f"{folder}/versions/version=*/_SUCCESS")
    if version is None:
        return {}
    listed = spark.read.schema(LIST_SCHEMA).parquet(f"{folder}/versions/version={version}")
    return {row.bucket: (row.folder, row.buckets) for row in listed.collect()}


def _read(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    if not names:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(*[f"{folder}/{name}" for name in names])


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """The registry stored in ``folder``; empty before the first load."""
    return _read(spark, folder, [name for name, _ in bucket_folders(spark, folder).values()])


def load_entries(entries: DataFrame, folder: str, buckets: int = 32) -> DataFrame:
    """Merge ``entries`` into the registry in ``folder`` by the rules of ``upsert_registry``, and return it.

    The first load sets the number of buckets; each is written by one task.  Of
    two loads at the same time, the one that ends last fails and changes nothing.
    """
    spark = entries.sparkSession
    # Chosen before reading, so that a load that ends in between takes the number.
    version = 1 + (last_numbered(spark, f"{folder}/versions/version=*") or 0)
    current = bucket_folders(spark, folder)
    buckets = next((count for _, count in current.values()), buckets)
    fresh = reg.upsert_registry(entries).persist()
    try:
        touched = sorted(row.bucket for row in fresh.select(_bucket(buckets)).distinct().collect())
        if touched:
            stored = _read(spark, folder, [current[bucket][0] for bucket in touched if bucket in current])
            data = f"data/{uuid.uuid4().hex[:12]}"
            (reg.upsert_registry(fresh, stored).select("*", _bucket(buckets)).repartition("bucket")
             .write.partitionBy("bucket").parquet(f"{folder}/{data}"))
            current |= {bucket: (f"{data}/bucket={bucket}", buckets) for bucket in touched}
            listed = spark.createDataFrame([(bucket, *place) for bucket, place in current.items()], LIST_SCHEMA)
            listed.coalesce(1).write.parquet(f"{folder}/versions/version={version}")
    finally:
        fresh.unpersist()
    return read_store(spark, folder)
