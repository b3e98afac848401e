"""Replay of stored topic records as a stream.

Stored records are split by arrival time into ``segments`` and written, one
segment at a time and in arrival order, into a folder that the file stream
source reads.  ``publish`` can add further segments later, as a live topic
grows, so a stopped job can be restarted on more data.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.sources.messages import STORED_RECORD_SCHEMA, read_message_files
from sensorium.sources.tables import table_path


def segmented(records: DataFrame, segments: int) -> DataFrame:
    """Stored records with a ``segment`` index (0 .. segments-1) by arrival time."""
    t = F.unix_micros("arrival_time")
    lo, hi = records.agg(F.min(t), F.max(t)).first()
    if lo is None:
        return records.withColumn("segment", F.lit(0))
    span = hi - lo + 1
    index = F.floor((t - F.lit(lo)) * F.lit(segments) / F.lit(span)).cast("int")
    return records.withColumn("segment", index)


def publish(records_with_segment: DataFrame, folder: str, first: int, last: int) -> int:
    """Append segments ``first`` .. ``last`` (inclusive) to the topic folder,
    each in its own write so that file times follow arrival order.

    Returns how many files a segment has on average, counting from segment 0: a
    large topic has many, and a batch of few files would then be a small part of a segment.
    """
    for i in range(first, last + 1):
        (records_with_segment.filter(F.col("segment") == i).drop("segment")
         .write.mode("append").parquet(folder))
    return ceil(len(records_with_segment.sparkSession.read.schema(STORED_RECORD_SCHEMA).parquet(folder).inputFiles()) / (last + 1))


def replay_topic(spark: SparkSession, base_dir: str, topic: str, folder: str, segments: int = 4,
                 max_files_per_trigger: int = 1, min_partitions: int | None = None) -> DataFrame:
    """Spool a stored topic into ``folder`` and return it as a message stream
    of about ``max_files_per_trigger`` segments per batch, however many files each has."""
    records = segmented(spark.read.parquet(table_path(base_dir, topic)), segments)
    files = publish(records, folder, 0, segments - 1)
    return read_message_files(spark, folder, max_files_per_trigger * files, min_partitions)
