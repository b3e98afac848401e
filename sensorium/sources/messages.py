"""Message topics: the DN and the plain telemetry topic.

Every reader returns the same fixed columns
``kafka_partition, kafka_offset, key, value, arrival_time`` whether the
records come from a live broker or from stored records, so that downstream
transforms are shared.
"""

from __future__ import annotations

from pyspark.errors import PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.sources.tables import table_path

#: Inputs with at least this many scan partitions (about 8 GB) are not spread.
MAX_SPREAD_PARTITIONS = 64
MESSAGE_COLUMNS = ["kafka_partition", "kafka_offset", "key", "value", "arrival_time"]


def _as_messages(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("kafka_partition").cast("int").alias("kafka_partition"),
        F.col("kafka_offset").cast("bigint").alias("kafka_offset"),
        F.col("msg_key").alias("key"),
        F.col("value"),
        F.col("arrival_time").cast("timestamp").alias("arrival_time"),
    )


def spread(df: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Spread a small input over all cores before heavy per-row work.

    When a scan yields fewer partitions than the session's default
    parallelism (a small table stored in few row groups), JSON parsing would
    run on only that many cores; a round-robin repartition of the raw rows
    fixes that at the price of a small shuffle.  An input of
    ``MAX_SPREAD_PARTITIONS`` scan partitions or more is left alone however
    many cores there are, so no shuffle is added at scale.
    """
    try:
        target = parallelism or df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except (PySparkAttributeError, PySparkNotImplementedError):
        # Sessions without a local SparkContext (Spark Connect) keep the scan's layout.
        return df
    return df.repartition(target) if partitions < min(target, MAX_SPREAD_PARTITIONS) else df


def read_message_table(spark: SparkSession, base_dir: str, topic: str = "dn_messages") -> DataFrame:
    """Stored records of a topic as a batch table."""
    return spread(_as_messages(spark.read.parquet(table_path(base_dir, topic))))


STORED_RECORD_SCHEMA = "kafka_offset BIGINT, kafka_partition INT, msg_key STRING, value STRING, arrival_time TIMESTAMP"


def read_message_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                       min_partitions: int | None = None) -> DataFrame:
    """Stored records of a topic in a folder of Parquet files, read as a stream.

    The schema is fixed, never inferred.  ``max_files_per_trigger`` caps each
    micro-batch; new files dropped into the folder are picked up by later
    batches, and the checkpoint records which files were consumed.
    ``min_partitions`` spreads each batch over at least that many tasks (a
    round-robin shuffle of the raw records; Kafka's ``minPartitions`` does the
    same without one).
    """
    reader = spark.readStream.schema(STORED_RECORD_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    messages = _as_messages(reader.load(folder))
    return messages.repartition(min_partitions) if min_partitions else messages


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               max_offsets_per_trigger: int | None = None, min_partitions: int | None = None,
               starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """A live topic read from Kafka as a stream of messages.

    ``max_offsets_per_trigger`` caps records per batch (rate x partitions x
    trigger seconds); ``min_partitions`` spreads reading over more tasks
    without a shuffle.  Offsets are kept in the query's checkpoint, so a
    restart resumes where the last committed batch ended.  Needs the Kafka
    connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return (reader.load()
            .select(F.col("partition").alias("kafka_partition"),
                    F.col("offset").alias("kafka_offset"),
                    F.col("key").cast("string").alias("key"),
                    F.col("value").cast("string").alias("value"),
                    F.col("timestamp").alias("arrival_time")))

