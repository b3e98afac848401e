"""From raw documents to packed training sequences, in stages that a scheduler can run one by one.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All stages but
the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.llm.lines import drop_shared_lines
from sensorium.llm.mixing import mix_sources
from sensorium.llm.near_duplicates import keep_one_of_each
from sensorium.llm.packing import pack_documents
from sensorium.llm.quality import keep_good
from sensorium.session import new_work_dir
from sensorium.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return keep_good(docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cuts lines that many documents share."""
    return drop_shared_lines(docs).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeats and drops documents so that large sources weigh less, and shuffles them."""
    return mix_sources(docs).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Packs the tokens of all documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("lines", without_shared_lines),
    ("near_duplicates", distinct_documents),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``base_dir``; results lie in a new folder under ``spark.checkpoint.dir``."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
