"""Helpers shared by the operators that read whole texts in Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorium.session import checkpoint_root, ship_package

#: ASCII bytes that are not letters or digits become spaces, A-Z become a-z; other bytes stay.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR`` and must exist on every node."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder, so that later reads survive lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def scan_texts(docs: DataFrame, scanner: Callable[[], Callable[[bytes], tuple]], ddl: str) -> DataFrame:
    """One row per document: its ``doc_id`` and what the scanner returns for its UTF-8 text.

    ``scanner`` runs once per task and returns the function applied to each
    text (null: empty).  ``ddl`` names the columns of the returned tuples.
    """
    ship_package(docs.sparkSession)
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = StructType.fromDDL(f"doc_id BIGINT, {ddl}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan, out = scanner(), to_arrow_schema(schema)
        for batch in batches:
            rows = [scan(text or b"") for text in batch.column(1).cast(pa.binary()).to_pylist()]
            columns = zip(*rows) if rows else [[] for _ in out.names[1:]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, kind) for c, kind in zip(map(list, columns), out.types[1:]))],
                schema=out)

    return ids.mapInArrow(run, schema)


class WordCache(dict):
    """Results per word, computed on first use; emptied when it reaches its limit, to bound memory."""

    def __init__(self, compute: Callable[[bytes], object], limit: int = 1_000_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word: bytes):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.compute(word)
        return value
