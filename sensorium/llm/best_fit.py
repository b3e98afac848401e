"""Packs whole documents into sequences of fixed length, one after the other, by best fit.

Only documents longer than a sequence are cut.  Pieces are dealt at random over
tasks.  Each task keeps a fixed number of sequences open and puts every piece where
the least space is left over; a bitset of free spaces finds that place at once.  When
a piece fits nowhere and all are open, the fullest sequence closes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorium.llm.packing import cut_documents
from sensorium.llm.scan import cut_lineage
from sensorium.session import ship_package

#: Pieces that one task packs, on average: enough to leave few sequences half empty at its end.
PIECES_PER_TASK = 20_000
SCHEMA = ("doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, doc_tokens BIGINT, sequence_id BIGINT,"
          " offset BIGINT")


class OpenSequences:
    """At most ``limit`` sequences of ``size`` tokens that still take pieces, by their free space."""

    def __init__(self, size: int, limit: int):
        self.size, self.limit = size, limit
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]
        self.spaces = self.open = self.started = 0  # bit f of ``spaces``: a sequence with f free tokens is open

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.spaces ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece of 1 to ``size`` tokens."""
        if enough := self.spaces >> length:
            free = length + (enough & -enough).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)  # closed for good
            sequence, free = self.started, self.size
            self.started += 1
        if left := free - length:
            self.by_free[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.size - free


def pack_whole_documents(docs: DataFrame, tokenizer_path: str | None = None, size: int = 4096, end_id: int = 1,
                         limit: int = 256) -> DataFrame:
    """Where each piece of each document lies: the columns of ``SCHEMA``.

    A document is its tokens and ``end_id``; null and empty texts are ``end_id``
    alone.  Sequences have no gaps; their numbers are unique, but not consecutive.
    Each row is packed on its own, also where ids or whole rows repeat; an empty
    table gives no pieces; other columns are ignored.  Rows are put in a fixed
    order before they are packed, so a task that runs again gives the same places.
    """
    pieces = cut_lineage(cut_documents(docs, tokenizer_path, size, end_id))
    order = [F.xxhash64("doc_id", "start", "ids_crc32"), "doc_id", "start", "ids_crc32"]
    dealt = (pieces.select("doc_id", (F.col("start") / size).cast("int").alias("piece"), "start", "length", "ids_crc32", "doc_tokens")
             .repartition(-(-pieces.count() // PIECES_PER_TASK) or 1, "doc_id", "start", "ids_crc32").sortWithinPartitions(*order))
    schema = StructType.fromDDL(SCHEMA)
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, first, out = OpenSequences(size, limit), TaskContext.get().partitionId() << 33, to_arrow_schema(schema)
        for batch in batches:
            placed = list(map(sequences.place, batch.column("length").to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([first + s for s, _ in placed], pa.int64()),
                                              pa.array([offset for _, offset in placed], pa.int64())], schema=out)

    return dealt.mapInArrow(run, schema)
