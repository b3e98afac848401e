"""Shows what each filter of a chain removes, for every order in which the chain could run.

Rows are counted once by the set of filters they fail.  A walk over all subsets of
filters, in Gray code, switches one filter at a time and keeps the number of rows
that survive the active ones.  What a filter removes at some place in some order is
then the difference between two subsets, so no order is ever run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorium.llm.scan import cut_lineage
from sensorium.session import ship_package

CAPITALS = bytes(range(65, 91))
MARKS = b"#$%&*|"
#: Filters of texts: short, repetitive, shouting, with marks of code or markup, copied.
TEXT_FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: bytes) -> int:
    """The filters that a UTF-8 text fails by itself, as bits: A is 1, B 2, C 4 and D 8."""
    words = text.split()
    without = lambda chars: len(text) - len(text.translate(None, chars))
    points = len(text) if text.isascii() else len(text.decode("utf-8", "replace"))
    return ((len(words) < 100) + 2 * (100 * len(set(words)) < 80 * len(words)) + 4 * (100 * without(CAPITALS) > 10 * points)
            + 8 * (without(MARKS) > 0))


def document_failures(docs: DataFrame, part: str = "lang") -> DataFrame:
    """``doc_id``, ``part`` and ``failed`` for each row: the filters of ``TEXT_FILTERS`` that it fails, as bits.

    A text is copied (E) if a row with a smaller ``doc_id`` has the same; rows without
    an id are never copies.  Null texts and parts count as empty.
    """
    ship_package(docs.sparkSession)
    names = StructType.fromDDL("doc_id BIGINT, part STRING, text_hash BINARY, failed INT")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = to_arrow_schema(names)
        for batch in batches:
            texts = [text or b"" for text in batch.column(2).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(map(xxhash.xxh3_128_digest, texts), pa.binary()),
                                              pa.array(map(text_failures, texts), pa.int32())], schema=out)

    rows = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                                   F.col("text").cast("string").alias("text")).mapInArrow(run, names))
    first = rows.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copied = F.col("first").isNull() & F.col("doc_id").isNotNull()  # joined by id as well, so a common text is no common key
    return rows.join(first, ["doc_id", "text_hash"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(copied, 16).otherwise(0)).alias("failed"))


def survivors(cells: np.ndarray) -> np.ndarray:
    """Rows that pass all filters of a subset, for each subset, from the rows that fail exactly the filters of a set.

    Sets are bits, and index the first axis of both; further columns are counted alike.
    """
    sets, failing = np.arange(len(cells)), np.zeros(len(cells), int)  # how many active filters each cell fails
    running, states, active = cells.sum(0), np.empty_like(cells), 0
    states[0] = running
    for step in range(1, len(cells)):
        toggled = step & -step
        active ^= toggled
        touched = (sets & toggled) > 0
        if active & toggled:
            running = running - cells[touched & (failing == 0)].sum(0)
            failing[touched] += 1
        else:
            failing[touched] -= 1
            running = running + cells[touched & (failing == 0)].sum(0)
        states[active] = running
    return states


def audit_orders(cells: np.ndarray) -> np.ndarray:
    """The values of ``COUNTS`` for each order and step; ``cells`` counts all, good and toxic rows by the set they fail."""
    states, single = survivors(cells), 1 << np.arange(len(cells).bit_length() - 1)
    order = np.array(list(permutations(range(len(single)))))
    after = np.cumsum(single[order], 1)
    removed, good, toxic = np.moveaxis(states[after - single[order]] - states[after], -1, 0)
    everyone = states[:, 0]
    fails = everyone[0] - everyone[single]
    alone = everyone[len(cells) - 1 - single] - everyone[-1]
    shapley = np.bincount(order.ravel(), removed.ravel()).astype(np.int64)
    return np.stack([everyone[after], removed, fails[order] - removed, alone[order], good, toxic, shapley[order]], -1)


def audit_filters(rows: DataFrame, labels: DataFrame, filters: str = TEXT_FILTERS) -> DataFrame:
    """Counts for each part, order of the filters and step: ``part``, ``filter_order``, ``step`` and ``COUNTS``.

    ``rows`` has ``doc_id``, ``part`` and ``failed``, whose lowest bit stands for the
    first of the ``filters``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``.  At each step,
    ``kept`` rows are left, and ``removed`` go; ``redundant`` ones fail the filter but
    went before; ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost`` of
    the removed have quality 1 and toxic 1.  ``shapley`` is what the filter removes
    in all orders together.  Rows without a label are neither good nor toxic; an
    id with several labels has the greatest.  Empty tables give no rows.
    """
    marked = (labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    cells = (rows.join(marked, "doc_id", "left").groupBy("part", "failed")
             .agg(F.count("*").alias("all"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")])
             .groupBy("part").agg(F.collect_list(F.struct("failed", "all", "good", "toxic")).alias("cells")))  # one for each set
    orders = ["".join(p) for p in permutations(filters)]
    schema = StructType.fromDDL("part STRING, filter_order STRING, step INT, " + ", ".join(f"{c} BIGINT" for c in COUNTS))
    n_filters, n_rows = len(filters), len(orders) * len(filters)
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = to_arrow_schema(schema)
        for batch in batches:
            for part, counted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                table = np.zeros((1 << n_filters, 3), np.int64)
                for cell in counted:
                    table[cell["failed"]] = cell["all"], cell["good"], cell["toxic"]
                found = audit_orders(table).reshape(n_rows, len(COUNTS))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * n_rows), pa.array(np.repeat(orders, n_filters)),
                     pa.array(np.tile(np.arange(1, n_filters + 1, dtype=np.int32), len(orders))), *map(pa.array, found.T)], schema=out)

    return cells.mapInArrow(run, schema)
