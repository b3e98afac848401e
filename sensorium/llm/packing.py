"""Packs tokenised documents into sequences of fixed length with little padding.

Documents longer than a sequence are cut.  The histogram of the pieces' lengths
is packed on Spark's driver, longest first, each length going to the emptiest
sequences that can take it (shortest pack first); that work depends on the number of
different lengths, not of documents.  The n-th piece of a length then finds its
sequence and offset by its rank.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from sensorium.llm.scan import WordCache, cut_lineage, scan_texts, tokenizer_file
from sensorium.session import ship_package

#: Words that the fast path handles: ASCII without apostrophes, and accented Latin letters.
PLAIN = re.compile(r"[!-&(-~À-ÖØ-öø-ÿ]+")
FRAGMENT = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+")


class TextEncoder:
    """Token ids of UTF-8 texts under a BPE tokenizer that parts words at white space.

    Equal to the tokenizer's own result: tokens never span white space, so words
    are encoded once and remembered.  Plain words go to the BPE model directly,
    all others through the whole tokenizer.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that byte-level BPE writes as themselves
        hidden = [b for b in range(256) if b not in shown]
        self.byte_chars = {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}
        self.fragments = WordCache(self._fragment, 300_000)
        self.words = WordCache(self._word, 600_000)

    def _fragment(self, text: str) -> bytes:
        spelled = text if text.isascii() else text.encode().decode("latin-1").translate(self.byte_chars)
        return np.array([t.id for t in self.model.tokenize(spelled)], "<u4").tobytes()

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if PLAIN.fullmatch(text) and "<|" not in text:
            return b"".join(map(self.fragments.__getitem__, FRAGMENT.findall(text.lower())))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.words.__getitem__, text.split()))


def cut_documents(docs: DataFrame, tokenizer_path: str | None = None, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of at most ``size`` tokens: ``doc_id``, ``doc_tokens``, ``start``, ``length`` and ``ids_crc32``.

    A document is its tokens and ``end_id``; null and empty texts are ``end_id``
    alone.  The checksum covers the ids as little-endian 32-bit numbers, so that
    whoever encodes the piece again can tell that it is the same.
    """
    path = tokenizer_path or tokenizer_file("word_bpe_49k.json")

    def scanner():
        encoder, end = TextEncoder(path), end_id.to_bytes(4, "little")

        def scan(text: bytes) -> tuple:
            ids = encoder.encode(text) + end
            return len(ids) // 4, [{"start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                                   for at in range(0, len(ids), 4 * size) for part in [ids[at:at + 4 * size]]]
        return scan

    cut = scan_texts(docs, scanner, "doc_tokens BIGINT, pieces ARRAY<STRUCT<start: BIGINT, length: BIGINT, ids_crc32: BIGINT>>")
    return cut.select("doc_id", "doc_tokens", F.inline("pieces"))


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int]]:
    """Places every length of a histogram: (length, first rank, first sequence, offset) in order of length and rank.

    An entry covers the ranks up to the next entry of its length; each following
    rank goes to the following sequence, at the same offset.
    """
    free: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]  # by free space: first sequence, number
    placed, sequences, most = [], 0, 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            while most and not free[most]:
                most -= 1
            if most >= length:
                first, n = free[most].pop()
                space = most
                if n > left:
                    free[most].append((first + left, n - left))
                    n = left
            else:
                n = -(-left // (size // length))  # as few new sequences as hold what is left
                first, space, sequences = sequences, size, sequences + n
            placed.append((length, rank, first, size - space))
            free[space - length].append((first, n))
            most = max(most, space - length)
            rank, left = rank + n, left - n
    return sorted(placed)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, size: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of ``cut_documents`` with their ``sequence_id`` and ``offset``.

    Sequences are numbered from 0 and hold at most ``size`` tokens, without gaps.
    Each row is packed on its own, also where ids or whole rows repeat; an empty
    table gives no pieces; other columns are ignored.
    """
    pieces = cut_lineage(cut_documents(docs, tokenizer_path, size, end_id)).withColumn("part", F.spark_partition_id())
    counts = cut_lineage(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    placed = pack_histogram(histogram, size)  # at most one count for each length up to size was collected
    keys = np.array([(length << 44) + rank for length, rank, _, _ in placed], np.int64)
    firsts, offsets = (np.array([p[i] for p in placed], np.int64) for i in (2, 3))

    before = counts.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    in_part = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32"))
    ranked = (pieces.withColumn("in_part", in_part).join(before, ["length", "part"])
              .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("in_part") - 1).alias("rank")))
    schema = StructType.fromDDL("doc_id BIGINT, start BIGINT, length BIGINT, ids_crc32 BIGINT, doc_tokens BIGINT,"
                                " sequence_id BIGINT, offset BIGINT")
    ship_package(docs.sparkSession)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = to_arrow_schema(schema)
        for batch in batches:
            key = (batch.column(2).to_numpy(zero_copy_only=False) << 44) + batch.column(5).to_numpy(zero_copy_only=False)
            at = np.searchsorted(keys, key, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(firsts[at] + key - keys[at]), pa.array(offsets[at])], schema=out)

    return ranked.mapInArrow(place, schema)
