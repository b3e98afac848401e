"""Nearest neighbours by inner product, with one-bit codes that spare most exact comparisons.

Each vector is turned by a random rotation and stored as the signs of its
coordinates, with its length and the inner product between the turned vector and
its signs.  Together they estimate the inner product with any query, with an
error bound.  Only vectors whose upper bound reaches the k-th largest lower bound
of a query are compared exactly.

Queries and candidates are dealt into blocks; each pair of blocks is one task that
returns the k best of its candidates for each of its queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from sensorium.session import ship_package

#: Rows of a block on average.
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192


def rotation(dims: int, bits: int, seed: int = 0) -> np.ndarray:
    """``dims`` random orthonormal rows of length ``bits`` (at least ``dims``)."""
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dims)))
    return q.T


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths, and inner products of each turned unit vector with its unit sign vector."""
    lengths = np.linalg.norm(vectors, axis=1)
    turned = (vectors / lengths[:, None]) @ turn
    aligned = np.abs(turned).sum(1) / np.sqrt(turn.shape[1])
    return np.packbits(turned > 0, axis=1), lengths, aligned


def bounds(queries: np.ndarray, codes: tuple[np.ndarray, np.ndarray, np.ndarray], turn: np.ndarray,
           width: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of all queries with all coded vectors, and the errors to allow for.

    The part of a query that the signs miss is random after the rotation, with a
    standard deviation of about its length times tan(angle) / sqrt(bits);
    ``width`` is the number of standard deviations allowed.
    """
    packed, lengths, aligned = codes
    bits = turn.shape[1]
    signs = np.unpackbits(packed, axis=1, count=bits).astype(np.float32) * 2 - 1
    scale = lengths / aligned
    estimate = ((queries @ turn).astype(np.float32) @ signs.T) * (scale / np.sqrt(bits)).astype(np.float32)
    spread = lengths * np.sqrt(np.maximum(0, 1 - aligned ** 2)) / aligned / np.sqrt(bits - 1)
    return estimate, width * np.linalg.norm(queries, axis=1)[:, None] * spread[None, :]


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, bits: int,
                 width: float) -> list[tuple[int, int, float]]:
    """The ``k`` nearest candidates of each query, but for itself: query id, candidate id, exact inner product.

    An id with several vectors takes one place, by its largest product.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    each_id, first = np.unique(ids, return_index=True)
    turn = rotation(vectors.shape[1], max(bits, vectors.shape[1]))
    codes, found = encode(vectors, turn), []
    for at in range(0, len(queries), 256):
        part = queries[at:at + 256]
        estimate, error = bounds(part, codes, turn, width)
        for i, query in enumerate(part):
            query_id = query_ids[at + i]
            lowest = np.maximum.reduceat(estimate[i] - error[i], first)[each_id != query_id]
            least = np.partition(lowest, -k)[-k] if len(lowest) > k else -np.inf
            near = np.flatnonzero((ids != query_id) & (estimate[i] + error[i] >= least))
            exact = (vectors[near] * query).sum(1)
            ranked = np.lexsort((ids[near], -exact))
            best = ranked[np.sort(np.unique(ids[near[ranked]], return_index=True)[1])[:k]]
            found += zip([query_id] * len(best), ids[near[best]], exact[best])
    return found


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, bits: int = 512, width: float = 3.0) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest vectors of each query.

    Both tables have ``vec_id`` and ``embedding``.  Nearness is the inner product
    in double precision; ties go to the smaller ``vec_id``.  Rows with the id of
    the query are no candidates for it.  Vectors that are null, zero or hold null
    or non-finite components take no part, nor do rows without an id; rows that
    repeat an id count once, with the largest product.  Vectors whose
    dimension differs from a query's are no candidates for it.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    usable = lambda df: (df.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)).dropDuplicates(["vec_id", "embedding"]).withColumn("dims", F.size("embedding")))
    blocks = lambda df, size: max(1, -(-df.count() // size))
    n_queries, n_candidates = blocks(queries, QUERY_BLOCK), blocks(vectors, CANDIDATE_BLOCK)
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sought = usable(queries).select("*", deal(n_queries).alias("query_block"), every(n_candidates).alias("block"))
    stored = usable(vectors).select("*", every(n_queries).alias("query_block"), deal(n_candidates).alias("block"))
    ship_package(vectors.sparkSession)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if len(left) and len(right):
            matrix = lambda t: np.stack(t.column("embedding").to_numpy())
            rows = search_block(left.column("vec_id").to_numpy(), matrix(left), right.column("vec_id").to_numpy(),
                                matrix(right), k, bits, width)
        columns = list(zip(*rows)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    keys = ["query_block", "block", "dims"]
    found = (sought.groupBy(*keys).cogroup(stored.groupBy(*keys))
             .applyInArrow(search, "query_id BIGINT, vec_id BIGINT, score DOUBLE"))
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
