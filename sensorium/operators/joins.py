"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bounds below which a lookup table is broadcast: rows, and bytes of the
#: rows written as JSON (which is at least their in-memory size for the
#: short ids, names and device numbers these tables hold).
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def small_side(df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it is proven small, else leave it as is.

    The proof is one aggregation over at most ``max_rows + 1`` rows (a limit
    stops the scan early for a big table): their number and their size as
    JSON text.  Beyond either bound the join stays a shuffle join, which
    adaptive execution may still turn into a broadcast from measured sizes
    and whose skewed partitions it splits.
    """
    rows_bound = MAX_BROADCAST_ROWS if max_rows is None else max_rows
    bytes_bound = MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
    if df.isStreaming:
        return df
    sample = df.limit(rows_bound + 1)
    measured = sample.agg(F.count(F.lit(1)).alias("n"),
                          F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))).alias("bytes")).first()
    if measured["n"] <= rows_bound and (measured["bytes"] or 0) <= bytes_bound:
        return F.broadcast(df)
    return df
