"""Removes lines that many documents share, such as menus, footers and notices.

Lines are compared by a 128-bit hash of their normalised form.  Only hashes are
grouped and joined; each document is shuffled once, to meet the list of
positions it loses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sensorium.llm.scan import cut_lineage

BLANKS = " \t\n\x0b\f\r"
COUNTS = ("n_lines", "n_dropped")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without white space at both ends and with A-Z in lower case; other letters keep their case."""
    stripped = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(stripped) == F.char_length(stripped)
    return F.when(ascii_only, F.lower(stripped)).otherwise(F.translate(stripped, CAPITALS, CAPITALS.lower()))


def drop_shared_lines(docs: DataFrame, least_docs: int = 3, least_chars: int = 20) -> DataFrame:
    """``docs`` with the shared lines cut from ``text``, and the counts ``n_lines`` (before) and ``n_dropped``.

    A line of at least ``least_chars`` code points that at least ``least_docs``
    different ``doc_id`` hold stays only in the largest of them, every time it
    stands there.  Null texts become empty (one empty line).  Rows with a null
    ``doc_id`` do not count as holders and lose shared lines; rows that repeat a
    ``doc_id`` are parts of one document.  Columns of ``docs`` named like the two
    counts are replaced.
    """
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n", -1)
    held = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lines).alias("at", "line"))
    key = held.select("doc_id", "text_hash", "at", line_key(F.col("line")).alias("key"))
    places = cut_lineage(key.where(F.char_length("key") >= least_chars)
                         .select("doc_id", "text_hash", "at", F.unhex(F.md5("key")).alias("key")))
    # Stored, so that the join below deals both sides anew and adaptive execution can split the places of a very common line.
    shared = cut_lineage(places.groupBy("key", "doc_id").agg(F.lit(1).alias("one"))  # one row per document, before counting
                         .groupBy("key").agg(F.count("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
                         .where(F.col("n_docs") >= least_docs).select("key", "keeper"))
    lost = (places.join(shared, "key").where(F.col("doc_id").isNull() | (F.col("doc_id") < F.col("keeper")))
            .groupBy(F.col("doc_id").alias("lost_id"), F.col("text_hash").alias("lost_hash"))
            .agg(F.collect_set("at").alias("lost_at")))
    joined = (docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), lines.alias("lines"))
              .join(lost.hint("shuffle_hash"),  # builds the side of positions, so texts are not sorted
                    F.col("doc_id").eqNullSafe(F.col("lost_id")) & (F.col("text_hash") == F.col("lost_hash")), "left"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("lost_at"))
    text = (F.when(F.col("lost_at").isNull(), F.array_join("lines", "\n"))
            .otherwise(F.array_join(F.transform(kept, lambda at: F.get("lines", at)), "\n")))
    return joined.select(
        *[text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in COUNTS],
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("lost_at"), F.lit(0)).cast("long").alias("n_dropped"))
