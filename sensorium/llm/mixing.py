"""Mixes sources to target weights by repeating or leaving out documents at random.

The rate of a source is its target share of all text divided by its present
share.  Each document is repeated a Poisson number of times with that mean,
found by inverting the distribution at a number hashed from the document, so
the result does not depend on partitions and can be computed again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from sensorium.llm.scan import cut_lineage
from sensorium.operators.joins import small_side

#: A larger mean is drawn as the sum of several parts with equal means, none above this.
PART = 8.0
#: Logarithms of the factorials of the counts tabulated for one part; higher counts are less likely than 1e-30.
LOG_FACTORIALS = [math.lgamma(k + 1) for k in range(64)]


def uniform(*columns: Column) -> Column:
    """A number from 0 (inclusive) to 1 (exclusive), hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.5) -> DataFrame:
    """``source`` and ``rate``, the mean number of copies that brings each source to its target weight.

    Sources are measured in characters; a null ``source`` is a source of its own.
    Without ``weights`` the target of a source is its size to the power
    ``exponent``: 1 leaves the mix as it is, 0 makes all sources equal.  With
    ``weights``, sources not named there get none.  The total size stays.
    """
    sizes = cut_lineage(docs.groupBy("source").agg(
        F.sum(F.coalesce(F.char_length("text"), F.lit(0)) + 1).cast("double").alias("size")))
    weight = F.pow("size", F.lit(exponent))
    if weights is not None:
        weight = F.lit(0.0)
        for source, value in weights.items():
            weight = F.when(F.col("source") == source, F.lit(float(value))).otherwise(weight)
    total = sizes.agg(F.sum("size").alias("size"), F.sum(weight).alias("weight")).first()
    scale = total["size"] / total["weight"] if total["weight"] else 0.0
    return sizes.select("source", (weight * scale / F.col("size")).alias("rate"))


def poisson_table(rates: DataFrame) -> DataFrame:
    """For each rate: the number of ``parts`` and ``below``, the cumulative distribution of one part."""
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / PART).cast("int"))
    mean = F.greatest(F.col("rate") / F.col("parts"), F.lit(1e-300))
    chance = F.transform(F.array(*map(F.lit, LOG_FACTORIALS)),
                         lambda log_factorial, k: F.exp(k * F.log(mean) - mean - log_factorial))
    add = lambda chances: F.aggregate(chances, F.lit(0.0), lambda total, p: total + p)
    return (rates.withColumn("parts", parts).withColumn("chance", chance)
            .select(F.col("source").alias("rated_source"), "rate", "parts",
                    F.transform("chance", lambda _, k: add(F.slice("chance", 1, k + 1))).alias("below")))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.5,
                seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated to reach the target weights of ``source_rates``, in random order.

    Adds ``copy``, counted from 1, in place of a column of that name.  Rows that
    agree in ``doc_id`` and text are repeated equally often.  Null ids and texts
    are treated like any other value; an empty table stays empty.
    """
    table = small_side(poisson_table(source_rates(docs, weights, exponent)))
    draw = lambda part: F.size(F.filter("below", lambda b: b <= uniform(F.col("id"), F.col("text_hash"), part, F.lit(seed))))
    copies = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda n, part: n + draw(part))
    counted = (docs.select(F.struct(*docs.columns).alias("row"), F.col("source").alias("from_source"),
                           F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
               .join(table, F.col("from_source").eqNullSafe(F.col("rated_source")))
               .select("row", "id", "text_hash", copies.alias("copies")).where("copies > 0"))
    return (counted.select("row", "id", "text_hash", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .withColumn("place", F.xxhash64("id", "text_hash", "copy", F.lit(seed + 1)))
            .repartition("place").sortWithinPartitions("place")  # partition and order both come from the hash
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "copy"], F.col("copy").cast("long").alias("copy")))
