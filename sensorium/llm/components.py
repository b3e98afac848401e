"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sensorium.llm.scan import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for all nodes of the edges ``a``, ``b`` (long).

    Every round hangs the neighbours of each node on the smallest of them: first
    the larger neighbours, then the others.  The edges end as stars around the
    smallest nodes: each node with a smaller neighbour has no other.  Only minima
    and maxima are grouped, so a node with very many neighbours is no burden to
    one task.  Loops and repeated edges are allowed.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        around = (edges.union(edges.select("b", "a")).groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))
                  .select(F.col("a").alias("node"), F.least("a", "low").alias("component"),
                          F.expr("low < a AND low < high").alias("open")))
        around = cut_lineage(around)
        if not around.agg(F.max("open")).first()[0]:
            return around.select("node", "component")
        hung = (edges.join(around, F.col("b") == F.col("node")).select("a", F.col("component").alias("b"))
                .where("a IS NOT NULL AND b IS NOT NULL"))  # always true; lets both uses below share one shuffle
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        others = hung.join(least, "a").where("b <> least").select("b", "least")
        edges = cut_lineage(least.union(others).distinct().toDF("a", "b"))
