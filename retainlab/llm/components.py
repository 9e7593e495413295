"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.llm.store import written


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns ``node`` and ``component``.

    ``edges`` has columns ``a`` and ``b`` of one sortable type; nodes without an
    edge to another node are not in the result.  Every round points the larger
    neighbours of a node, then the smaller ones, at the least of them, until all
    edges lead to their component; the rounds grow with the logarithm of the
    nodes.  Minima are aggregated before the shuffle, and written: a join of two
    tables that were read can be split, so a node with very many neighbours is no
    bottleneck.
    """
    now = written(edges.filter("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct(), "edges")
    while True:
        both = now.unionByName(now.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = written(both.groupBy("v").agg(F.min("u").alias("m")).select(F.col("v").alias("w"), F.least("v", "m").alias("m")), "least")
        large = both.join(least, both["v"] == least["w"]).filter("u > v").select(F.col("u").alias("v"), F.col("m").alias("u"))
        # Neighbours that are larger than the node now point at its least neighbour; the least ones keep the tree together.
        large = written(large.distinct(), "edges")
        parent = written(large.groupBy("v").agg(F.min("u").alias("m")), "least")
        joined = large.join(parent.withColumnRenamed("v", "w"), large["v"] == F.col("w"))
        small = joined.filter("u <> m").select(F.col("u").alias("v"), F.col("m").alias("u")).unionByName(
            parent.select("v", F.col("m").alias("u"))).distinct()
        small = written(small, "edges")
        roots = small.select(F.col("u").alias("v")).distinct()
        if small.join(roots, "v", "left_semi").isEmpty() and small.groupBy("v").count().filter("count > 1").isEmpty():
            return small.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(
                small.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())
        now = small
