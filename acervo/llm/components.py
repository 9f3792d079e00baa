"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.llm.common import saved


def _tidy(edges: DataFrame) -> DataFrame:
    """Edges from the larger node ``u`` to the smaller node ``v``, once each."""
    return edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _is_star(edges: DataFrame) -> bool:
    """Whether every node hangs on one root that hangs on nothing."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up")), F.struct(F.col("v").alias("node"), F.lit(0).alias("up")))).alias("e"))
    nodes = ends.groupBy("e.node").agg(F.sum("e.up").alias("up"), F.min("e.up").alias("least"))
    return nodes.filter("up > 1 or (up = 1 and least = 0)").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns node and root (its smallest node).

    ``links`` has the columns u and v of one orderable type, without nulls.
    Nodes without a link to another node, roots included, are left out.
    Each contraction is a distributed aggregate and join and is saved; their
    number grows with the logarithm of the longest chain.
    """
    edges = saved(_tidy(links), "links")
    while not _is_star(edges):
        # Every node passes its larger neighbours on to its smallest one.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = _tidy(both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        # Then its smaller neighbours and itself.
        large = saved(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        passed = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(_tidy(passed.unionByName(least.select("u", F.col("m").alias("v")))), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
