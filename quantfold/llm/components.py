"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.session import checkpoint_root


def connected(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``: every node of ``edges`` (a long, b long) but the roots, and its component's smallest node.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself to
    their smallest one.  Both are an aggregation and a join, so a node with very
    many neighbours is never gathered; each turn is checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where("a <> b").selectExpr("greatest(a, b) as u", "least(a, b) as v").distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.selectExpr("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        links = both.where("v > u").join(least, "u").selectExpr("v as u", "m as v").where("u <> v").distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        links = (links.join(least, "u").where("v <> m").selectExpr("v as u", "m as v")
                 .union(least.selectExpr("u", "m"))).distinct().checkpoint()
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return links.selectExpr("u as node", "v as root")
        before = now
