"""Connected components, by rounds whose number grows with the logarithm of the longest chain.

Every round points each node's larger neighbours, then its smaller ones, to the smallest node it
knows ("large star, small star"). The edges end as stars around each component's smallest node.
Lineage is cut with ``checkpoint()`` every round, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import work_root

# Shares into which the holders of one value are dealt, so that a value held by a large part of
# all nodes is spread over as many tasks.
SALTS = 16


def pair_components(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Linked pairs -> (node, component): the smallest node reachable from every node of a pair."""
    work_root(pairs.sparkSession)
    # Edges lead from a larger node u to a smaller node v.
    edges = (pairs.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct().checkpoint())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # Edges of local minima's smaller neighbours are kept by their own larger ends.
        large = large.distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(smallest, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(smallest.select("u", F.col("m").alias("v"))))
        edges = small.distinct().checkpoint()
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if found == state:
            break
        state = found
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))


def connected_components(nodes: DataFrame, node: str, edges: DataFrame, value: str) -> DataFrame:
    """``nodes`` (column ``node``) and ``edges`` (``node``, ``value``) -> (node, component),
    the component being the smallest node id reachable through shared values.

    Holders of a value are linked to its smallest holder only, never to each other.
    """
    held = edges.select(F.col(node).alias("a"), F.col(value).alias("value")).dropna().distinct()
    held = held.withColumn("salt", F.pmod(F.xxhash64("a"), F.lit(SALTS)))
    first = (held.groupBy("value").agg(F.min("a").alias("b"), F.max("a").alias("last")).filter("last > b")
             .select("value", "b", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    found = pair_components(held.join(first, ["value", "salt"]).select("a", "b"))
    return (nodes.select(node).distinct().join(found.withColumnRenamed("node", node), node, "left")
            .select(node, F.coalesce("component", node).alias("component")))
