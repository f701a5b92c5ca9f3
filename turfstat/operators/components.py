"""Connected components of a graph whose edges are a DataFrame.

Each round hangs the neighbours of every node below the least of them: first the greater
neighbours (large star), then the smaller ones (small star).  Components shrink to stars
around their least node in a number of rounds that grows with the logarithm of their
diameter, not with it, so long chains settle quickly.  Rounds are joins and aggregations;
the edges are checkpointed to the shared checkpoint folder so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from turfstat.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """(node, component) for every node of an edge; the component is its least node.

    ``edges`` holds pairs of comparable ids; pairs with a NULL are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    # Pairs are kept as (greater u, smaller v); a node linked with itself is kept for the result.
    links = edges.where(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    alone = links.where("u = v").select(F.col("u").alias("node"), F.col("v").alias("component"))
    links, before = links.where("u > v"), None
    while True:
        around = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = around.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = around.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        root = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(root, "u").select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("p"))
                 .select(F.col("p.v").alias("u"), F.col("p.m").alias("v")).where("u > v").distinct())
        seen = Observation()
        links = small.observe(seen, F.count("*").alias("n"), F.expr("bit_xor(xxhash64(u, v))").alias("x")).checkpoint()
        if seen.get == before:
            break
        before = seen.get
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")))
            .unionByName(alone).groupBy("node").agg(F.min("component").alias("component")))


def bipartite_components(edges: DataFrame, left: str = "left", right: str = "right") -> tuple[DataFrame, DataFrame]:
    """Return (left labels, right labels) as (node, component) DataFrames.

    ``edges`` links numeric ids (``left``) with keys of any type (``right``); a component is
    named by its least left id.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).where(
        F.col("l").isNotNull() & F.col("r").isNotNull()).distinct().checkpoint()
    hubs = e.groupBy("r").agg(F.min("l").alias("hub"))
    labels = connected_components(e.join(hubs, "r"), "l", "hub").checkpoint()
    right_labels = (e.join(labels, e["l"] == labels["node"]).groupBy("r").agg(F.min("component").alias("component"))
                    .withColumnRenamed("r", "node"))
    return labels, right_labels
