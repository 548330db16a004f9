"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it can reach.

    Returns ``node, component``. Each round maps every node to the neighbour
    (or itself) with the lowest random rank and merges the two, so even long
    chains shrink by a constant factor and only the surviving edges go on. All
    steps are aggregations and joins on node ids; a node with very many
    neighbours is aggregated before it is shuffled. Null ends and self-loops
    link nothing; an empty edge table gives an empty result.
    """
    edges = materialize(edges.select("a", "b").where("a <> b").distinct(), "edges")
    ends = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = materialize(ends.select("node", F.col("node").alias("label")), "labels")
    salt = 0
    while not edges.isEmpty():
        salt += 1
        both = edges.union(edges.select("b", "a"))
        rank = F.struct(F.xxhash64(F.lit(salt), "b").alias("r"), F.col("b").alias("to"))
        own = F.struct(F.xxhash64(F.lit(salt), "a").alias("r"), F.col("a").alias("to"))
        moves = materialize(both.groupBy(F.col("a").alias("node"))
                            .agg(F.least(F.min(rank), F.min(own))["to"].alias("to")), "moves")
        labels = materialize(
            labels.join(moves.withColumnRenamed("node", "label"), "label", "left")
            .select("node", F.coalesce("to", "label").alias("label")), "labels")
        edges = materialize(
            edges.join(moves.select(F.col("node").alias("a"), F.col("to").alias("a2")), "a")
            .join(moves.select(F.col("node").alias("b"), F.col("to").alias("b2")), "b")
            .where("a2 <> b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct(), "edges")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
